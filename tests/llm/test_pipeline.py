"""The whole pipeline over small tables."""

import corpus_pipeline
from spoolhouse.llm.neardup import near_duplicates
from spoolhouse.llm.repeats import remove_repeats


def test_short_texts_in_files_of_their_own_pass_all_stages(spark, tokenizer, tmp_path):
    words = "the river and the old stone".split()
    rows = [(n, " ".join(words[:n]), "en", n, 0) for n in range(7)] + [(7, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _row int, _repeats int").repartition(8, "doc_id")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) <= set(range(1, 7)) and {1, 2} <= set(out)
    assert all(r.text == " ".join(words[:i]) and 0 < r.n_tokens <= r.padded_length for i, r in out.items())
    assert remove_repeats(docs).schema == docs.schema and set(docs.columns) <= set(near_duplicates(docs).columns)


def test_an_empty_table_gives_an_empty_result(spark, tokenizer, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
