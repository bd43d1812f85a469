"""DataFrame operators on small built inputs: lookups, enrichment, merges, newest-per-key."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.enrich import factored_diameter, size_pairs
from spoolhouse.operators.lookup import band_lookup, equi_lookup, file_by_size
from spoolhouse.operators.merge import merge, merge_metrics, merge_with_actions, replace_key_groups
from spoolhouse.operators.normalize import normalize, trim_strings


def _sizes(spark):
    return spark.createDataFrame([(2.375, '2"'), (4.5, '4"'), (4.5, " 4"), (None, '1"')], "od_in double, nps string")


def _bands(spark, extra=()):
    rows = [(0.125, 0.25, 1.0), (0.375, 0.5, 1.5), *extra]
    return spark.createDataFrame(rows, "wall_min_in double, wall_max_in double, wall_factor double")


ENRICH_CASES = [
    (1, 2.375, 0.125, "Carbon Steel", 2.0),
    (2, 4.5, 0.5, "316 stainless steel", 12.0),
    (3, 4.5, 0.25, "stainless steel / carbon steel", 4.0),
    (4, 4.5, 0.3, "Carbon Steel", None),
    (5, 3.0, 0.25, "Carbon Steel", None),
    (6, 4.5, 0.25, "Copper", None),
    (7, None, None, None, None),
]


def test_factored_diameter_edge_cases(spark):
    parts = spark.createDataFrame([c[:4] for c in ENRICH_CASES],
                                  "id long, outside_diameter double, part_material_thickness double, material_group string")
    out = factored_diameter(parts, size_pairs(_sizes(spark)), _bands(spark))
    got = {r["id"]: r["factored_diameter_inch"] for r in out.collect()}
    assert got == {c[0]: c[4] for c in ENRICH_CASES}
    assert out.count() == len(ENRICH_CASES)
    assert "od_in" not in out.columns and "wall_min_in" not in out.columns


def test_touching_bands_multiply_rows(spark):
    parts = spark.createDataFrame([(1, 0.25)], "id long, t double")
    out = band_lookup(parts, _bands(spark, [(0.25, 0.375, 9.0)]), "t", "wall_min_in", "wall_max_in",
                      {"wall_factor": "f"})
    assert sorted(r["f"] for r in out.collect()) == [1.0, 9.0]


def test_equi_lookup_keeps_unmatched_and_null_keys(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 5.0)], "id long, k double")
    dim = spark.createDataFrame([(1.0, "a"), (1.0, "b"), (None, "n")], "k2 double, v string")
    out = sorted((r["id"], r["v"]) for r in equi_lookup(df, dim, "k", "k2", ["v"]).collect())
    assert out == [(1, "a"), (1, "b"), (2, None), (3, None)]


band = st.tuples(st.integers(0, 40), st.integers(0, 12)).map(lambda t: (t[0] / 8, (t[0] + t[1]) / 8))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bands=st.lists(band, min_size=0, max_size=6, unique_by=lambda b: b[0]),
       values=st.lists(st.one_of(st.none(), st.integers(-4, 60).map(lambda v: v / 8)), min_size=1, max_size=12))
def test_band_lookup_matches_brute_force(spark, bands, values):
    b = spark.createDataFrame([(lo, hi, float(i)) for i, (lo, hi) in enumerate(bands)],
                              "lo double, hi double, f double")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = sorted((r["id"], r["f"]) for r in band_lookup(df, b, "v", "lo", "hi", {"f": "f"}).collect())
    expected = []
    for i, v in enumerate(values):
        hits = [float(j) for j, (lo, hi) in enumerate(bands) if v is not None and lo <= v <= hi]
        expected += [(i, h) for h in hits] or [(i, None)]
    assert got == sorted(expected, key=lambda x: (x[0], -1 if x[1] is None else x[1]))


def _merge_frames(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "id long, v string")
    return target, source


def test_upsert_and_sync_cases(spark):
    target, source = _merge_frames(spark)
    up = sorted(((r["id"], r["v"]) for r in merge(target, source, ["id"]).collect()), key=str)
    assert up == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"), (None, "m")], key=str)
    sync = sorted(((r["id"], r["v"]) for r in merge(target, source, ["id"], delete_missing=True).collect()), key=str)
    assert sync == sorted([(2, "B"), (3, "c"), (None, "m")], key=str)
    assert merge_metrics(target, source, ["id"]) == {"inserted": 2, "updated": 1, "deleted": 0, "untouched": 2}
    assert merge_metrics(target, source, ["id"], True) == {"inserted": 2, "updated": 1, "deleted": 2, "untouched": 0}


def test_source_null_overwrites_and_columns_evolve(spark):
    target = spark.createDataFrame([(1, "a", "keep")], "id long, v string, t_only string")
    source = spark.createDataFrame([(1, None, "new")], "id long, v string, s_only string")
    row = merge(target, source, ["id"]).collect()[0]
    assert row.asDict() == {"id": 1, "v": None, "t_only": "keep", "s_only": "new"}


def test_merge_with_empty_source_keeps_target(spark):
    target, source = _merge_frames(spark)
    empty = source.limit(0)
    assert merge(target, empty, ["id"]).count() == 3
    assert merge(target, empty, ["id"], delete_missing=True).count() == 0
    tagged = merge_with_actions(target, empty, ["id"])
    assert {r[0] for r in tagged.select(tagged.columns[-1]).collect()} == {"untouched"}


def test_replace_key_groups_replaces_every_row_of_a_key(spark):
    target = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b")], "id long, v string")
    source = spark.createDataFrame([(1, "x"), (3, "y")], "id long, v string")
    got = sorted((r["id"], r["v"]) for r in replace_key_groups(target, source, ["id"]).collect())
    assert got == [(1, "x"), (2, "b"), (3, "y")]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 6), st.text("ab", max_size=2)), max_size=10, unique_by=lambda r: r[0]))
def test_upsert_is_idempotent(spark, rows):
    target = spark.createDataFrame([(1, "t"), (4, "u")], "id long, v string")
    source = spark.createDataFrame(rows, "id long, v string")
    once = merge(target, source, ["id"])
    twice = merge(once, source, ["id"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_latest_per_key_orders_nulls_lowest_and_collapses_repeats(spark):
    rows = [Row(id=1, b=1, c=None, v="old"), Row(id=1, b=2, c=None, v="nullc"), Row(id=1, b=2, c=5, v="new"),
            Row(id=1, b=2, c=5, v="new"), Row(id=None, b=9, c=9, v="nokey"), Row(id=2, b=1, c=1, v="x")]
    df = spark.createDataFrame(rows, "id long, b long, c long, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["id"], ["b", "c"]).collect())
    assert got == [(1, 2, 5, "new"), (2, 1, 1, "x")]
    kept = latest_per_key(df, ["id"], ["b", "c"], drop_null_keys=False)
    assert kept.where(F.col("id").isNull()).count() == 1


def test_normalize_trims_spaces_only_and_parses_dt(spark):
    df = spark.createDataFrame([("  a\t ", " 2024-01-12 ", "\u00a0x ")], "PartName string, CreatedDT string, Note string")
    row = normalize(df).first().asDict()
    assert row["part_name"] == "a\t"
    assert row["note"] == "\u00a0x", "a no-break space is not trimmed"
    assert str(row["created_dt"]) == "2024-01-12 00:00:00"
    assert trim_strings(df).columns == df.columns


def test_one_wide_band_does_not_crowd_the_narrow_ones(spark):
    span = 100_000
    narrow = spark.range(span).selectExpr("id * 1D AS lo", "id + (id % 7) / 4D AS hi", "CAST(id AS string) AS f")
    odd = spark.createDataFrame([(0.0, float(span), "all"), (None, 5.0, "open"), (9.0, 3.0, "inverted"), (-8.5, -8.5, "point")],
                                "lo double, hi double, f string")
    bands = narrow.union(odd).cache()
    values = [*(i * 37.25 for i in range(2500)), 50.0, 50.0, -8.5, -1.0, span + 9.0, None]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v double")

    def matches(v):
        near = range(max(0, int(v) - 2), min(span, int(v) + 1)) if v is not None else ()
        found = [str(i) for i in near if i <= v <= i + (i % 7) / 4]
        if v is not None and 0 <= v <= span:
            found.append("all")
        return found + ["point"] * (v == -8.5) or [None]

    got = sorted((r["id"], r["g"] or "") for r in band_lookup(df, bands, "v", "lo", "hi", {"f": "g"}).collect())
    assert got == sorted((i, f or "") for i, v in enumerate(values) for f in matches(v))
    crowd = file_by_size(bands, "lo", "hi", float(span)).groupBy("__level", "__bucket").count().agg({"count": "max"}).first()[0]
    assert crowd <= 4
    bands.unpersist()
