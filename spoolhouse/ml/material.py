"""Material-text classification: learn the material factor class from keyword-settled texts.

Features are hashed character trigrams of the lower-cased text with runs of
white space folded to one space and a blank at each end, so spacing and abbreviation variants of known
materials land near them. A multinomial naive Bayes model over the trigram counts is
trained with Spark ML on the parts whose class the keyword rules decide.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.materials import MATERIAL_RULES, keyword_factor

TEXT = "material_text"
#: The text with a blank at each end: even a single letter has a trigram.
PADDED = "padded_text"


def material_text(c: Column) -> Column:
    """Lower-cased text with white-space runs folded to one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def labelled(parts: DataFrame, column: str = "MaterialGroup") -> DataFrame:
    """Texts with their keyword class: label = index of the matching rule, NULL when none."""
    factors = [f for _, f in MATERIAL_RULES]
    factor = keyword_factor(F.col(column))
    label = None
    for i, f in enumerate(factors):
        label = F.when(factor == f, F.lit(float(i))) if label is None else label.when(factor == f, F.lit(float(i)))
    return parts.select(F.col(column).alias("raw_text"), material_text(F.col(column)).alias(TEXT),
                        F.concat(F.lit(" "), material_text(F.col(column)), F.lit(" ")).alias(PADDED), label.alias("label"))


def pipeline(num_features: int = 1 << 12) -> Pipeline:
    """Character-trigram features and a naive Bayes classifier."""
    chars = RegexTokenizer(inputCol=PADDED, outputCol="chars", pattern=".", gaps=False, minTokenLength=1,
                           toLowercase=False)
    grams = NGram(n=3, inputCol="chars", outputCol="grams")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    return Pipeline(stages=[chars, grams, tf, nb])


def train_material_model(parts: DataFrame, column: str = "MaterialGroup") -> PipelineModel:
    """Fit on non-empty texts whose keyword rules give a class."""
    train = labelled(parts, column).where(F.col("label").isNotNull())
    return pipeline().fit(train)


def predict_unrecognised(model: PipelineModel, parts: DataFrame, column: str = "MaterialGroup",
                         min_confidence: float = 0.95, min_known: float = 1 / 3) -> DataFrame:
    """Per distinct unrecognised text: parts, predicted factor and the model's confidence.

    The factor is NULL when the confidence is below `min_confidence`, or when less than
    `min_known` of the text's trigrams occur in texts of a known class: that keeps other
    materials (cast iron, copper, PVC, ...) unclassified.
    """
    factors = [f for _, f in MATERIAL_RULES]
    texts = (labelled(parts, column).where(F.col("label").isNull() & (F.length(TEXT) > 0))
             .groupBy(F.trim(F.col("raw_text")).alias("material_group"), TEXT, PADDED)
             .agg(F.count(F.lit(1)).alias("parts")))
    scored = model.transform(texts)
    settled = labelled(parts, column).where(F.col("label").isNotNull()).select(TEXT, PADDED).distinct()
    known = model.transform(settled).select(F.explode("grams").alias("gram")).distinct().withColumn("known", F.lit(1))
    share = (scored.select(TEXT, F.explode("grams").alias("gram")).distinct().join(known, "gram", "left")
             .groupBy(TEXT).agg((F.count("known") / F.count(F.lit(1))).alias("known_share")))
    scored = scored.join(share, TEXT)
    factor = F.element_at(F.array(*[F.lit(float(f)) for f in factors]), F.col("prediction").cast("int") + 1)
    confidence = F.array_max(vector_to_array("probability"))
    return scored.select("material_group", "parts",
                         F.when((confidence >= min_confidence) & (F.col("known_share") >= min_known), factor).alias("predicted_factor"),
                         confidence.alias("confidence"))
