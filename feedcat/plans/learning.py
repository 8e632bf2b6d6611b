"""Learning from the catalogue feed with Spark ML.

Models are fit with ``pyspark.ml`` (distributed training, no collection of
rows) on features derived from the pivoted products: categorical attributes
are indexed and one-hot encoded, the comma-separated feature list and the
description are hashed into token counts, and plain numbers are parsed.
Every transformer is fit on training rows only, so held-out rows never
influence the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    SQLTransformer,
    StringIndexer,
    TargetEncoder,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcat.functions.text import sentence_case, strict_double, whole_number
from feedcat.plans import stages
from feedcat.session import materialise
from feedcat.sources import tables
from feedcat.spec import CAR_FEED_PLAIN

CATEGORICAL = ["make", "model", "DriveTypeText", "FuelTypeText", "Doors", "Seats", "TransmissionTypeText",
               "ConsumptionRatingText", "InteriorColorText"]
# Derived numeric features; prefixed so they never clash with attribute
# names, which Spark resolves case-insensitively (``km`` would be ``Km``).
NUMERIC = ["f_hp", "f_ccm", "f_km", "f_reg_year"]


def product_features(products: DataFrame) -> DataFrame:
    """Model inputs of plainly pivoted products (headers and attributes)."""
    tokens = F.filter(
        F.split(F.lower(F.coalesce(F.col("Properties"), F.lit(""))), r"[\",]+\s*"), lambda t: F.length(t) > 0
    )
    words = F.filter(
        F.split(F.lower(F.coalesce(F.col("type_name_full"), F.lit(""))), r"\s+"), lambda t: F.length(t) > 0
    )
    out = products.withColumns(
        {
            "make": sentence_case(F.trim(F.col("make_text"))),
            "model": sentence_case(F.col("model_text")),
            "f_hp": strict_double("Hp"),
            "f_ccm": strict_double("Ccm"),
            "f_km": strict_double("Km"),
            "f_reg_year": whole_number("FirstRegYear").cast("double"),
            "_tokens": F.concat(tokens, words),
        }
    )
    for c in NUMERIC:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(c, F.coalesce(c, F.lit(0.0)))
    for c in CATEGORICAL:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit("<none>")))
    return out


def _feature_stages() -> list:
    # Hashed, so no dictionary of texts grows with the data.
    categories = FeatureHasher(inputCols=CATEGORICAL, outputCol="_categories", numFeatures=1 << 12)
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 12)
    assembler = VectorAssembler(
        inputCols=["_categories", "_tf"] + NUMERIC + [f"{c}_missing" for c in NUMERIC],
        outputCol="features",
    )
    return [categories, hashed, assembler]


def plain_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products pivoted without the column shift, headers included."""
    return stages.preprocess(tables.feed_lines(spark, folder), CAR_FEED_PLAIN)


def body_type_model(training: DataFrame):
    """Fits the body type classifier on rows with a ``BodyTypeText`` label."""
    label = StringIndexer(inputCol="BodyTypeText", outputCol="label")
    classifier = LogisticRegression(maxIter=40, regParam=0.01, elasticNetParam=0.0, family="multinomial")
    model = Pipeline(stages=[label, *_feature_stages(), classifier]).fit(training)
    return model


def predict_body_type(spark: SparkSession, folder: str) -> DataFrame:
    """Body type predicted for held-out products (keys ending in 7)."""
    labelled = product_features(plain_products(spark, folder)).filter(
        F.col("id").isNotNull() & F.col("BodyTypeText").isNotNull()
    )
    # Fitting makes several passes; the pivot behind the features runs once.
    labelled = materialise(labelled, "body-type-features")
    held_out = F.col("id").endswith("7")
    model = body_type_model(labelled.filter(~held_out))
    labels = model.stages[0].labels
    scored = model.transform(labelled.filter(held_out))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(scored)
    return named.select("id", F.col("BodyTypeText").alias("actual"), "predicted")


def estimate_missing_mileage(spark: SparkSession, folder: str) -> DataFrame:
    """Mileage for products whose mileage is missing or not a plain number.

    A gradient-boosted regression on registration year, power, body type and
    make is fit on products with a usable mileage; each product without one
    gets its estimate. Columns: id, km_text (as delivered), est_mileage.
    """
    products = materialise(mileage_inputs(plain_products(spark, folder)), "mileage-features")
    known = products.filter(F.col("f_km_missing") == 0)
    unknown = products.filter(F.col("f_km_missing") == 1)
    model = fit_mileage_model(known)
    return model.transform(unknown).select(
        "id", F.col("Km").alias("km_text"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("est_mileage")
    )


def mileage_inputs(products: DataFrame) -> DataFrame:
    """Keyed products with mileage model features (``f_km`` is the target)."""
    out = product_features(products).filter(F.col("id").isNotNull())
    return out.withColumn("body", F.coalesce(F.col("BodyTypeText"), F.lit("<none>")))


def fit_mileage_model(known: DataFrame):
    """Gradient-boosted mileage regression on rows with a usable mileage.

    Make and body type enter as their mean mileage, so there may be any number
    of them.
    """
    cats = ["make", "body"]
    indexers = [StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep")]
    means = TargetEncoder(
        inputCols=[f"{c}_ix" for c in cats],
        outputCols=[f"{c}_km" for c in cats],
        labelCol="f_km",
        targetType="continuous",
        handleInvalid="keep",
        smoothing=5.0,
    )
    # The sum drops the note that these columns came from categories.
    plain = SQLTransformer(
        statement=f"SELECT *, {', '.join(f'{c}_km + 0 AS {c}_mean_km' for c in cats)} FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_mean_km" for c in cats] + ["f_reg_year", "f_reg_year_missing", "f_hp", "f_hp_missing"],
        outputCol="features",
    )
    regressor = GBTRegressor(labelCol="f_km", maxIter=20, maxDepth=5, seed=11)
    return Pipeline(stages=[*indexers, means, plain, assembler, regressor]).fit(known)
