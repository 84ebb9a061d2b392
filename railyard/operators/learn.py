"""Learning on the datamart: a transit-time model and a monthly volume forecast.

Both train with distributed Spark jobs: the model is a Spark ML pipeline, and the
forecast is a per-country least-squares trend computed from four running sums, so
neither ever gathers a country's history in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["departure_country", "destination_country", "cargo_code", "wagon_type_group", "season"]


def _transit_features(mart: DataFrame) -> DataFrame:
    return mart.select(
        "id",
        "shipment_date",
        "arrival_date",
        *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in CATEGORIES[:-1]],
        F.month("shipment_date").cast("string").alias("season"),
        F.datediff("arrival_date", "shipment_date").cast("double").alias("transit_days"),
    )


def fit_transit_model(mart: DataFrame, reg: float = 0.1):
    """Linear model of transit days on one-hot origin, destination, cargo, wagon group and month."""
    rows = _transit_features(mart).filter(F.col("shipment_date").isNotNull() & F.col("arrival_date").isNotNull())
    stages = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in CATEGORIES]
    stages.append(OneHotEncoder(inputCols=[c + "_ix" for c in CATEGORIES], outputCols=[c + "_oh" for c in CATEGORIES],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[c + "_oh" for c in CATEGORIES], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="transit_days", regParam=reg, maxIter=50))
    return Pipeline(stages=stages).fit(rows)


def score_open_shipments(model, mart: DataFrame) -> DataFrame:
    """Predicted transit days and arrival date for shipments that have left but not arrived."""
    open_rows = _transit_features(mart).filter(F.col("shipment_date").isNotNull() & F.col("arrival_date").isNull())
    scored = model.transform(open_rows)
    days = F.greatest(F.round("prediction"), F.lit(0.0)).cast("int")
    return scored.select(
        "id",
        "shipment_date",
        F.col("prediction").alias("predicted_days"),
        F.date_add("shipment_date", days).alias("predicted_arrival_date"),
    )


def monthly_volume(mart: DataFrame) -> DataFrame:
    return (
        mart.filter(F.col("departure_country").isNotNull() & F.col("shipment_date").isNotNull())
        .groupBy("departure_country", F.trunc("shipment_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("volume"), F.lit(0)).cast("double").alias("volume"))
    )


def forecast_volume(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Next `horizon` months per country from a least-squares line over its whole monthly history.

    Months without shipments between its first and last one count as zero volume. Countries with a
    single month get a flat forecast.
    """
    index = (F.year("month") * 12 + F.month("month")).alias("t")
    m = monthly.select("departure_country", index, "volume")
    s = m.groupBy("departure_country").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.sum("volume").alias("sy"),
        F.sum(F.col("t").cast("double") * F.col("volume")).alias("sxy"),
    )
    # Missing months are zero-volume points: they add to n, sum x and sum x^2 only.
    s = s.withColumn("n", (F.col("last_t") - F.col("first_t") + 1).cast("double"))
    a, b = F.col("first_t").cast("double"), F.col("last_t").cast("double")
    sx_all = (a + b) * F.col("n") / 2
    sxx_all = (b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) / 6
    denom = F.col("n") * sxx_all - sx_all * sx_all
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - sx_all * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fitted = s.select(
        "departure_country",
        "last_t",
        slope.alias("slope"),
        ((F.col("sy") - slope * sx_all) / F.col("n")).alias("intercept"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = fitted.select("*", steps)
    t = F.col("last_t") + F.col("h")
    month = F.make_date(((t - 1) / 12).cast("int"), ((t - 1) % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        "departure_country",
        month.alias("month"),
        F.col("h").alias("months_ahead"),
        F.greatest(F.col("intercept") + F.col("slope") * t, F.lit(0.0)).alias("forecast_volume"),
    )
