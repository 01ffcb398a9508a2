"""Learned and forecast figures: review appraisal classifier and SKU demand
forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import LOCAL_OFFSET, parse_local_time
from shopstream.plans.orders import latest_by_id

GOOD_APPRAISE = "1201"
TRAIN_BEFORE = "2024-03-10 00:00:00"


def review_rows(comment_info: DataFrame, good_appraise: str = GOOD_APPRAISE,
                offset: str = LOCAL_OFFSET) -> DataFrame:
    """Distinct reviews (latest arrival per id) with a text and an appraisal."""
    latest = latest_by_id(comment_info, ["recv_time"])
    rows = latest.where(F.col("appraise").isNotNull() & F.col("comment_txt").isNotNull())
    return rows.select("id", "comment_txt", parse_local_time("create_time", offset).alias("t"),
                       (F.col("appraise") == good_appraise).alias("label"))


def appraise_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Words and word pairs, hashed term frequencies weighted by IDF, and a
    regularised logistic regression. Every stage is a distributed Spark ML
    stage; the model is fitted by distributed L-BFGS."""
    tokens = RegexTokenizer(inputCol="comment_txt", outputCol="words", pattern=r"(?U)\s+",
                            toLowercase=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.05,
                            elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[tokens, pairs, merged, tf, idf, lr])


def comment_appraise_classifier(comment_info: DataFrame, train_before: str = TRAIN_BEFORE,
                                offset: str = LOCAL_OFFSET) -> DataFrame:
    """Fit on reviews created before `train_before` (local time) and score
    every later review with the probability that it rates the product good."""
    rows = review_rows(comment_info, offset=offset).withColumn("y", F.col("label").cast("double"))
    cut = parse_local_time(F.lit(train_before), offset)
    train = rows.where(F.col("t") < cut)
    test = rows.where(F.col("t") >= cut)
    model = appraise_pipeline().fit(train)
    scored = model.transform(test)
    p_good = vector_to_array(F.col("probability"))[1]
    return scored.select("id", p_good.alias("p_good"), "label")


def hourly_sku_quantity(wide: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Ordered quantity per SKU and hour from order-wide lines."""
    t = parse_local_time("create_time", offset)
    return wide.where(t.isNotNull()).groupBy(
        "sku_id", F.floor(F.unix_seconds(t) / F.lit(3600)).alias("hour")).agg(
        F.sum("sku_num").cast("double").alias("qty"))


def sku_demand_forecast(wide: DataFrame, sku_info: DataFrame, horizon_hours: int = 6,
                        alpha: float = 0.3, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Per SKU, ordered quantity forecast for each of the next
    `horizon_hours` hours after the last hour with data.

    The forecast is a seasonal level: the SKU's mean quantity at the same
    hour of day over all days of history (hours without orders count as 0),
    scaled by the ratio of its recent exponentially weighted level to its
    overall hourly mean, so a SKU that is currently hot is forecast higher.
    Everything is grouped aggregation; no per-SKU series is gathered.
    """
    hourly = hourly_sku_quantity(wide, offset)
    bounds = hourly.agg(F.min("hour").alias("h0"), F.max("hour").alias("h1")).first()
    if bounds["h0"] is None:
        return hourly.sparkSession.createDataFrame(
            [], "sku_id bigint, sku_name string, forecast_hour timestamp, step int, "
                "forecast_qty double, hourly_mean double")
    h0, h1 = int(bounds["h0"]), int(bounds["h1"])
    span = h1 - h0 + 1
    off_h = 8 if offset == LOCAL_OFFSET else 0
    # Exponential weights over the hours before the last one, summed as a
    # plain aggregate: level = sum(alpha (1-alpha)^(h1-h) q_h) / sum of weights.
    w = F.pow(F.lit(1.0 - alpha), F.lit(h1) - F.col("hour"))
    weight_total = (1 - (1 - alpha) ** span) / alpha
    days = max(1, (span + 23) // 24)
    per_sku = hourly.groupBy("sku_id").agg(
        (F.sum("qty") / F.lit(span)).alias("hourly_mean"),
        (F.sum(w * F.col("qty")) / F.lit(weight_total)).alias("level"))
    by_hour_of_day = hourly.groupBy(
        "sku_id", F.pmod(F.col("hour") + F.lit(off_h), F.lit(24)).alias("hod")).agg(
        (F.sum("qty") / F.lit(days)).alias("seasonal"))
    steps = per_sku.select(
        "sku_id", "hourly_mean", "level",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"))
    steps = steps.withColumn("hour", F.lit(h1) + F.col("step")).withColumn(
        "hod", F.pmod(F.col("hour") + F.lit(off_h), F.lit(24)))
    f = steps.join(by_hour_of_day, ["sku_id", "hod"], "left")
    ratio = F.when(F.col("hourly_mean") > 0, F.col("level") / F.col("hourly_mean")).otherwise(1.0)
    fc = F.coalesce(F.col("seasonal"), F.lit(0.0)) * ratio
    names = sku_info.select(F.col("id").alias("sku_id"), "sku_name")
    out = f.join(names, "sku_id", "left").select(
        "sku_id", "sku_name", F.timestamp_seconds(F.col("hour") * F.lit(3600)).alias("forecast_hour"),
        F.col("step").cast("int").alias("step"), fc.alias("forecast_qty"), "hourly_mean")
    return out


def forecast_backtest(wide: DataFrame, sku_info: DataFrame, holdout_hours: int = 6,
                      offset: str = LOCAL_OFFSET) -> DataFrame:
    """Forecast from all but the last `holdout_hours` hours and compare with
    what was ordered: per SKU, forecast and actual quantity over the holdout."""
    hourly = hourly_sku_quantity(wide, offset)
    last = hourly.agg(F.max("hour")).first()[0]
    t = parse_local_time("create_time", offset)
    cutoff = F.timestamp_seconds(F.lit((last - holdout_hours + 1) * 3600))
    history = wide.where(t < cutoff)
    fc = sku_demand_forecast(history, sku_info, holdout_hours, offset=offset)
    actual = hourly.where(F.col("hour") > F.lit(last - holdout_hours)).groupBy("sku_id").agg(
        F.sum("qty").alias("actual_qty"))
    pred = fc.groupBy("sku_id").agg(F.sum("forecast_qty").alias("forecast_qty"))
    return pred.join(actual, "sku_id", "full_outer").na.fill(0.0, ["forecast_qty", "actual_qty"])
