"""Retailer behaviour: anomaly scores, segments and volume forecasts.

All three are built from per-retailer (or per-rail, per-day) aggregates
that combine on the map side; no retailer's transfers are ever gathered
into one task, so the hub retailer costs what any other does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyline.operators.joins import lookup_join

MONEY = "decimal(38,2)"

# Parts of the day used as behaviour features: night, morning, afternoon, evening.
DAY_PARTS = (("night", 0, 6), ("morning", 6, 12), ("afternoon", 12, 18), ("evening", 18, 24))


def topup_anomaly_scores(credited: DataFrame, min_history: int = 5) -> DataFrame:
    """How unusual each credited top-up is against its retailer's other top-ups.

    Three leave-one-out measures, each from the retailer's totals minus the
    transfer itself (sums, sums of squares and counts, so one aggregate per
    retailer serves all its transfers):

    - ``amount_z``: z-score of ln(amount) against the retailer's other amounts;
    - ``hour_rarity``: 1 - share of the retailer's other transfers in the same hour of day;
    - ``rail_rarity``: 1 - share of the retailer's other transfers on the same rail.

    ``score`` = |amount_z| + 2 x hour_rarity + 2 x rail_rarity. Every credited
    top-up has a row. Measures and score are NULL where there is nothing to
    judge by: fewer than ``min_history`` other transfers, or no retailer or
    no positive amount (such transfers count for no retailer's history).
    """
    rows = credited.select(
        "request_id", "client_id", "rail", "amount", "transfer_timestamp",
        F.when(F.col("amount") > 0, F.ln(F.col("amount").cast("double"))).alias("x"),
        F.hour("transfer_timestamp").alias("hour"),
        F.struct("rail").alias("rail_key"),  # equal to itself where the rail is NULL
    )
    base = rows.where(F.col("client_id").isNotNull() & F.col("x").isNotNull())
    per_client = base.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx")
    )
    per_hour = base.groupBy("client_id", "hour").agg(F.count(F.lit(1)).alias("n_hour"))
    per_rail = base.groupBy("client_id", "rail_key").agg(F.count(F.lit(1)).alias("n_rail"))
    joined = lookup_join(rows, per_client, ["client_id"])
    joined = lookup_join(joined, per_hour, ["client_id", "hour"])
    joined = lookup_join(joined, per_rail, ["client_id", "rail_key"])
    others = F.when(F.col("x").isNotNull(), F.col("n") - 1)
    enough = others >= min_history
    counted = F.when(enough, others)
    mean = (F.col("sx") - F.col("x")) / counted
    var = (F.col("sxx") - F.col("x") * F.col("x")) / counted - mean * mean
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    amount_z = F.when(enough, F.when(std > 1e-9, (F.col("x") - mean) / std).otherwise(F.lit(0.0)))
    scored = joined.select(
        "request_id", "client_id", "rail", "amount", "transfer_timestamp",
        others.cast("bigint").alias("history"),
        amount_z.alias("amount_z"),
        (1 - (F.col("n_hour") - 1) / counted).cast("double").alias("hour_rarity"),
        (1 - (F.col("n_rail") - 1) / counted).cast("double").alias("rail_rarity"),
    )
    return scored.withColumn(
        "score", F.abs("amount_z") + 2 * F.col("hour_rarity") + 2 * F.col("rail_rarity")
    )


def retailer_features(credited: DataFrame, rails: tuple[str, ...]) -> DataFrame:
    """Behaviour features per retailer: frequency, typical amount, rail and day-part mix.

    Rail shares are of the transfers whose rail is known, and 0 for a retailer without any.
    """
    active_days = F.count_distinct("business_date")
    feats = [
        F.count(F.lit(1)).alias("transfers"),
        active_days.alias("active_days"),
        F.percentile_approx("amount", 0.5, 10000).cast("double").alias("median_amount"),
        F.avg(F.ln(F.col("amount").cast("double"))).alias("mean_log_amount"),
    ]
    for r in rails:
        feats.append(F.coalesce(F.avg((F.col("rail") == r).cast("double")), F.lit(0.0)).alias(f"share_{r.lower()}"))
    hour = F.hour("transfer_timestamp")
    for name, lo, hi in DAY_PARTS:
        feats.append(F.avg(((hour >= lo) & (hour < hi)).cast("double")).alias(f"share_{name}"))
    return (
        credited.where(F.col("client_id").isNotNull() & (F.col("amount") > 0))
        .groupBy("client_id")
        .agg(*feats)
        .withColumn("per_active_day", F.col("transfers") / F.col("active_days"))
    )


def retailer_segments(
    credited: DataFrame, rails: tuple[str, ...], k: int = 5, seed: int = 7
) -> DataFrame:
    """Segments of retailers by top-up behaviour (k-means on standardised features).

    Features: log of transfers per active day, log of the median amount, the
    share of each configured rail and of each part of the day. Spark ML's
    k-means runs distributed over the per-retailer feature rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    # Scaling and clustering read the features many times, so they are computed once.
    feats = retailer_features(credited, rails).checkpoint().withColumn(
        "log_rate", F.log1p("per_active_day")
    ).withColumn("log_median", F.log1p("median_amount"))
    cols = ["log_rate", "log_median"] + [f"share_{r.lower()}" for r in rails] + [
        f"share_{name}" for name, _, _ in DAY_PARTS
    ]
    vec = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select(
        "client_id",
        F.col("segment").cast("int").alias("segment"),
        F.col("transfers").cast("bigint").alias("transfers"),
        "active_days",
        "median_amount",
        *[f"share_{r.lower()}" for r in rails],
        *[f"share_{name}" for name, _, _ in DAY_PARTS],
    )


def daily_rail_volume(credited: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Credited count and amount per (rail, date) up to ``until``, quiet days as zeros.

    Every date from a rail's first transfer to ``until`` has a row. Left out,
    ``until`` is the last date on which any rail had a transfer.
    """
    daily = credited.where(F.col("rail").isNotNull()).groupBy("rail", "business_date").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").cast("double").alias("amount")
    ).checkpoint()
    if until is None:
        until = daily.agg(F.max("business_date")).first()[0]
    end = F.lit(until).cast("date")
    daily = daily.where(F.col("business_date") <= end)
    spine = daily.groupBy("rail").agg(F.min("business_date").alias("first")).select(
        "rail", F.explode(F.sequence("first", end, F.expr("INTERVAL 1 DAY"))).alias("business_date")
    )
    return spine.join(daily, ["rail", "business_date"], "left").select(
        "rail", "business_date",
        F.coalesce("transfers", F.lit(0)).cast("double").alias("transfers"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def daily_volume_forecast(
    credited: DataFrame, horizon: int = 7, weeks: int = 4, until: dt.date | None = None
) -> DataFrame:
    """Forecast daily credited count and amount per rail for the next ``horizon`` days.

    Seasonal mean: a day's forecast is the mean of the same weekday over the
    last ``weeks`` weeks up to ``until`` (default: the last day with any
    transfer), which follows the weekly cycle of collections. All rails are
    forecast for the same days; a rail's quiet days count as zeros.
    """
    daily = daily_rail_volume(credited, until)
    last = daily.groupBy("rail").agg(F.max("business_date").alias("last_day"))
    recent = daily.join(last, "rail").where(
        F.col("business_date") > F.date_sub("last_day", 7 * weeks)
    )
    profile = recent.groupBy("rail", F.dayofweek("business_date").alias("dow")).agg(
        F.avg("transfers").alias("transfers_forecast"),
        F.avg("amount").alias("amount_forecast"),
        F.count(F.lit(1)).alias("weeks_used"),
    )
    days = last.select(
        "rail",
        F.explode(
            F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon),
                       F.expr("INTERVAL 1 DAY"))
        ).alias("forecast_date"),
    )
    return (
        days.withColumn("dow", F.dayofweek("forecast_date"))
        .join(profile, ["rail", "dow"])
        .select(
            "rail", "forecast_date", "transfers_forecast",
            F.col("amount_forecast").cast("decimal(38,2)").alias("amount_forecast"),
            F.col("weeks_used").cast("bigint").alias("weeks_used"),
        )
    )


def forecast_backtest(
    credited: DataFrame, cutoff: dt.date, horizon: int = 7, weeks: int = 4
) -> DataFrame:
    """Held-out accuracy: forecast from data up to ``cutoff``, compare with what happened."""
    forecast = daily_volume_forecast(credited, horizon, weeks, until=cutoff)
    actual = daily_rail_volume(credited).withColumnRenamed("business_date", "forecast_date")
    w = Window.partitionBy("rail")
    return (
        forecast.join(actual, ["rail", "forecast_date"])
        .withColumn("abs_err", F.abs(F.col("transfers_forecast") - F.col("transfers")))
        .withColumn("mae", F.avg("abs_err").over(w))
        .withColumn("mean_actual", F.avg("transfers").over(w))
    )
