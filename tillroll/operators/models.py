"""Models over the shop's history: customer clusters and SKU demand forecasts.

Both run as distributed Spark jobs: the features are grouped aggregates,
k-means is Spark ML's distributed implementation (only the k centres
travel to the driver), and the forecast is a weighted aggregate over each
SKU's recent weeks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.times import utc_date


def rfm_features(patterns: DataFrame, orders: DataFrame) -> DataFrame:
    """Recency (days before the newest order), frequency and spend per buyer.

    ``patterns`` is the output of ``customer_patterns``; customers without
    orders are left out.
    """
    newest = orders.select(F.max("ordered_at")).scalar()
    buyers = patterns.where((F.col("order_count") > 0) & F.col("last_order_at").isNotNull())
    return buyers.select(
        "customer_id",
        F.datediff(utc_date(newest), utc_date("last_order_at")).cast("double")
        .alias("recency_days"),
        F.col("order_count").cast("double").alias("frequency"),
        F.col("total_spent").cast("double").alias("monetary"),
    )


def customer_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster buyers by recency, frequency and spend with k-means.

    Frequency and spend are log-scaled and all three features
    standardised. Clusters are numbered 1..k by increasing mean spend, so
    the numbering is stable across runs with the same seed.
    """
    f = features.select(
        "*", F.log1p("frequency").alias("_lf"), F.log1p(F.greatest(F.col("monetary"),
                                                                    F.lit(0.0))).alias("_lm"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "_lf", "_lm"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="_c", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(f)
    assigned = model.transform(f)
    # Renumber by mean spend: one row per cluster.
    order = assigned.groupBy("_c").agg(F.avg("monetary").alias("_m"))
    ranks = order.select("_c", F.row_number().over(Window.orderBy("_m", "_c")).alias("cluster"))
    return assigned.join(ranks, "_c").select(
        "customer_id", F.col("cluster").cast("int").alias("cluster"), "recency_days",
        F.col("frequency").cast("long").alias("frequency"), "monetary")


def week_start(d):
    """The Monday starting the week of a date."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def weekly_units(lines: DataFrame) -> DataFrame:
    """Units per SKU and UTC week (weeks start on Monday), with the last day it sold."""
    day = utc_date("ordered_at")
    return lines.where(F.col("ordered_at").isNotNull() & F.col("sku").isNotNull()) \
        .groupBy("sku", week_start(day).alias("week")) \
        .agg(F.count(F.lit(1)).alias("units"), F.max(day).alias("last_day"))


def last_complete_week(weekly: DataFrame):
    """The start of the newest week fully covered by sales (a scalar)."""
    newest = weekly.select(F.max("last_day")).scalar()
    return F.date_sub(week_start(F.date_add(newest, 1)), 7)


def demand_forecast(weekly: DataFrame, weeks: int = 104, decay: float = 0.97,
                    as_of=None) -> DataFrame:
    """Next week's units per SKU: an exponentially weighted mean of past weeks.

    The forecast for the week after ``as_of`` (a week start as text or a
    date column; default: the newest week in the data) weighs the units of
    the last ``weeks`` weeks, or of all weeks in the data if they are fewer,
    by ``decay ** age``, a week without sales counting as 0. Every SKU that
    ever sold gets a row.
    """
    if as_of is None:
        last = weekly.select(F.max("week")).scalar()
    elif isinstance(as_of, str):
        last = F.lit(as_of).cast("date")
    else:
        last = as_of
    history = weekly.where(F.col("week") <= last)
    age = (F.datediff(last, F.col("week")) / 7).cast("int")
    covered = F.datediff(last, weekly.select(F.min("week")).scalar()) / 7 + 1
    n = F.least(F.lit(weeks), covered)
    weight = n if decay == 1 else (1 - F.pow(F.lit(decay), n)) / (1 - decay)
    recent = F.when(age < weeks, F.col("units"))
    per_sku = history.groupBy("sku").agg(
        F.sum(recent * F.pow(F.lit(decay), age)).alias("_wsum"),
        F.sum(F.when(age == 0, F.col("units"))).alias("_last"),
        F.sum(recent).alias("_recent"))
    return per_sku.select(
        "sku", F.date_add(last, 7).alias("forecast_week"),
        (F.coalesce(F.col("_wsum"), F.lit(0.0)) / weight).alias("forecast_units"),
        F.coalesce(F.col("_last"), F.lit(0)).cast("long").alias("last_week_units"),
        (F.coalesce(F.col("_recent"), F.lit(0)) / n).cast("double").alias("avg_weekly_units"))


def supply_reorder_plan(forecast: DataFrame, supplies: DataFrame, week) -> DataFrame:
    """Per current supply: next week's forecast units of its SKU and their cost.

    Each unit of a SKU uses each of its supplies, so every supply of a SKU
    gets the SKU's whole forecast (as in the supply report). Supplies of
    SKUs without sales history get 0 units; ``planned_cost`` is null when
    the cost is unknown. ``week`` is the forecast week (a date column).
    """
    from tillroll.functions.money import parse_money

    f = forecast.select("sku", "forecast_units")
    s = supplies.select(F.col("id").alias("supply_id"), F.col("name").alias("supply_name"),
                        "sku", parse_money("cost").alias("unit_cost"))
    j = s.join(f, "sku", "left")
    units = F.coalesce(F.col("forecast_units"), F.lit(0.0))
    return j.select(
        "supply_id", "supply_name", "sku", week.alias("forecast_week"),
        units.alias("forecast_units"), "unit_cost",
        F.round(units * F.col("unit_cost").cast("double"), 2).alias("planned_cost"))


RETURN_DAYS = 90
# Groups of customers count as if they had so many more members who behave like all others.
_PRIOR_CUSTOMERS = 20


def _order_habits(orders: DataFrame, end: Column) -> DataFrame:
    """Each customer's group by the orders before ``end``: how many lately, and how long since the last."""
    age = (F.unix_micros(end) - F.unix_micros("ordered_at")) / 86_400_000_000
    per_customer = orders.select("customer_id", age.alias("age")).where("age >= 0").groupBy("customer_id").agg(
        F.count_if(F.col("age") < 365).alias("lately"), F.min("age").alias("idle"), F.max("age").alias("known"))
    # Orders a year, for customers known for less than one as well.
    pace = F.col("lately") * 365 / F.greatest(F.least("known", F.lit(365)), F.lit(RETURN_DAYS))
    return per_customer.select("customer_id", F.floor(F.log2(pace + 1) * 2).alias("pace"),
                               F.floor(F.log2(F.col("idle") / 30 + 1)).alias("idle"))


def customer_return_odds(orders: DataFrame, customers: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Each buyer's chance to order within ``days`` after the newest order of all.

    Customers are grouped by their pace of ordering and the time since their last order. A group's chance
    is the share of its members who ordered in the last ``days``, as seen from the day before
    those began, drawn towards the share of all in small groups. Orders without time are left out.
    """
    known = orders.where(F.col("ordered_at").isNotNull()).join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select("customer_id", "ordered_at")
    now = orders.select(F.max("ordered_at")).scalar()
    before = now - F.make_dt_interval(F.lit(days))
    came_back = known.where(F.col("ordered_at") > before).select("customer_id").distinct().withColumn("back", F.lit(1))
    past = _order_habits(known, before).join(came_back, "customer_id", "left").withColumn("back", F.coalesce("back", F.lit(0)))
    share = F.coalesce(past.agg(F.avg("back")).scalar(), F.lit(0.5))
    # A few dozen groups.
    odds = past.groupBy("pace", "idle").agg(F.sum("back").alias("back"), F.count(F.lit(1)).alias("n"))
    return _order_habits(known, now).join(F.broadcast(odds), ["pace", "idle"], "left").select(
        "customer_id", ((F.coalesce("back", F.lit(0)) + share * _PRIOR_CUSTOMERS)
                        / (F.coalesce("n", F.lit(0)) + _PRIOR_CUSTOMERS)).alias("return_probability"))
