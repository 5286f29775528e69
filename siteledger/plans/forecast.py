"""Material demand: days of stock cover and a weekly forecast using exponential smoothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    call_function,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from siteledger.functions.aggregates import total
from siteledger.functions.quantities import AMOUNT_TYPE, parse_amount
from siteledger.functions.text import normalize_name
from siteledger.functions.times import utc_date, utc_week_start
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import latest_snapshot_date
from siteledger.plans.movements import is_install
from siteledger.session import materialize
from siteledger.sources.requests import get_request_items
from siteledger.vocabulary import NO_ASSET_PLACEHOLDER

# Candidate weights of a week relative to the following week: 0 repeats the last week, 1 is the unweighted mean.
DECAY_FACTORS = (0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
# Number of weeks before the holdout used to select the decay factor by walk-forward validation.
_VALIDATION_WEEKS = 3


def aggregate_weekly_demand(requests: DataFrame) -> DataFrame:
    """Count installs per material and week, for items without an asset number."""
    grouped = _get_material_installs(requests).groupBy(
        "material_name", utc_week_start("posted_at").alias("week_start")
    )
    return grouped.agg(count("*").alias("demand"))


def days_of_cover(stock: DataFrame, requests: DataFrame, days: int = 28) -> DataFrame:
    """Estimate how many days stock will last for each material ``used`` in the ``days`` before the stock snapshot."""
    snapshot_date = latest_snapshot_date(stock, "snapshot_date")
    posted_date = utc_date("posted_at")
    recent_requests = requests.filter(
        (posted_date < snapshot_date) & (posted_date >= date_sub(snapshot_date, days))
    )
    stock_and_usage = union_by_name(
        stock.select("material_name", parse_amount("qty").alias("on_hand")),
        _get_material_installs(recent_requests, "qty").select(
            "material_name", parse_amount("qty").alias("used")
        ),
    )
    sum_exprs = [total(name, AMOUNT_TYPE).alias(name) for name in ("on_hand", "used")]
    raw_name_totals = stock_and_usage.groupBy("material_name").agg(*sum_exprs)
    material_totals = (
        raw_name_totals.groupBy(normalize_name("material_name").alias("material"))
        .agg(*sum_exprs)
        .filter(col("used") > 0)
    )
    return material_totals.withColumn(
        "days_of_cover", call_function("div", col("on_hand") * days, col("used"))
    )


def forecast_demand(requests: DataFrame, holdout_weeks: int = 2) -> DataFrame:
    """Return ``actual`` demand for the log's last ``holdout_weeks`` weeks, with a ``forecast`` from earlier weeks.

    The forecast is an exponentially weighted mean in which weeks without demand count as 0. All materials share
    one decay factor, selected to minimize squared error on the validation weeks before the holdout.
    """
    last_week = requests.agg(utc_week_start(F.max("posted_at"))).scalar()
    # The last training week has age 0, and the holdout weeks have negative ages.
    age = (datediff("last_week", "week_start") / 7).cast("int") - holdout_weeks
    demand = materialize(
        aggregate_weekly_demand(requests)
        .withColumn("last_week", last_week)
        .withColumn("age", age)
    )

    squared_error = sum(
        F.pow(_demand_at_age(week) - _weighted_mean_demand(from_age=week + 1), 2)
        for week in range(_VALIDATION_WEEKS)
    )
    fitted = (
        demand.withColumn("weeks", demand.agg(F.max("age") + 1).scalar())
        .withColumn("decay", explode(lit(list(DECAY_FACTORS))))
        .groupBy("material_name", "last_week", "weeks", "decay")
        .agg(
            squared_error.cast("decimal(38,6)").alias("error"),
            bround(_weighted_mean_demand(from_age=0), 6).alias("forecast"),
            array(
                *[
                    _demand_at_age(weeks_back - holdout_weeks)
                    for weeks_back in range(holdout_weeks)
                ]
            ).alias("actuals"),
            F.max("age").alias("first_age"),
        )
        .filter(col("first_age") >= 0)
    )
    validation_errors = fitted.groupBy("decay").agg(F.sum("error").alias("error"))
    best_decay = validation_errors.agg(
        min_by("decay", struct("error", -col("decay")))
    ).scalar()
    week_start = date_sub("last_week", col("weeks_back") * 7).alias("week_start")
    return (
        fitted.filter(col("decay") == best_decay)
        .select("*", posexplode("actuals").alias("weeks_back", "actual"))
        .select("material_name", week_start, "actual", "forecast")
    )


def _demand_at_age(age: int) -> Column:
    return total(when(col("age") == age, col("demand")))


def _weighted_mean_demand(from_age: int) -> Column:
    """Return a material's exponentially weighted mean demand over the log's weeks aged ``from_age`` or older."""
    decay = col("decay")
    relative_age = col("age") - from_age
    num_weeks = col("weeks") - from_age
    weighted_sum = total(
        when(relative_age >= 0, col("demand") * F.pow(decay, relative_age)), "double"
    )
    total_weight = when(decay == 1, num_weeks).otherwise(
        (1 - F.pow(decay, num_weeks)) / (1 - decay)
    )
    return when(num_weeks > 0, weighted_sum / total_weight).otherwise(0.0)


def _get_material_installs(requests: DataFrame, *columns: str) -> DataFrame:
    items = get_request_items(
        requests, "posted_at", "item_type", "name", "asset_id", *columns
    )
    installs = items.filter(
        is_install()
        & (col("asset_id") == NO_ASSET_PLACEHOLDER)
        & col("name").isNotNull()
    )
    return installs.withColumnRenamed("name", "material_name")
