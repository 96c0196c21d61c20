"""Forecasts of revenue by state and of demand by product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.analytics import measures
from comptoir.analytics.products import with_purchase_month
from comptoir.functions.dates import truncate_to_day, month_index, truncate_to_month
from comptoir.functions.money import or_zero, ratio
from comptoir.learning.accuracy import mean_absolute_error
from comptoir.learning.linear import MONTHS, LinearModel, fit_linear_model
from comptoir.operators.summaries import scalar_aggregate
from comptoir.session import checkpoint, spooled

# Half-life, in days, of the past revenue weights used to allocate the forecast across states.
_SHARE_HALF_LIFE = 180
# Huber loss threshold: a day's influence is capped once its revenue exceeds this multiple of the expected value.
_HUBER_RATIO = 5
_SEASONAL_FACTORS = {"weekday": range(7), "month_of_year": MONTHS, "sale_day": range(4)}


def revenue_forecast(
    facts: DataFrame, group_col: str = "etat", horizon: int = 3
) -> DataFrame:
    """Forecast each group's monthly revenue for the next ``horizon`` months with a least-squares linear trend.

    All groups use the same date range, from the first to the last month with any order. Missing months
    count as 0 and contribute nothing to the regression sums, so no gap filling is needed.
    """
    monthly = checkpoint(
        facts.dropna(subset="ordered_at")
        .groupBy(group_col, truncate_to_month("ordered_at").alias("month"))
        .agg(measures.total_revenue())
    )
    date_range = scalar_aggregate(
        monthly, F.struct(F.min("month").alias("first"), F.max("month").alias("last"))
    )
    first_month = month_index("history.first")
    last_month = month_index("history.last")
    # Doubling the offset from the midpoint of the range makes it an integer, which keeps the sum exact.
    moment = F.sum(
        (2 * month_index("month") - first_month - last_month) * F.col("revenue")
    )
    num_months = (last_month - first_month + 1).cast("double")
    slope = ratio(F.col("moment") * 6, num_months * (num_months * num_months - 1))
    return (
        monthly.withColumn("history", date_range)
        .groupBy(group_col, "history")
        .agg(F.sum("revenue").alias("revenue"), moment.alias("moment"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1))))
        .select(
            group_col,
            "step",
            F.add_months("history.last", F.col("step")).alias("month"),
            (
                ratio("revenue", num_months)
                + slope * ((num_months - 1) / 2 + F.col("step"))
            ).alias("forecast"),
        )
    )


def daily_revenue_forecast(facts: DataFrame, cutoff: date, days: int = 92) -> DataFrame:
    """Return each state's ``actual`` and ``forecast`` revenue for ``days`` days starting at ``cutoff``.

    Small states are too noisy to model individually, so total revenue is forecast and then allocated to states.
    The model multiplies a trend by factors for weekday, month and the Black Friday weekend. It trains on
    days before the cutoff; days with no orders are treated as outages and excluded. ``baseline`` is the
    state's mean daily revenue over the same number of days before the cutoff.
    """
    last_day = cutoff + timedelta(days - 1)
    daily = checkpoint(
        facts.filter(
            F.col("etat").isNotNull() & (truncate_to_day("ordered_at") <= last_day)
        )
        .groupBy("etat", truncate_to_day("ordered_at").alias("jour"))
        .agg(measures.total_revenue())
    )
    train_df = daily.filter(F.col("jour") < cutoff)
    first_day = train_df.agg(F.min("jour")).first()[0] or cutoff
    trend = {"trend": F.log1p(F.datediff("jour", F.lit(first_day)) / 730)}
    seasonality = {
        "weekday": F.weekday("jour"),
        "month_of_year": F.month("jour"),
        "sale_day": _black_friday_offset("jour"),
    }

    revenue = F.greatest(F.sum("revenue").cast("double"), F.lit(0.0))
    model = _fit_robust_model(
        train_df.groupBy("jour")
        .agg(revenue.alias("label"))
        .withColumns(trend | seasonality)
    )

    age = F.datediff(F.lit(cutoff), "jour")
    decayed_revenue = F.sum(
        F.col("revenue").cast("double") * F.pow(0.5, age / _SHARE_HALF_LIFE)
    )
    states = train_df.groupBy("etat").agg(
        F.greatest(decayed_revenue, F.lit(0.0)).alias("claim"),
        ratio(or_zero(F.sum(F.when(age <= days, F.col("revenue")))), F.lit(days)).alias(
            "baseline"
        ),
    )
    return (
        states.withColumn(
            "share",
            F.zeroifnull(ratio("claim", scalar_aggregate(states, F.sum("claim")))),
        )
        .withColumn("jour", F.explode(F.sequence(F.lit(cutoff), F.lit(last_day))))
        .withColumns(trend | seasonality)
        .join(daily, ["etat", "jour"], "left")
        .select(
            "etat",
            "jour",
            or_zero("revenue").alias("actual"),
            F.round(F.col("share") * (model.prediction() if model else 0), 2).alias(
                "forecast"
            ),
            "baseline",
        )
    )


def _fit_robust_model(days: DataFrame) -> LinearModel | None:
    """Fit in two passes, downweighting outliers against the median, then against a fit that accounts for sale days."""
    expected = scalar_aggregate(days, F.median(F.nullifzero("label")))
    for _ in range(2):
        weighted = days.withColumn(
            "weight", F.least(ratio(_HUBER_RATIO * expected, "label"), F.lit(1.0))
        )
        if not (
            model := fit_linear_model(
                weighted, "poisson", ["trend"], _SEASONAL_FACTORS, prior_weight=0.1
            )
        ):
            break
        expected = model.prediction()
    return model


def daily_revenue_accuracy(forecasts: DataFrame) -> DataFrame:
    """Report the mean absolute error of the daily total across all states against the constant baseline."""
    totals = forecasts.groupBy("jour").agg(
        *(F.sum(name).alias(name) for name in ("actual", "forecast", "baseline"))
    )
    return mean_absolute_error(totals, "actual", "forecast")


def product_demand_smoothing(
    facts: DataFrame, items: DataFrame, alpha: float = 0.5, beta: float = 0.25
) -> DataFrame:
    """Estimate the level and trend of each product's monthly units (Holt's method) and forecast the next month.

    A product's series runs from its first sale to the last month in which any product sold. Units are
    aggregated by month before ``collect_list``, so the array size does not grow with sales volume.
    """
    series = spooled(
        with_purchase_month(items.dropna(subset="product_id"), facts)
        .groupBy("product_id", month_index("month").alias("month"))
        .count()
        .groupBy("product_id")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "units"
            ),
        )
    )

    def make_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(previous: Column, units: Column) -> Column:
        level = alpha * units + (1 - alpha) * (previous.level + previous.trend)
        return make_state(
            level, beta * (level - previous.level) + (1 - beta) * previous.trend
        )

    filled_units = F.transform(
        "months",
        lambda month: F.zeroifnull(F.try_element_at("units", month)).cast("double"),
    )
    remaining_units = F.slice("units", 2, F.size("units") - 1)
    smoothed = F.aggregate(
        remaining_units, make_state(F.col("units")[0], F.lit(0.0)), update_state
    )
    return (
        series.withColumn(
            "months", F.sequence("first", scalar_aggregate(series, F.max("last")))
        )
        .withColumn("units", filled_units)
        .select(
            "product_id", F.size("units").alias("months"), F.inline(F.array(smoothed))
        )
        .withColumn(
            "next_units", F.greatest(F.col("level") + F.col("trend"), F.lit(0.0))
        )
    )


def _black_friday_offset(date_col: str) -> Column:
    """Return days since Black Friday (the day after November's fourth Thursday) if 0 to 3, otherwise null."""
    black_friday = F.next_day(
        F.make_date(F.year(date_col), F.lit(11), F.lit(22)), "Friday"
    )
    offset = F.datediff(date_col, black_friday)
    return F.when(offset.between(0, 3), offset)
