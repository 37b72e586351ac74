"""Daily sales forecasts per store, using one intercept per weekday and a shared linear trend."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.measures import Period, filter_finite_amounts

DAYS_PER_WEEK = 7


def fit_store_models(
    sales: DataFrame, stores: DataFrame, training_period: Period
) -> DataFrame:
    """Fit each store's daily ``slope`` and Monday-to-Sunday intercepts (``levels``) by least squares.

    All stores share one calendar, so the fit has a closed form that needs only eight sums over a
    store's orders; days without orders contribute zero. Day indices are relative to ``day_zero``.
    """
    if training_period.days <= DAYS_PER_WEEK:
        raise ValueError("telling a trend from the weekdays takes more than a week")
    offsets = [
        (weekday - training_period.start.weekday()) % DAYS_PER_WEEK
        for weekday in range(DAYS_PER_WEEK)
    ]
    days_by_weekday = [
        range(offset, training_period.days, DAYS_PER_WEEK) for offset in offsets
    ]
    mean_days = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day) ** 2
        for days, mean_day in zip(days_by_weekday, mean_days)
        for day in days
    )

    order_ts = F.col("order_timestamp")
    amount = F.col("order_amount")
    weekday = F.weekday(order_ts)
    centred_day = (
        F.datediff(order_ts, F.lit(training_period.start)) - F.lit(mean_days)[weekday]
    )
    means = [
        F.sum(F.when(weekday == w, amount)) / len(days_by_weekday[w])
        for w in range(DAYS_PER_WEEK)
    ]
    store_stats = (
        filter_finite_amounts(sales)
        .filter(training_period.holds(order_ts))
        .groupBy("store_id")
        .agg(
            (F.sum(centred_day * amount) / sum_of_squares).alias("slope"),
            F.array(*means).alias("means"),
        )
    )
    slope = F.coalesce("slope", F.lit(0.0))
    levels = [
        F.coalesce(F.get("means", w), F.lit(0.0)) - slope * mean_days[w]
        for w in range(DAYS_PER_WEEK)
    ]
    return stores.join(store_stats, "store_id", "left").select(
        "store_id",
        F.lit(training_period.start).alias("day_zero"),
        slope.alias("slope"),
        F.array(*levels).alias("levels"),
    )


def forecast_revenue(coefficients: DataFrame, period: Period) -> DataFrame:
    """Forecast each store's revenue for each day of the period, clipped at zero."""
    dates = F.sequence(F.lit(period.start), F.lit(period.end - timedelta(days=1)))
    forecast_date = F.col("forecast_date")
    prediction = F.col("levels")[F.weekday(forecast_date)] + F.col(
        "slope"
    ) * F.datediff(forecast_date, "day_zero")
    return coefficients.withColumn("forecast_date", F.explode(dates)).select(
        "store_id",
        forecast_date,
        F.greatest(prediction, F.lit(0.0)).alias("forecast_revenue"),
    )
