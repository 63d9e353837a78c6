"""Forecast daily product demand using a linear trend and multiplicative weekday seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.models.evaluation import Predictions
from tillroll.scratch import materialize

# Prior weight, in purchases, for shrinking a product's seasonality towards the overall seasonality.
_PRIOR_PURCHASES = 200


def forecast_product_demand(
    archive: DataFrame, cutoff: date, horizon_days: int = 14, half_life_days: float = 56
) -> Predictions:
    """Return ``actual`` and ``forecast`` per product and day of the horizon starting at ``cutoff``.

    The model is fitted on all days before the cutoff, with trend weights decaying exponentially
    by ``half_life_days``. Absolute error is reported for both the model and a seasonal naive
    baseline that repeats the last week.
    """
    daily_demand = materialize(_build_daily_demand(archive, cutoff, horizon_days))
    product_window = Window.partitionBy("product")
    weekday_window = Window.partitionBy("product", "weekday")
    offset = F.col("offset")
    demand = F.col("demand")
    past_demand = F.col("past_demand")
    expected = F.avg(past_demand).over(product_window) * F.count(past_demand).over(
        weekday_window
    )
    seasonal_index = (
        F.sum(past_demand).over(weekday_window)
        + _PRIOR_PURCHASES * F.col("overall_season")
    ) / (expected + _PRIOR_PURCHASES)
    level = F.try_divide(past_demand, "season")
    forecast = _fit_trend(level, F.pow(2.0, offset / half_life_days)) * F.col("season")
    forecasts = materialize(
        daily_demand.join(_compute_weekday_seasonality(daily_demand), "weekday", "left")
        .withColumn("season", F.coalesce(seasonal_index, F.lit(1.0)))
        .withColumn(
            "last_week",
            F.max(F.when(offset.between(-7, -1), demand)).over(weekday_window),
        )
        .withColumn("forecast", F.greatest(forecast, F.lit(0.0)))
        .filter(offset >= 0)
        .withColumn("forecast_day", F.date_add(F.lit(cutoff), offset))
    )
    metrics = forecasts.agg(
        F.sum(demand).alias("total_actual"),
        F.sum(F.abs(demand - F.col("forecast"))).alias("model_error"),
        F.sum(F.abs(demand - F.col("last_week"))).alias("last_week_error"),
    )
    result = forecasts.select(
        "product", "forecast_day", demand.alias("actual"), "forecast"
    )
    return Predictions(result, metrics.first().asDict())


def _fit_trend(level: Column, weight: Column) -> Column:
    """Fit weighted least squares to each product's non-null levels and predict at every offset."""
    product_window = Window.partitionBy("product")
    day = F.col("offset").cast("double")
    weight = F.when(level.isNotNull(), weight)

    def mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(product_window),
            F.sum(weight).over(product_window),
        )

    variance = mean(day * day) - mean(day) * mean(day)
    slope = F.try_divide(mean(day * level) - mean(day) * mean(level), variance)
    has_slope = F.count(level).over(product_window) > 1
    return mean(level) + F.when(has_slope, slope).otherwise(0) * (day - mean(day))


def _build_daily_demand(
    archive: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build a zero-filled daily series through the horizon for products seen before ``cutoff``.

    ``offset`` is in days from the cutoff. ``past_demand`` is set only on training days, which
    exclude days before the archive begins. The week before the cutoff always has rows.
    """
    offset = F.col("offset")
    daily_counts = (
        archive.filter(F.isnotnull("product"))
        .groupBy("product", F.datediff("request_date", F.lit(cutoff)).alias("offset"))
        .agg(F.count("*").alias("demand"))
    )
    first_offset = archive.agg(
        F.datediff(F.min("request_date"), F.lit(cutoff))
    ).scalar()
    return (
        daily_counts.groupBy("product")
        .agg(F.min(offset).alias("first_seen"))
        .filter("first_seen < 0")
        .withColumn("start", F.least(first_offset, F.lit(-7)))
        .select(
            "product",
            F.explode(F.sequence("start", F.lit(horizon_days - 1))).alias("offset"),
        )
        .join(daily_counts, ["product", "offset"], "left")
        .fillna(0, ["demand"])
        .withColumn("weekday", F.pmod(offset, F.lit(7)))
        .withColumn(
            "past_demand", F.when(offset.between(first_offset, -1), F.col("demand"))
        )
    )


def _compute_weekday_seasonality(daily_demand: DataFrame) -> DataFrame:
    """Return the seven seasonal indices: each weekday's mean demand divided by the overall mean."""
    mean_demand = F.avg("past_demand")
    weekday_means = daily_demand.groupBy("weekday").agg(mean_demand.alias("mean"))
    seasonal_index = F.try_divide("mean", daily_demand.agg(mean_demand).scalar())
    return F.broadcast(
        weekday_means.select("weekday", seasonal_index.alias("overall_season"))
    )
