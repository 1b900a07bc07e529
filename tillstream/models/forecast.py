"""One-week revenue forecast per category: a linear trend multiplied by weekday seasonality."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions import money
from tillstream.functions.money import finite_or_null, coalesce_zero
from tillstream.sources.files import materialize

_DAYS_PER_WEEK = 7
_BASELINE_DAYS = 28

# Outlier days (promotions, mistyped prices) are clipped to within this share of the median level.
_OUTLIER_SHARE = 0.25

# Scale factor for the weighted median, which requires integer weights.
_WEIGHT_STEPS = 1_000_000


def forecast_revenue(
    purchases: DataFrame, categories: DataFrame, half_life_days: float = 14
) -> DataFrame:
    """Forecast daily revenue for each of the ``categories`` over the last week and the next week.

    The last week is a backtest: ``forecast_total`` comes from a model fitted with that week held
    out, and can be compared with ``actual_total`` and ``baseline_total``, the unweighted mean of
    the preceding four weeks. The next week uses the same model, fitted through the last day.
    Training uses every day with any sales, with weights that halve every ``half_life_days``.
    """
    dated = purchases.where(F.isnotnull("event_date"))
    daily_totals = materialize(
        dated.groupBy("product_category", "event_date").agg(
            money.total("amount").alias("total")
        )
    )
    calendar = _build_daily_calendar(daily_totals, categories)

    in_baseline = F.col("day").between(
        1 - _DAYS_PER_WEEK - _BASELINE_DAYS, -_DAYS_PER_WEEK
    )
    category_window = Window.partitionBy("product_category")
    baseline_sum = money.total(F.when(in_baseline, F.col("total")), category_window)
    calendar = calendar.withColumn(
        "baseline_total", money.mean(baseline_sum, F.lit(_BASELINE_DAYS))
    )

    cutoff = F.when(F.col("day") > 0, 0).otherwise(-_DAYS_PER_WEEK)
    targets = calendar.where(F.col("day") > -_DAYS_PER_WEEK).withColumn(
        "cutoff", cutoff
    )
    model = _fit(daily_totals, categories, half_life_days)
    trend = F.col("intercept") + F.col("slope") * F.col("day")
    forecast = F.greatest(finite_or_null(trend * F.col("weekday_factor")), F.lit(0.0))
    return targets.join(
        model, ["product_category", "cutoff", "weekday"], "left"
    ).select(
        "product_category",
        "event_date",
        F.when(F.col("day") <= 0, F.col("total")).alias("actual_total"),
        "baseline_total",
        forecast.alias("forecast_total"),
    )


def _build_daily_calendar(daily_totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Return zero-filled totals per category and ``day``, the offset from the last event date."""
    last_date = daily_totals.agg(F.max("event_date")).scalar()
    anchored = categories.select(
        "product_category", last_date.alias("last_date")
    ).dropna()
    day = F.explode(
        F.sequence(F.lit(1 - _DAYS_PER_WEEK - _BASELINE_DAYS), F.lit(_DAYS_PER_WEEK))
    )
    calendar = anchored.withColumn("day", day).withColumn(
        "event_date", F.date_add("last_date", "day")
    )
    return calendar.join(
        daily_totals, ["product_category", "event_date"], "left"
    ).withColumns(
        {"total": money.zero_if_null("total"), "weekday": F.weekday("event_date")}
    )


def _fit(
    daily_totals: DataFrame, categories: DataFrame, half_life_days: float
) -> DataFrame:
    """Return the trend coefficients and seasonal factor for each category, cutoff and weekday."""
    last_date = daily_totals.agg(F.max("event_date")).scalar()
    category_names = categories.agg(F.collect_set("product_category")).scalar()
    age_days = F.col("cutoff") - F.col("day")
    history = (
        daily_totals.select("event_date")
        .distinct()
        .withColumns(
            {"day": F.datediff("event_date", last_date), "names": category_names}
        )
        .withColumn("product_category", F.explode("names"))
        .join(daily_totals, ["product_category", "event_date"], "left")
        .withColumn("cutoff", F.explode(F.lit([-_DAYS_PER_WEEK, 0])))
        .where(age_days >= 0)
        .withColumns(
            {
                "total": coalesce_zero(money.as_double("total")),
                "weekday": F.weekday("event_date"),
                "weight": F.pow(0.5, age_days / half_life_days),
            }
        )
    )
    series_window = Window.partitionBy("cutoff", "product_category")

    def weighted_mean(value: Column) -> Column:
        total_weight = F.sum(F.when(value.isNotNull(), F.col("weight"))).over(
            series_window
        )
        return F.try_divide(
            F.sum(value * F.col("weight")).over(series_window), total_weight
        )

    def weighted_median(value_col: str, window: WindowSpec) -> Column:
        return F.percentile(
            value_col, 0.5, F.ceil(F.col("weight") * _WEIGHT_STEPS)
        ).over(window)

    # Drop the days before a category's first sale, which carry no information about its level.
    sales_started = F.bool_or(F.col("total") != 0).over(series_window.orderBy("day"))
    history = history.withColumn("on_sale", sales_started).where("on_sale")

    # Pool weekday seasonality across categories, as small ones have too little data to estimate it.
    normalized = history.withColumn(
        "relative", F.try_divide("total", weighted_mean(F.col("total")))
    )
    weekday_factor = weighted_median(
        "relative", Window.partitionBy("cutoff", "weekday")
    )
    with_seasonality = normalized.withColumn("weekday_factor", weekday_factor)

    adjusted = with_seasonality.withColumn(
        "level", F.try_divide("total", "weekday_factor")
    )
    adjusted = adjusted.where(F.isnotnull("level")).withColumn(
        "usual", weighted_median("level", series_window)
    )
    lower_bound, upper_bound = (
        F.col("usual") * (1 + sign * _OUTLIER_SHARE) for sign in (-1, 1)
    )
    level = F.least(F.greatest("level", lower_bound), upper_bound)
    day = F.col("day")
    with_means = adjusted.withColumns(
        {"mean_level": weighted_mean(level), "mean_day": weighted_mean(day)}
    )
    offset = day - F.col("mean_day")
    slope = coalesce_zero(
        F.try_divide(
            weighted_mean(offset * (level - F.col("mean_level"))),
            weighted_mean(offset**2),
        )
    )
    with_trend = with_means.withColumn("slope", slope).withColumn(
        "intercept", F.col("mean_level") - F.col("slope") * F.col("mean_day")
    )
    return with_trend.select(
        "product_category", "cutoff", "weekday", "weekday_factor", "slope", "intercept"
    ).distinct()
