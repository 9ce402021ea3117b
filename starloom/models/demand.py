"""Daily unit demand forecasting per product category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.amounts import total
from starloom.functions.dates import day
from starloom.plans.datasets import open_datasets
from starloom.plans.facts import with_current_category
from starloom.storage.scratch import materialize

# Window lengths in days. All are whole weeks, so that every weekday has equal weight.
_LEVEL_DAYS = 28
_SHARE_DAYS = 182
_YEAR_DAYS = 364
# Units added to a seasonal ratio's numerator and denominator, shrinking it towards 1 when volume is too low to trust.
_WEEKDAY_DAMPING, _YEARLY_DAMPING = 100, 2000


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 9, 2),
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily units for each category, starting at the cutoff."""
    datasets = open_datasets(spark, data_dir)
    return forecast_demand(
        datasets.sales(), datasets.products(category=True), cutoff, horizon_days
    )


def forecast_demand(
    sales: DataFrame, products: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Forecast demand, returning one row per day for each category with sales before the cutoff.

    The forecast is top-down, since a single category is too noisy to estimate seasonality: total demand is forecast
    first, then allocated to categories by their share of units over the last six months.
    """
    offset = F.datediff("order_date", day(cutoff))
    order_lines = sales.filter(F.col("quantity") > 0).select(
        "product_number", "quantity", offset.alias("offset")
    )
    categorised = with_current_category(
        order_lines.filter(F.col("offset") < horizon_days), products
    )
    daily = materialize(
        categorised.groupBy("category", "offset").agg(F.sum("quantity").alias("units"))
    )

    history = daily.filter(F.col("offset") < 0)
    totals = dict(
        history.filter(F.col("offset") >= -_YEAR_DAYS - _LEVEL_DAYS)
        .groupBy("offset")
        .sum("units")
        .collect()
    )
    share = total(F.when(F.col("offset") >= -_SHARE_DAYS, F.col("units"))) / max(
        _sum_units(totals, -_SHARE_DAYS, 0), 1
    )
    total_forecast = F.posexplode(
        F.lit(_forecast_total_demand(totals, horizon_days))
    ).alias("offset", "overall")
    category_days = (
        history.groupBy("category")
        .agg(share.alias("share"))
        .select("category", "share", total_forecast)
    )
    return category_days.join(daily, ["category", "offset"], "left").select(
        "category",
        F.date_add(day(cutoff), "offset").alias("forecast_date"),
        F.zeroifnull("units").alias("actual_units"),
        (F.col("share") * F.col("overall")).alias("forecast_units"),
    )


def _forecast_total_demand(
    daily_totals: dict[int, int], horizon_days: int
) -> list[float]:
    """Forecast total daily units as the recent level multiplied by day-of-week and yearly seasonal factors."""
    level = _sum_units(daily_totals, -_LEVEL_DAYS, 0) / _LEVEL_DAYS
    by_weekday = [
        _sum_units(daily_totals, weekday - _YEAR_DAYS, 0, step=7) + _WEEKDAY_DAMPING
        for weekday in range(7)
    ]
    units_before = _sum_units(daily_totals, -_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS)
    units_after = _sum_units(daily_totals, -_YEAR_DAYS, -_YEAR_DAYS + _LEVEL_DAYS)
    # If sales only began during last year's comparison window, the ramp-up would be mistaken for seasonality.
    has_baseline = (
        _sum_units(
            daily_totals, -_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS - _LEVEL_DAYS + 7
        )
        * 8
        > units_before
    )
    yearly_factor = (
        (units_after + _YEARLY_DAMPING) / (units_before + _YEARLY_DAMPING)
        if has_baseline
        else 1
    )
    return [
        level * yearly_factor * 7 * by_weekday[offset % 7] / sum(by_weekday)
        for offset in range(horizon_days)
    ]


def _sum_units(
    daily_totals: dict[int, int], start: int, stop: int, step: int = 1
) -> int:
    return sum(daily_totals.get(offset, 0) for offset in range(start, stop, step))
