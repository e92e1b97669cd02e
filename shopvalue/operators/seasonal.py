"""Revenue of the coming months from level, trend and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.reports import MONTH_FORMAT

SEASON = 12  # months


def _smoothed(y: Column, level_weight: float, trend_weight: float, season_weight: float) -> Column:
    """Level, trend and the last twelve seasonal offsets after all months of ``y``."""

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / SEASON

    first = F.slice(y, 1, SEASON)
    level = mean(first)
    start = F.struct(
        level.alias("level"),
        ((mean(F.slice(y, SEASON + 1, SEASON)) - level) / SEASON).alias("trend"),
        F.transform(first, lambda v: v - level).alias("season"),
    )

    def step(state: Column, value: Column) -> Column:
        before, season = state["level"] + state["trend"], state["season"]
        level = level_weight * (value - season[0]) + (1 - level_weight) * before
        trend = trend_weight * (level - state["level"]) + (1 - trend_weight) * state["trend"]
        offset = season_weight * (value - level) + (1 - season_weight) * season[0]
        return F.struct(
            level.alias("level"), trend.alias("trend"), F.concat(F.slice(season, 2, SEASON - 1), F.array(offset)).alias("season")
        )

    return F.aggregate(F.slice(y, SEASON + 1, F.size(y) - SEASON), start, step)


def seasonal_revenue_forecast(
    tx: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1, season_weight: float = 0.3
) -> DataFrame:
    """Revenue of each country in the next twelve months, by additive Holt-Winters smoothing.

    Months are those between the earliest and the latest sale of any country,
    at least 24 of them; a month without sales counts as zero.  Lines are summed
    per country and month before a country's months, as many as the calendar
    has, are gathered in one row.
    """
    dated = tx.where(F.col("InvoiceDate").isNotNull())
    number = (F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1).alias("_month")
    sums = dated.groupBy("Country", number).agg(F.sum("TotalPrice").cast("double").alias("_revenue"))
    first, last = sums.agg(F.min("_month"), F.max("_month")).first()
    if first is None or last - first + 1 < 2 * SEASON:
        raise ValueError(f"a seasonal forecast needs {2 * SEASON} months of sales, got {0 if first is None else last - first + 1}")
    by_month = sums.groupBy("Country").agg(F.map_from_entries(F.collect_list(F.struct("_month", "_revenue"))).alias("_found"))
    months = F.transform(
        F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.element_at("_found", m), F.lit(0.0))
    )
    state = by_month.select("Country", months.alias("_y")).select(
        "Country", _smoothed(F.col("_y"), level_weight, trend_weight, season_weight).alias("_end")
    )
    coming = state.select("Country", "_end", F.posexplode("_end.season").alias("_ahead", "_offset"))
    ahead = F.col("_ahead") + 1
    month = F.make_date(F.lit((last + 1) // 12), F.lit((last + 1) % 12 + 1), F.lit(1))
    return coming.select(
        "Country",
        F.date_format(F.add_months(month, F.col("_ahead")), MONTH_FORMAT).alias("month"),
        F.greatest(F.lit(0.0), F.col("_end.level") + ahead * F.col("_end.trend") + F.col("_offset")).alias("forecast"),
    )
