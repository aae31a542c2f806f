"""Forecast next week's demand per SKU."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from parcelyard.operators.cleaning import all_not_null
from parcelyard.operators.joins import join_null_safe
from parcelyard.scratch import staged

HALF_LIFE_DAYS = 28


def forecast_units(
    history: DataFrame, start_date: date, horizon_days: int = 7
) -> DataFrame:
    """Return ``(sku, batch_date, forecast)`` for every SKU in ``history`` and each day of the horizon.

    Warehouse volume has strong weekly seasonality, but a single SKU's daily sales are too noisy
    to estimate it. The forecast is therefore the expected order lines for that weekday times the
    SKU's units per warehouse order line. Both use exponential decay to favour recent weeks.
    """
    daily = staged(_daily_sales_without_bulk(history))
    daily = daily.withColumn("last_day", daily.agg(F.max("batch_date")).scalar())
    sales = daily.where(all_not_null("sku")).groupBy("sku").agg(_decayed_sum("units"))
    forecast_dates = [start_date + timedelta(offset) for offset in range(horizon_days)]
    shares = _weekday_shares(daily)
    forecasts = [
        struct(
            lit(day).alias("batch_date"),
            (col("units") * shares[day.weekday()]).alias("forecast"),
        )
        for day in forecast_dates
    ]
    return sales.select("sku", inline(array(*forecasts)))


def _daily_sales_without_bulk(history: DataFrame) -> DataFrame:
    """Aggregate daily ``lines`` and ``units`` per SKU, capping the quantity of one-off bulk orders.

    Each SKU's cap is the median of its daily maximum line quantity.
    """
    sizes = staged(
        history.groupBy(
            "batch_date", "sku", greatest("quantity", lit(0)).alias("size")
        ).count()
    )
    daily_max = sizes.groupBy("batch_date", "sku").agg(F.max("size").alias("size"))
    caps = daily_max.groupBy("sku").agg(
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").alias("usual")
    )
    return (
        join_null_safe(sizes, caps, ["sku"])
        .groupBy("batch_date", "sku")
        .agg(
            F.sum("count").alias("lines"),
            F.sum(col("count") * least("size", "usual")).alias("units"),
        )
    )


def _decayed_sum(column: str) -> Column:
    age_days = datediff("last_day", "batch_date")
    return F.sum(col(column) * F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias(column)


def _weekday_shares(daily: DataFrame) -> list[float]:
    """Return each weekday's mean daily lines as a share of all lines, Monday first. Missing days count as 0."""
    date_range = daily.agg(
        F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day")
    )
    calendar = date_range.select(
        explode(sequence(lit(0), datediff("last_day", "first_day"))).alias("age"),
        "last_day",
    ).select(
        date_sub("last_day", "age").alias("batch_date"),
        "last_day",
        lit(1).alias("days"),
    )
    weekdays = (
        daily.unionByName(calendar, allowMissingColumns=True)
        .groupBy(F.weekday("batch_date").alias("weekday"))
        .agg(_decayed_sum("lines"), _decayed_sum("days"))
        .fillna(0)
        .collect()
    )
    total_lines = sum(row.lines for row in weekdays)
    total_days = sum(row.days for row in weekdays)
    shares = {row.weekday: row.lines / row.days / total_lines for row in weekdays}
    return [shares.get(weekday, 1 / max(total_days, 1)) for weekday in range(7)]
