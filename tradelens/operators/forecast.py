"""Daily sales series of shops, and forecasts of the coming week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.columns import calendar_day, zero_if_null
from tradelens.operators.retail import dated_sales

WEEK = 7


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per shop and calendar day (``shop, date, units``); days without sales are absent.

    Shops are compared without spaces at either end, and sales without a calendar
    date are left out.
    """
    dated = dated_sales(sales).select(F.trim("shop").alias("shop"), calendar_day("day").alias("date"), "quantity")
    return dated.where("date is not null").groupBy("shop", "date").agg(zero_if_null(F.sum("quantity"), 0.0).alias("units"))


def weekly_forecast(daily: DataFrame, keep: float = 0.98) -> DataFrame:
    """Forecast of every shop's units for its last known week and the week after.

    ``daily`` has ``shop, date, units``; missing days from the table's first to its
    last day count as 0.  A forecast is the shop's mean day, in which each day weighs
    ``keep`` times as much as the next, times what the weekday sells over all shops
    against a mean day.  The last known week is forecast from the days before it only,
    so it tells how far the coming one can be trusted.  Returns 14 rows per shop:
    ``shop, day`` (yyyyMMdd), ``actual`` (null for days to come) and ``forecast``.

    A shop's history is summed up where it lies, never listed day by day; one row for
    each weekday is all that is collected.
    """
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return daily.select("shop", F.lit(0).alias("day"), F.col("units").alias("actual"), F.col("units").alias("forecast"))
    known = [last - timedelta(days=WEEK), last]
    units = lambda end: F.when(F.col("date") <= F.lit(end), F.col("units"))
    by_weekday = daily.groupBy(F.weekday("date")).agg(*[zero_if_null(F.sum(units(end)), 0.0) for end in known])
    sums = {row[0]: row[1:] for row in by_weekday.collect()}
    levels = [
        zero_if_null(F.sum(units(end) * F.pow(F.lit(keep), F.date_diff(F.lit(end), "date"))), 0.0)
        / sum(keep**i for i in range(max(1, (end - first).days + 1)))
        for end in known
    ]
    shops = daily.groupBy("shop").agg(*[level.alias(f"level{i}") for i, level in enumerate(levels)])
    factors = [weekday_factors({day: s[i] for day, s in sums.items()}, first, end) for i, end in enumerate(known)]
    days = F.explode(F.sequence(F.lit(last - timedelta(days=WEEK - 1)), F.lit(last + timedelta(days=WEEK)))).alias("date")
    wanted = shops.select("*", days).join(daily, ["shop", "date"], "left")
    past = F.col("date") <= F.lit(last)
    factor = lambda i: F.get(F.array(*map(F.lit, factors[i])), F.weekday("date"))
    return wanted.select(
        "shop",
        F.date_format("date", "yyyyMMdd").cast("int").alias("day"),
        F.when(past, zero_if_null("units", 0.0)).alias("actual"),
        F.when(past, F.col("level0") * factor(0)).otherwise(F.col("level1") * factor(1)).alias("forecast"),
    )


def weekday_factors(sums: dict[int, float], first: date, last: date) -> list[float]:
    """Units of a mean Monday, Tuesday, ... against those of a mean day; 1 where nothing is known."""
    days = (last - first).days + 1
    mean = sum(sums.values()) / days if days > 0 else 0.0
    factors = []
    for weekday in range(WEEK):
        count = sum((first + timedelta(days=i)).weekday() == weekday for i in range(max(days, 0)))
        factors.append(sums.get(weekday, 0.0) / count / mean if count and mean > 0 else 1.0)
    return factors
