"""Forecast card prices from the history of all cards, and test the forecasts on the last known week.

A single card's prices are too noisy to tell a trend, so the daily growth is
estimated over all cards together and applied to each card's last price.  Growth
that could be chance counts as none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 7  # Days ahead.
TREND_DAYS = 28  # Days that growth is learned from, and carried on for at most.


def daily_prices(card_price: DataFrame) -> DataFrame:
    """One ``price`` per card and date, the highest."""
    return card_price.groupBy("card_id", "date").agg(F.max("price").cast("double").alias("price"))


def common_growth(history: DataFrame, until: Column) -> DataFrame:
    """One row with ``growth``: the mean daily change of the logarithm of price in the weeks up to ``until``.

    It is 0 within two standard errors, which are taken over cards.
    """
    recent = history.where((F.col("price") > 0) & (F.col("date") > F.date_sub(until, TREND_DAYS)))
    day, log = F.unix_date("date").cast("double"), F.log("price")
    cards = recent.groupBy("card_id").agg(F.regr_sxy(log, day).alias("xy"), F.regr_sxx(log, day).alias("xx"))
    xy, xx = F.col("xy"), F.col("xx")
    sums = cards.agg(F.sum(xy).alias("xy"), F.sum(xx).alias("xx"), F.sum(xy * xy).alias("a"), F.sum(xy * xx).alias("b"), F.sum(xx * xx).alias("c"))
    growth = F.try_divide("xy", "xx")
    error = F.try_divide(F.sqrt(F.greatest(F.lit(0.0), F.col("a") - 2 * growth * F.col("b") + growth * growth * F.col("c"))), F.col("xx"))
    return sums.select(F.coalesce(F.when(F.abs(growth) > 2 * error, growth), F.lit(0.0)).alias("growth"))


def last_prices(history: DataFrame) -> DataFrame:
    return history.groupBy("card_id").agg(F.max("date").alias("_last"), F.max_by("price", "date").alias("last_price"))


def predicted(growth: Column) -> Column:
    """The price at ``date``, given ``last_price`` at ``_last``."""
    return F.col("last_price") * F.exp(growth * F.least(F.datediff("date", "_last"), F.lit(TREND_DAYS)))


def tested_forecast(daily: DataFrame) -> DataFrame:
    """Forecasts for the last ``HORIZON`` days of the table beside the actual prices, made from earlier prices only."""
    cutoff = F.date_sub(daily.select(F.max("date")).scalar(), HORIZON)
    known = daily.where(F.col("date") <= cutoff)
    growth = common_growth(known, cutoff).scalar()
    return daily.where(F.col("date") > cutoff).join(last_prices(known), "card_id").select(
        "card_id", "date", "price", "last_price", predicted(growth).alias("predicted"))


def coming_forecast(daily: DataFrame) -> DataFrame:
    """``card_id, date, last_price, predicted`` for the ``HORIZON`` days after the table's latest date."""
    latest = daily.select(F.max("date")).scalar()
    growth = common_growth(daily, latest).scalar()
    days = F.explode(F.sequence(F.date_add(latest, 1), F.date_add(latest, HORIZON)))
    return last_prices(daily).withColumn("date", days).select("card_id", "date", "last_price", predicted(growth).alias("predicted"))
