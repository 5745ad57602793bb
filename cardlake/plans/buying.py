"""Where to buy: which stores together offer most of a set's cards, and what they cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sells digital cards only.
DIGITAL_STORE = "cardhoarder"


def latest_offers(closes: DataFrame) -> DataFrame:
    """``card_id, store_key, usd``: each store's latest dollar price for the normal finish of a card, however old."""
    retail = closes.where((F.col("price_list") == "retail") & (F.col("finish") == "normal")
                          & (F.col("store_key") != DIGITAL_STORE) & F.col("close_usd").isNotNull())
    return retail.groupBy("card_id", "store_key").agg(F.max_by("close_usd", "day").alias("usd"))


def set_buying_plan(sets: DataFrame, offers: DataFrame) -> DataFrame:
    """Per set and number of stores: the stores that offer most of its cards, and among equals cost least.

    Every combination of a set's stores is tried, so the work doubles with each
    store that sells cards; there are a handful.  Combinations are summed up in
    each task before the shuffle, so a set may hold most of the cards.
    """
    members = sets.select("set_code", F.explode("cards.uuid").alias("card_id")).where(F.col("card_id").isNotNull()).distinct()
    prices = offers.groupBy("card_id").agg(F.map_from_entries(F.collect_list(F.struct("store_key", "usd"))).alias("_prices"))
    offered = members.join(prices, "card_id")
    stores = offered.select("set_code", F.explode(F.map_keys("_prices")).alias("_store")).groupBy("set_code").agg(
        F.sort_array(F.collect_set("_store")).alias("_stores"))
    # Each store joins every combination made of the stores before it.
    choices = stores.select("set_code", F.explode(F.aggregate("_stores", F.array(F.array().cast("array<string>")), lambda made, store: F.concat(
        made, F.transform(made, lambda chosen: F.array_append(chosen, store))))).alias("_chosen")).where(F.size("_chosen") > 0)
    cheapest = F.array_min(F.transform("_chosen", lambda s: F.try_element_at("_prices", s)))
    totals = offered.join(choices, "set_code").select("set_code", "_chosen", cheapest.alias("_usd")).groupBy("set_code", "_chosen").agg(
        F.count("_usd").alias("offered"), F.sum("_usd").alias("cost_usd"))
    best = totals.groupBy("set_code", F.size("_chosen").alias("stores_used")).agg(
        F.min(F.struct((-F.col("offered")).alias("_missing"), "cost_usd", "_chosen", "offered")).alias("_best"))
    sizes = members.groupBy("set_code").agg(F.count("*").alias("cards"))
    return best.join(sizes, "set_code").select(
        "set_code", "stores_used", F.array_join("_best._chosen", ",").alias("stores"), "cards", "_best.offered", "_best.cost_usd")
