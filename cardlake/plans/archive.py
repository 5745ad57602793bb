"""A lasting archive of store prices, fed by price documents that each hold only their last days.

Every delivery has a number that rises with time.  A merge writes only the quotes
that are new or differ from the archive as earlier deliveries left it, into a
version of its own.  So a repeated or restarted delivery writes the same rows
again, the archive grows with the quotes rather than with the deliveries, and
readers take each quote's newest version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import columns as X
from cardlake.operators import prices as P
from cardlake.streaming import versioned

QUOTE_KEYS = ("card_id", "channel", "store", "series", "date")


def store_quotes(docs: DataFrame) -> DataFrame:
    """Every priced quote of every store: the quote keys, the store's currency and the price as quoted.

    Unreadable dates and prices give no row; where two date texts name the same
    day, the highest price counts.
    """
    any_object = "map<string,variant>"
    channels = F.array(*[F.struct(F.lit(c).alias("channel"), F.try_variant_get("v", f"$.{c}", any_object).alias("stores"))
                         for c in P.CHANNELS])
    stores = P.readable_payloads(docs).select("card_id", F.inline(channels)).select(
        "card_id", "channel", F.explode("stores").alias("store", "quotes"))
    currency = F.try_variant_get("quotes", "$.currency", "variant")
    series = F.array(*[F.struct(F.lit(kind).alias("series"), F.try_variant_get("quotes", f"$.{kind}", any_object).alias("days"))
                       for kind in P.SERIES_KINDS])
    per_series = stores.select(
        "card_id", "channel", "store",
        F.when(F.schema_of_variant(currency) == "STRING", F.try_variant_get(currency, "$", "string")).alias("currency"),
        F.inline(series))
    quotes = per_series.select("card_id", "channel", "store", "currency", "series", F.explode("days").alias("day", "quote")).select(
        "card_id", "channel", "store", "series", X.lenient_date("day").alias("date"), "currency",
        X.numeric_text(F.try_variant_get("quote", "$", "string")).alias("price"))
    # A card's store has one currency.  As a key it leaves only numbers to aggregate, which needs no sort.
    # Filtering afterwards spares reading every price text twice.
    return (quotes.groupBy(*QUOTE_KEYS, "currency").agg(F.max("price").alias("price"))
            .where(F.col("date").isNotNull() & F.col("price").isNotNull()))


def merge_delivery(spark: SparkSession, docs: DataFrame, archive: str, delivery: int) -> None:
    """Merge a price document into the archive folder as delivery number ``delivery``.

    Only archived quotes within the delivery's dates are read.
    """
    quotes = store_quotes(docs)
    earlier = versioned.read_versions(spark, archive, upto=delivery - 1)
    if earlier is None:
        versioned.write_version(quotes, archive, delivery)
        return
    quotes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, last = quotes.agg(F.min("date"), F.max("date")).first()
        known = versioned.latest_per_key(earlier.where(F.col("date").between(F.lit(first), F.lit(last))), QUOTE_KEYS)
        same = [F.col(f"new.{k}") == F.col(f"known.{k}") for k in (*QUOTE_KEYS, "price")]
        same.append(F.col("new.currency").eqNullSafe(F.col("known.currency")))
        versioned.write_version(quotes.alias("new").join(known.alias("known"), same, "left_anti"), archive, delivery)
    finally:
        quotes.unpersist()


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archive after all deliveries: one row per card, channel, store, series and date."""
    return versioned.latest_per_key(spark.read.parquet(archive), QUOTE_KEYS)
