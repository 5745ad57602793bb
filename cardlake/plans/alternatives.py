"""Cheaper cards that do much the same: similar rules text, lower price, no further colors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 3  # Alternatives listed per card.


def card_wordings(priced: DataFrame, kept: DataFrame) -> DataFrame:
    """``card_id, price, colors, words, wording`` of every priced card whose text has words.

    ``words`` are the distinct lower-cased pieces between white space of any
    kind, ``wording`` identifies that set, and ``colors`` is the sorted color identity.
    """
    words = F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower("text"), r"(?U)\s+"), "")))
    colors = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("color_id", F.array().cast("array<string>")))))
    cards = priced.select("card_id", "price").join(kept.select("card_id", words.alias("words"), colors.alias("colors")), "card_id")
    return cards.where(F.size("words") > 0).withColumn("wording", F.sha2(F.array_join("words", " "), 256))


def similar_wordings(wordings: DataFrame) -> DataFrame:
    """``wording, other, similarity`` for all pairs that share at least half of their joint words, both ways round.

    Such a pair shares a word among the rarer half of each set's words, so sets
    meet only there.  They are compared only if enough words follow the one
    they meet at.  Every wording is similar to itself.
    """
    each = wordings.select("wording", F.explode("words").alias("word"))
    rarity = each.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ordered = each.join(rarity, "word").groupBy("wording").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sets", "word"))), lambda w: w["word"]).alias("words"))
    half = F.slice("words", 1, F.floor(F.size("words") / 2).cast("int") + 1)
    met = ordered.select("wording", "words", F.posexplode(half).alias("place", "word"))
    met = met.withColumn("size", F.size("words")).withColumn("left", F.col("size") - F.col("place"))
    others = met.select("word", *[F.col(c).alias(f"other_{c}") for c in ("wording", "words", "size", "left")])
    both = F.col("size") + F.col("other_size")
    shared = F.size(F.array_intersect("words", "other_words"))
    return (met.join(others, "word").where(3 * F.least("left", "other_left") >= both)
            .select("wording", F.col("other_wording").alias("other"), both.alias("both"), shared.alias("shared"))
            .where(3 * F.col("shared") >= F.col("both")).distinct()
            .select("wording", "other", (F.col("shared") / (F.col("both") - F.col("shared"))).alias("similarity")))


def cheaper_alternatives(cards: DataFrame) -> DataFrame:
    """Up to three cheaper cards for each of ``cards`` (see :func:`card_wordings`), the most similar first.

    Cards of one wording and color identity have the same candidates, and of
    equally similar ones only the three cheapest can be listed.  So however many
    cards share a text, each is compared with a few offers only.
    """
    def first(df: DataFrame, keys: list[str], *order) -> DataFrame:
        """The best rows by ``order`` for each of ``keys``, with their ``rank``."""
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", place).where(F.col("rank") <= BEST)

    offers = first(cards.select(
        F.col("wording").alias("other"), F.col("colors").alias("other_colors"), F.col("card_id").alias("alternative_id"),
        F.col("price").alias("alternative_price")), ["other", "other_colors"], "alternative_price", "alternative_id").drop("rank")
    kinds = cards.select("wording", "colors").distinct()
    fitting = (kinds.join(similar_wordings(cards.select("wording", "words").dropDuplicates(["wording"])), "wording").join(offers, "other")
               .where(F.size(F.array_except("other_colors", "colors")) == 0))
    candidates = first(fitting, ["wording", "colors", "similarity"], "alternative_price", "alternative_id").drop("rank")
    cheaper = cards.drop("words").join(candidates, ["wording", "colors"]).where(F.col("alternative_price") < F.col("price"))
    return first(cheaper, ["card_id"], F.desc("similarity"), "alternative_price", "alternative_id").select(
        "card_id", "rank", "alternative_id", "similarity", "price", "alternative_price")
