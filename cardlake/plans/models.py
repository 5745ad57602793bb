"""Learned checks of the analyses' questions, each predicted out of fold.

* Do a creature's colored mana symbols (and its cost) predict its stats?
* Do the amount of rules text and keywords (and cost) predict its stats?
* Does how often a card was reprinted predict its latest price?

All models are ridge regressions; that of prices fits their logarithm, as prices
are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators import learn as L

PIPS = ("W", "U", "B", "R", "G")


def pip_count(mana_cost: str, symbol: str) -> F.Column:
    """Occurrences of ``{symbol}`` in the cost text (0 when the cost is empty or null)."""
    text = F.coalesce(F.col(mana_cost), F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit("{" + symbol + "}"), F.lit("")))) / (len(symbol) + 2)


def predict_power_from_pips(creep: DataFrame, card_mana: DataFrame) -> DataFrame:
    rows = creep.join(card_mana.select("card_id", "mana_cost"), "card_id").select(
        "card_id", "cmc", (F.col("power_int") + F.col("toughness_int")).alias("stats"),
        *[pip_count("mana_cost", s).alias(s) for s in PIPS])
    out = L.cross_fitted(rows, "card_id", [*PIPS, "cmc"], "stats")
    return out.select("card_id", F.col("stats").cast("int").alias("stats"), "predicted")


def predict_power_from_text(creep: DataFrame, keyword_points: DataFrame) -> DataFrame:
    rows = creep.join(keyword_points.select("card_id", "txt_len"), "card_id").select(
        "card_id", "cmc", "keyword_points", F.coalesce("txt_len", F.lit(0)).alias("txt_len"),
        (F.col("power_int") + F.col("toughness_int")).alias("stats"))
    out = L.cross_fitted(rows, "card_id", ["keyword_points", "txt_len", "cmc"], "stats")
    return out.select("card_id", F.col("stats").cast("int").alias("stats"), "predicted")


def predict_price_from_reprints(by_characteristic: DataFrame, reprints: DataFrame) -> DataFrame:
    """One row per priced card; a card without a name has no reprint counts (0)."""
    counts = ["printings_rows", "distinct_sets", "listed_printings"]
    rows = by_characteristic.join(reprints.select("name", *counts), "name", "left").select(
        "card_id", F.col("price").cast("double").alias("price"), "cmc", (F.col("card_class") == "Creature").cast("int").alias("creature"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    return L.cross_fitted(rows, "card_id", [*counts, "cmc", "creature"], "price", lower=0.0, log_target=True)
