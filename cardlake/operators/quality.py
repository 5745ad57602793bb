"""Data-quality checks of the warehouse and the load.

The warehouse declares keys, not-null rules, text limits and a price range
(``numeric(8,2)``).  Parquet storage enforces none of them, so the load counts
violations before it replaces anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL = {
    "card": ("card_id", "name", "is_funny"),
    "card_types": ("card_id",),
    "card_mana": ("card_id", "cmc", "mana_cost", "mana_value"),
    "card_price": ("card_id", "price", "date"),
}
MAX_LENGTH = {
    "card": (("card_id", 50), ("name", 150), ("layout", 50), ("power", 3), ("toughness", 3)),
    "card_types": (("sub_types", 50), ("types", 100), ("super_types", 50)),
    "card_mana": (("card_id", 50), ("color_id", 10), ("colors", 20), ("mana_cost", 20)),
    "card_price": (("card_id", 50), ("printings", 100)),
}
PRICE_LIMIT = 999_999.995
"""Smallest absolute mean that no longer fits ``numeric(8,2)`` after rounding."""


def _check(table: str, column: str, rule: str, n) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(rule).alias("rule"), n.cast("long").alias("n"))


def _per_table(df: DataFrame, table: str, extra: list[F.Column] | None = None) -> DataFrame:
    checks = [_check(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in NOT_NULL[table]]
    checks += [_check(table, c, "max_length", F.count_if(F.length(c) > n)) for c, n in MAX_LENGTH[table]]
    checks += extra or []
    return df.agg(F.array(*checks).alias("_c")).select(F.inline("_c"))


def constraint_violations(card: DataFrame, card_types: DataFrame, card_mana: DataFrame,
                          card_price: DataFrame, shared_prices: DataFrame) -> DataFrame:
    """``table_name, column_name, rule, n`` for every declared rule, zero counts included.

    ``shared_prices`` are the daily store price rows of kept cards, whose
    unrounded means are checked against the decimal range before the cast
    would silently null them.  Each table is scanned once for all its rules;
    the two foreign keys are anti-joins.
    """
    pk = _check("card", "card_id", "primary_key", F.count(F.lit(1)) - F.count_distinct("card_id"))
    parts = [
        _per_table(card, "card", [pk]),
        _per_table(card_types, "card_types"),
        _per_table(card_mana, "card_mana"),
        _per_table(card_price, "card_price"),
    ]
    card_ids = card.select("card_id").where(F.col("card_id").isNotNull())
    for name, df in (("card_types", card_types), ("card_mana", card_mana)):
        orphans = df.where(F.col("card_id").isNotNull()).join(card_ids, "card_id", "left_anti")
        parts.append(orphans.agg(F.array(_check(name, "card_id", "foreign_key", F.count(F.lit(1)))).alias("_c"))
                     .select(F.inline("_c")))
    out_of_range = shared_prices.agg(F.array(_check(
        "card_price", "price", "range", F.count_if(F.abs("price") >= PRICE_LIMIT))).alias("_c")).select(F.inline("_c"))
    parts.append(out_of_range)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def load_audit(first: DataFrame, shared_ids: DataFrame, prices: DataFrame) -> DataFrame:
    """One row: shared ids, first printings whose id is shared, daily price rows of shared ids."""
    parts = [
        shared_ids.agg(F.count(F.lit(1)).alias("n")).select(F.lit("shared_ids").alias("k"), "n"),
        first.join(shared_ids, "card_id", "left_semi").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("card_rows").alias("k"), "n"),
        prices.join(shared_ids, "card_id", "left_semi").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("price_rows").alias("k"), "n"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    wide = stacked.groupBy().pivot("k", ["shared_ids", "card_rows", "price_rows"]).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("shared_ids", "card_rows", "price_rows")])
