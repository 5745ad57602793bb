"""Operators over the card document: flattening, first printings, reprints, profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions import columns as X

PRINTING_COLUMNS = (
    "set_code", "set_pos", "card_pos", "card_id", "name", "color_id", "colors", "cmc", "mana_value",
    "mana_cost", "is_funny", "layout", "printings", "types", "sub_types", "super_types", "text",
    "power", "toughness", "print_date_raw",
)


def flatten_cards(sets: DataFrame) -> DataFrame:
    """One row per element of every set's card list, copies included, with document positions.

    ``card_pos`` is the 0-based index within the set; source fields are renamed
    to warehouse names and left unchanged, except that the two mana values are
    read as plain decimal numbers (other text gives null).
    """
    exploded = sets.select("set_code", "set_pos", F.posexplode("cards").alias("card_pos", "c"))
    c = F.col("c")
    return exploded.select(
        "set_code", "set_pos", F.col("card_pos").cast("int").alias("card_pos"),
        c["uuid"].alias("card_id"), c["name"].alias("name"),
        c["colorIdentity"].alias("color_id"), c["colors"].alias("colors"),
        X.plain_number(c["convertedManaCost"]).alias("cmc"), X.plain_number(c["manaValue"]).alias("mana_value"),
        c["manaCost"].alias("mana_cost"), c["isFunny"].alias("is_funny"), c["layout"].alias("layout"),
        c["printings"].alias("printings"), c["types"].alias("types"), c["subtypes"].alias("sub_types"),
        c["supertypes"].alias("super_types"), c["text"].alias("text"), c["power"].alias("power"),
        c["toughness"].alias("toughness"), c["originalReleaseDate"].alias("print_date_raw"),
    )


def first_per_key(printings: DataFrame, key: str = "name", carry: Iterable[str] = ("card_id", "set_code")) -> DataFrame:
    """The printing with the smallest ``(set_pos, card_pos)`` for each value of ``key``.

    Null keys form one group.  It is an aggregation of a struct minimum, so
    partial aggregation runs before the shuffle: a name printed in a third of
    all rows still leaves each task with one row per name.  The result does
    not depend on how rows are split or ordered in storage.
    """
    carry = [c for c in carry if c not in (key, "set_pos", "card_pos")]
    best = F.min(F.struct("set_pos", "card_pos", *carry)).alias("_m")
    return printings.groupBy(key).agg(best).select(
        key, *[F.col(f"_m.{c}").alias(c) for c in carry], F.col("_m.set_pos").alias("set_pos"),
        F.col("_m.card_pos").alias("card_pos"))


def first_printing_per_name(printings: DataFrame) -> DataFrame:
    """``name, card_id, set_code, set_pos, card_pos`` of each name's first printing in document order."""
    return first_per_key(printings, "name", ("card_id", "set_code")).select(
        "name", "card_id", "set_code", "set_pos", "card_pos")


def first_printing_rows(printings: DataFrame) -> DataFrame:
    """Full printing rows of each name's first printing (all flattened columns)."""
    fields = [c for c in PRINTING_COLUMNS if c not in ("name", "set_pos", "card_pos")]
    return first_per_key(printings, "name", fields).select(*PRINTING_COLUMNS)


def reprint_counts(printings: DataFrame) -> DataFrame:
    """Per non-null name: printing rows, distinct sets, listed printings of the first printing, its id."""
    named = printings.where(F.col("name").isNotNull())
    first = F.min(F.struct("set_pos", "card_pos", "card_id", "printings")).alias("_m")
    agg = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("printings_rows"), F.count_distinct("set_code").alias("distinct_sets"), first)
    return agg.select(
        "name", "printings_rows", "distinct_sets",
        F.when(F.col("_m.printings").isNull(), F.lit(0))
        .otherwise(F.size(F.array_distinct(F.col("_m.printings")))).cast("int").alias("listed_printings"),
        F.col("_m.card_id").alias("first_card_id"),
    )


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.ArrayType):
        return F.array_join(c, ", ")
    if isinstance(field.dataType, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def card_records(printings: DataFrame, names: DataFrame | Iterable[str]) -> DataFrame:
    """``(name, field, value)`` rows listing every field of the matching cards' first printings.

    ``names`` is a list of exact names or a one-column DataFrame of them; a
    large list stays distributed as a semi-join.
    """
    spark = printings.sparkSession
    if not isinstance(names, DataFrame):
        names = spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "name string")
    names = names.select(F.col(names.columns[0]).alias("name")).where(F.col("name").isNotNull())
    first = first_printing_rows(printings.join(names, "name", "left_semi"))
    fields = [f for f in first.schema.fields if f.name != "name"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("field"), _as_text(f).alias("value")) for f in fields]))
    return first.select("name", stacked.alias("_r")).select("name", "_r.field", "_r.value")


def null_empty_profile(df: DataFrame) -> DataFrame:
    """Per column: null values, and empty values (empty text or empty list; 0 for other types).

    One pass computes every count; the wide row is then turned into rows.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            empty = F.count_if(c == "")
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            empty = F.count_if(F.size(c) == 0)
        else:
            empty = F.lit(0).cast("long")
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.count_if(c.isNull()).alias("null_values"),
                             empty.cast("long").alias("empty_values")))
    return df.agg(F.array(*aggs).alias("_p")).select(F.inline("_p"))


RULES_FIELDS = ("text", "mana_cost", "cmc", "power", "toughness", "types", "sub_types", "super_types", "colors")


def printing_conflicts(printings: DataFrame, fields: Iterable[str] = RULES_FIELDS) -> DataFrame:
    """Per name and field on which its printings disagree: versions, printings, and how many differ from the first.

    Null is a value of its own; lists are compared without regard to order and
    repeated elements.  Values are counted before versions are, so a name that holds
    most rows is reduced in every task.
    """
    def value(name: str) -> F.Column:
        c = F.col(name)
        return F.to_json(F.array_sort(F.array_distinct(c))) if isinstance(printings.schema[name].dataType, T.ArrayType) else c.cast("string")

    values = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), value(name).alias("value")) for name in fields]))
    place = F.struct("set_pos", "card_pos", "card_id", "set_code").alias("_place")
    versions = printings.where(F.col("name").isNotNull()).select("name", place, values).groupBy("name", "field", "value").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    return versions.groupBy("name", "field").agg(
        F.count("*").alias("versions"), F.sum("_rows").alias("printings"),
        (F.sum("_rows") - F.min_by("_rows", "_first")).alias("differing")).where("versions > 1")
