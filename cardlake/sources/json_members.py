"""Read one large JSON object by its members, in many tasks.

A JSON object without line breaks is a single record to Spark's readers, which
one task has to hold.  Here the text is cut after every closing brace instead,
wherever file splits fall, and every piece only counts its own quotation marks
and brackets.  Sums over the pieces before then tell how deep each piece starts
and whether it starts within a string, and with that where members end.  Only the
pieces of one member ever meet in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake import session

BLOCK_BITS = 14
SPLIT = ["file", "start", "block"]  # Up to 2^BLOCK_BITS pieces of one split of a file, which one task sorts.


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _change(text: Column, quoted: bool) -> Column:
    """By how much the depth changes over a piece (without its brace) that starts within a string or not."""
    outside = F.regexp_replace(F.concat(F.lit('"'), text) if quoted else text, r'"[^"]*+(?:"|$)', "")
    ends_quoted = (_count(text, '"') + int(quoted)) % 2 == 1
    return (_count(outside, "{") + _count(outside, "[") - _count(outside, "]")
            - F.when(ends_quoted, 0).otherwise(1)).cast("long")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between closing braces, with what each piece says about depth; written once to the shared folder."""
    bare = F.regexp_replace("value", r"(?s)\\.", "")
    found = (spark.read.option("lineSep", "}").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.col("_metadata.file_size").alias("file_size"), F.monotonically_increasing_id().alias("id"))
             .withColumns({"block": F.shiftright("id", BLOCK_BITS), "bytes": F.octet_length("value") + 1, "quotes": _count(bare, '"'), "outside": _change(bare, False), "inside": _change(bare, True)}))
    folder = session.work_dir(spark, "json-pieces")
    found.write.parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def _so_far(column: Column, window: Window) -> Column:
    """The sum over earlier rows."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def json_members(spark: SparkSession, path: str, name: str = "data") -> DataFrame:
    """The members of the object called ``name`` within a JSON object: ``position``, ``key``, ``value`` (JSON text; plain for strings).

    ``path`` may hold several files, each with an object of its own or, in path
    order, with a part of one object; a part ends between two members or values.  ``position`` rises
    in document order.  Other members of the outer object are skipped.  A member
    that is not valid JSON is left out, together with plain values right before it.
    """
    within, over_splits = Window.partitionBy(*SPLIT).orderBy("id"), Window.orderBy(*SPLIT)
    quoted = _so_far(F.col("quotes"), within) % 2 == 1
    pieces = _pieces(spark, path).select(
        "value", *SPLIT, "id", "file_size", "bytes", "quotes", F.lead("id").over(within).isNull().alias("last"),
        (quoted != (F.col("quotes") % 2 == 1)).alias("odd"),
        F.when(quoted, F.col("inside")).otherwise(F.col("outside")).alias("outside"),
        F.when(quoted, F.col("outside")).otherwise(F.col("inside")).alias("inside"))
    # One row per block, so these windows stay small.
    splits = (pieces.groupBy(*SPLIT).agg(*[F.sum(c).alias(c) for c in ("bytes", "quotes", "outside", "inside")], F.max("file_size").alias("file_size"))
              .withColumn("quoted", _so_far(F.col("quotes"), over_splits) % 2 == 1)
              # Text after a file's last brace has no brace of its own, although it counted one.
              .withColumn("cut", F.lead("file").over(Window.partitionBy("file").orderBy("start", "block")).isNull()
                          & (F.sum("bytes").over(Window.partitionBy("file")) > F.col("file_size")))
              .withColumn("change", F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")) + F.col("cut").cast("long"))
              .select(*SPLIT, "quoted", "cut", _so_far(F.col("change"), over_splits).alias("depth")))
    cut = F.col("cut") & F.col("last")
    in_string = F.col("quoted") != F.col("odd")  # The brace after the piece is text.
    change = F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside")) + cut.cast("long")
    opening = rf'(?s)^.*?"{name}"\s*:\s*\{{'
    placed = (pieces.join(splits, SPLIT).withColumn("change", change)
              .withColumn("before", F.col("depth") + _so_far(F.col("change"), within))
              .withColumn("after", F.col("before") + F.col("change"))
              .select("value", *SPLIT, "id", (cut | (F.col("after") < 2) & ~in_string).alias("bare"),
                      (F.col("before") < 2).cast("long").alias("outer"),
                      ((F.col("before") < 2) & F.col("value").rlike(opening)).alias("opens"),
                      ((F.col("after") == 2) & ~cut & ~in_string).cast("long").alias("ends")))
    earlier = placed.groupBy(*SPLIT).agg(F.sum("outer").alias("outer"), F.sum("ends").alias("ends")).select(
        *SPLIT, _so_far(F.col("outer"), over_splits).alias("outer_before"), _so_far(F.col("ends"), over_splits).alias("ends_before"))
    numbered = placed.join(earlier, SPLIT).select(
        "value", *SPLIT, "id", "bare", "opens",
        (F.col("outer_before") + F.sum("outer").over(within)).alias("part"),
        (F.col("ends_before") + _so_far(F.col("ends"), within)).alias("member"))
    # One row for each object called ``name``.
    wanted = numbered.where("opens").select("part")
    text = F.concat(F.when(F.col("opens"), F.regexp_replace("value", opening, "")).otherwise(F.col("value")), F.when(F.col("bare"), "").otherwise("}"))
    joined = (numbered.join(wanted, "part", "left_semi").groupBy("part", "member")
              .agg(F.sort_array(F.collect_list(F.struct(*SPLIT, "id", text.alias("text")))).alias("texts")))
    body = F.regexp_replace(F.array_join(F.col("texts.text"), ""), r"^\s*,", "")
    entries = joined.select("member", F.from_json(F.concat(F.lit("{"), body, F.lit("}")), "map<string,string>").alias("entries"))
    # Plain values before a member come with it; 2^20 places are kept for them.
    return entries.select("member", F.posexplode("entries").alias("i", "key", "value")).select(
        (F.col("member") * (1 << 20) + F.col("i")).alias("position"), "key", "value")
