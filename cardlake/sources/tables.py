"""Readers for the raw inputs, with declared schemas.

Three layouts are accepted for each document:

* tables, one row per set (``card_sets``) or per card id (``price_docs``),
  stored as Parquet; this is the layout for large inputs because every file
  splits into many tasks;
* the original single-object JSON envelope ``{"data": {...}}``, in one or
  many files, which is split at its members (see :mod:`cardlake.sources.json_members`);
* JSON Lines, one object per set or card id, which splits like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake import schemas
from cardlake.sources.json_members import json_members


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal the rows of a scan to ``partitions`` tasks; without a number the scan stays as planned.

    Useful only where a small input lies in one or two row groups; large inputs
    are read by many tasks already.
    """
    return df.repartition(partitions) if partitions else df


def read_card_sets(spark: SparkSession, path: str) -> DataFrame:
    """The card document as one row per set (Parquet, declared schema)."""
    return spark.read.schema(schemas.CARD_SETS).parquet(path)


def read_price_docs(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The price document as one row per card id with its payload as JSON text."""
    return spread(spark.read.schema(schemas.PRICE_DOCS).parquet(path), partitions)


def read_price_ticks(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """The quote feed: one row per delivered quote, copies included."""
    return spread(spark.read.schema(schemas.PRICE_TICKS).parquet(path), partitions)


def read_currency_rates(spark: SparkSession, path: str) -> DataFrame:
    """Daily currency rates, corrections included."""
    return spark.read.schema(schemas.CURRENCY_RATES).parquet(path)


def read_card_lines(spark: SparkSession, path: str) -> DataFrame:
    """The card document as JSON Lines: one object per set with the fields of the table."""
    return spark.read.schema(schemas.CARD_SETS).json(path)


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """The price document as JSON Lines: ``{"card_id": ..., "prices": {...}}`` per card id."""
    lines = spark.read.schema("card_id string, prices string").json(path)
    return lines.select("card_id", F.col("prices").alias("payload"))


def read_card_document(spark: SparkSession, path: str) -> DataFrame:
    """The original card JSON envelope (``{"data": {SET: {"cards": [...]}}}``) as one row per set.

    ``set_pos`` rises in document order, over several files in path order.  A
    malformed set is left out.
    """
    set_fields = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("releaseDate", T.StringType()),
        T.StructField("cards", T.ArrayType(schemas.CARD_FIELDS)),
    ])
    return json_members(spark, path).withColumn("_s", F.from_json("value", set_fields)).select(
        F.col("key").alias("set_code"), F.col("position").alias("set_pos"),
        F.col("_s.name").alias("set_name"), F.col("_s.type").alias("set_type"),
        F.col("_s.releaseDate").alias("release_date"), F.col("_s.cards").alias("cards"),
    )


def read_price_document(spark: SparkSession, path: str) -> DataFrame:
    """The original price JSON envelope (``{"data": {CARD_ID: {...}}}``) as one row per card id."""
    return json_members(spark, path).select(F.col("key").alias("card_id"), F.col("value").alias("payload"))


def stream_path(path: str) -> str:
    """A path usable by the file stream source.

    The source lists a folder; a single file is addressed through a one-name
    glob so that it is read exactly, never matching other files.
    """
    if path.endswith(".parquet") and "{" not in path:
        head, _, name = path.rstrip("/").rpartition("/")
        return f"{head}/{{{name}}}"
    return path


def stream_price_ticks(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The quote feed as a stream, file by file in arrival order."""
    reader = spark.readStream.schema(schemas.PRICE_TICKS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_card_sets(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving card sets as a stream."""
    reader = spark.readStream.schema(schemas.CARD_SETS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
