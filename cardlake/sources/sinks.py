"""Table sinks: Parquet folders (the default) and JDBC databases.

Writes conform the frame to the table's declared schema first, so a column
in the wrong order or of the wrong type fails before any row is written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardlake import schemas

# Rows per file (Parquet) or per insert batch (JDBC) for the price table.
PRICE_BATCH_ROWS = 200_000

# JDBC column types matching the warehouse DDL.
JDBC_COLUMN_TYPES = {
    "card": "card_id VARCHAR(50), name VARCHAR(150), layout VARCHAR(50), power VARCHAR(3), toughness VARCHAR(3)",
    "card_types": "card_id VARCHAR(50), sub_types VARCHAR(50), types VARCHAR(100), super_types VARCHAR(50)",
    "card_mana": "card_id VARCHAR(50), color_id VARCHAR(10), colors VARCHAR(20), mana_cost VARCHAR(20)",
    "card_price": "card_id VARCHAR(50), printings VARCHAR(100)",
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Order and type the columns of ``df`` as the warehouse table ``table`` declares."""
    return df.to(schemas.WAREHOUSE_TABLES[table])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  max_records_per_file: int | None = None, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def jdbc_options(url: str | None, user: str | None, password: str | None, **extra: str) -> dict[str, str]:
    """Connection options; fails before any work when a credential is missing."""
    missing = [k for k, v in (("url", url), ("user", user), ("password", password)) if not v]
    if missing:
        raise ValueError(f"missing JDBC settings: {', '.join(missing)}")
    return {"url": url, "user": user, "password": password, **extra}


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that the caller has just made; False if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _jdbc_writer(df: DataFrame, table: str, target: Mapping[str, str], declare_types: bool):
    writer = df.write.format("jdbc").options(**target).option("dbtable", table).mode("append")
    if declare_types:
        writer = writer.option("createTableColumnTypes", JDBC_COLUMN_TYPES[table])
    return writer


def append_table(df: DataFrame, table: str, target: str | Mapping[str, str], declare_types: bool = True) -> None:
    """Append a warehouse table to a Parquet folder (``target`` is a path) or a JDBC database.

    ``declare_types`` creates new JDBC tables with the warehouse's VARCHAR
    limits; pass False for databases whose Spark dialect cannot bind nulls
    to VARCHAR columns (embedded Derby), which then choose their own types.
    """
    df = conform(df, table)
    if isinstance(target, str):
        write_parquet(df, f"{target.rstrip('/')}/{table}", mode="append")
        return
    _jdbc_writer(df, table, target, declare_types).save()


def append_batched(df: DataFrame, table: str, target: str | Mapping[str, str],
                   batch_rows: int = PRICE_BATCH_ROWS, declare_types: bool = True) -> None:
    """Append in bounded batches: files of at most ``batch_rows`` rows, or JDBC inserts of that size."""
    df = conform(df, table)
    if isinstance(target, str):
        write_parquet(df, f"{target.rstrip('/')}/{table}", mode="append", max_records_per_file=batch_rows)
        return
    _jdbc_writer(df, table, target, declare_types).option("batchsize", batch_rows).save()


def read_table(spark: SparkSession, source: str | Mapping[str, str], table: str,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a warehouse table from a Parquet folder or, in parallel ranges, from JDBC."""
    if isinstance(source, str):
        return spark.read.schema(schemas.WAREHOUSE_TABLES[table]).parquet(f"{source.rstrip('/')}/{table}")
    reader = spark.read.format("jdbc").options(**source).option("dbtable", table)
    if partition_column and bounds and num_partitions:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", num_partitions))
    return reader.load()
