"""Streaming merge of arriving card sets into the first-printing card list.

Sets may arrive in any order.  Spark state keeps, per name, the smallest
``(set_pos, card_pos)`` printing seen so far; every batch writes the names it
changed as a new version, so a set that arrives late with a smaller position
replaces the card of each name it prints earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlake.operators import cards as C
from cardlake.sources import tables as S
from cardlake.streaming import versioned as V
from cardlake.streaming.feed import FeedTables, _run


def card_upsert(spark: SparkSession, sets_path: str, tables: FeedTables, trigger: str = "available_now",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    printings = C.flatten_cards(S.stream_card_sets(spark, sets_path, max_files_per_trigger))
    best = printings.groupBy("name").agg(F.min(F.struct("set_pos", "card_pos", "card_id", "set_code")).alias("_m"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("name", F.col("_m.card_id").alias("card_id"), F.col("_m.set_code").alias("set_code"),
                            F.col("_m.set_pos").alias("set_pos"), F.col("_m.card_pos").alias("card_pos"))
        V.write_version(rows, tables.table("first_printing"), batch_id)
        V.compact(spark, tables.table("first_printing"), ["name"], batch_id)

    writer = (best.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", tables.checkpoint("first_printing")))
    return _run(spark, writer, trigger)


def current_first_printings(spark: SparkSession, tables: FeedTables) -> DataFrame:
    versions = V.read_versions(spark, tables.table("first_printing"))
    return V.latest_per_key(versions, ["name"]).select("name", "card_id", "set_code", "set_pos", "card_pos")
