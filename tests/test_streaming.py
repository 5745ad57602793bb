"""Streaming jobs end in the batch results, also when stopped after a batch and restarted."""

import os

from pyspark.sql import functions as F

from cardlake import jobs, session
from cardlake.sources import tables as S


def split_files(df, folder, key, parts=3):
    """Write ``df`` as ``parts`` folders in ``key`` order, one per arrival."""
    from pyspark.sql import Window
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, parts + 1)]


def forget_last_commit(checkpoint):
    """Simulate a crash after a batch's writes but before its commit was recorded."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_each_retention_run_has_its_own_table(spark, data_root, scratch):
    ticks = S.read_price_ticks(spark, os.path.join(data_root, "odd", "price_ticks.parquet"))
    spark.conf.set(session.WAREHOUSE_CONF, f"{scratch}/warehouse")
    try:
        for name, part in (("first", ticks), ("second", ticks.where("quoted_at < '2026-04-20' AND crc32(CAST(card_id AS binary)) % 2 = 0"))):
            os.makedirs(f"{scratch}/{name}")
            os.symlink(os.path.join(data_root, "odd", "card_sets.parquet"), f"{scratch}/{name}/card_sets.parquet")
            part.write.parquet(f"{scratch}/{name}/price_ticks.parquet")
            got = jobs.card_price_retention(spark, f"{scratch}/{name}")
            expected = jobs._feed(spark, f"{scratch}/{name}").card_prices().select(got.columns)
            latest = expected.agg(F.max("date")).first()[0]
            assert rows(got) == rows(expected.where(F.datediff(F.lit(latest), "date") < 90)) != []
    finally:
        spark.conf.unset(session.WAREHOUSE_CONF)
