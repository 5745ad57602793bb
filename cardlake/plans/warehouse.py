"""From the two raw documents to the four warehouse tables.

Order of the load (it decides which cards survive):

1. flatten the card document and keep each name's first printing in
   document order;
2. turn the price payloads into daily store prices;
3. keep the first printings whose card id has at least one daily price row
   (a name whose first printing has no prices disappears, even when a later
   printing has some);
4. project the four tables; only then drop price rows without a usable price
   or date, so a kept card may end with no price rows.

All four tables are projections of one "kept cards" frame, so they share a
single aggregation and agree on their keys by construction.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import columns as X
from cardlake.operators import cards as C
from cardlake.operators import prices as P
from cardlake.session import cut_lineage
from cardlake.sources import sinks

KEPT_FIELDS = [c for c in C.PRINTING_COLUMNS if c != "card_id"]


def price_card_ids(prices: DataFrame) -> DataFrame:
    """Distinct card ids that have at least one daily price row."""
    return prices.select("card_id").where(F.col("card_id").isNotNull()).distinct()


def shared_card_ids(first: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct non-null card ids that are a first printing and have a daily price row."""
    ids = first.select("card_id").where(F.col("card_id").isNotNull()).distinct()
    return ids.join(price_card_ids(prices), "card_id", "left_semi")


def kept_cards(printings: DataFrame, prices: DataFrame) -> DataFrame:
    """Full first-printing rows of the shared card ids, one row per card id.

    Should one id be the first printing of two names, the earlier printing
    in document order is kept, so ``card_id`` stays a key.
    """
    return kept_from_ids(printings, price_card_ids(prices))


def kept_from_ids(printings: DataFrame, priced_ids: DataFrame) -> DataFrame:
    """:func:`kept_cards` given the distinct ids that have daily prices."""
    return kept_from_first(C.first_printing_rows(printings), priced_ids)


def kept_from_first(first: DataFrame, priced_ids: DataFrame) -> DataFrame:
    """:func:`kept_cards` given the first printing of each name."""
    shared = first.where(F.col("card_id").isNotNull()).join(priced_ids, "card_id", "left_semi")
    return C.first_per_key(shared, "card_id", KEPT_FIELDS).select(*C.PRINTING_COLUMNS)


def card_table(kept: DataFrame) -> DataFrame:
    return kept.select(
        "card_id", "name", X.flag_or_false("is_funny").alias("is_funny"), "layout", "text",
        X.lenient_date(X.date_text("print_date_raw")).alias("print_date"), "power", "toughness")


def card_types_table(kept: DataFrame) -> DataFrame:
    return kept.select(
        "card_id", X.join_types("sub_types").alias("sub_types"), X.join_types("types").alias("types"),
        X.join_types("super_types").alias("super_types"))


def card_mana_table(kept: DataFrame) -> DataFrame:
    return kept.select(
        "card_id", X.join_clipped("color_id", 10).alias("color_id"), X.join_clipped("colors", 20).alias("colors"),
        X.int_or_zero("cmc").alias("cmc"), X.clip_or_empty("mana_cost", 20).alias("mana_cost"),
        X.int_or_zero("mana_value").alias("mana_value"))


def shared_price_rows(prices: DataFrame, kept: DataFrame) -> DataFrame:
    """Daily price rows of kept cards, with the card's printings list (one join, on card_id)."""
    return prices.join(kept.select("card_id", F.col("printings").alias("_printings")), "card_id")


def card_price_table(prices: DataFrame, kept: DataFrame) -> DataFrame:
    """Daily mean price per kept card as decimal(8,2), with the card's printings text."""
    rows = shared_price_rows(prices, kept).select(
        "card_id", X.money("price").alias("price"), X.lenient_date("date").alias("date"),
        X.join_clipped("_printings", 100).alias("printings"))
    return rows.where(F.col("price").isNotNull() & F.col("date").isNotNull())


def cards_with_prices(prices: DataFrame, kept: DataFrame) -> DataFrame:
    """Each kept card's name, layout and flag beside its daily store prices, dated as ISO timestamps."""
    cards = kept.select("card_id", "name", "layout", X.flag_or_false("is_funny").alias("is_funny"))
    return prices.join(cards, "card_id").select(
        "card_id", "name", "layout", "is_funny",
        X.iso_timestamp(X.lenient_date("date")).alias("price_time"), "is_foil_price",
        "cardmarket", "tcgplayer", "manapool", "cardkingdom", "price")


@dataclass
class Warehouse:
    """The four warehouse tables (lazy frames or tables read back from storage)."""

    card: DataFrame
    card_types: DataFrame
    card_mana: DataFrame
    card_price: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"card": self.card, "card_types": self.card_types,
                "card_mana": self.card_mana, "card_price": self.card_price}


def warehouse_frames(printings: DataFrame, prices: DataFrame) -> Warehouse:
    """The four tables as lazy frames over the raw inputs."""
    return frames_of(kept_cards(printings, prices), prices)


def frames_of(kept: DataFrame, prices: DataFrame) -> Warehouse:
    """The four tables given the kept cards."""
    return Warehouse(card_table(kept), card_types_table(kept), card_mana_table(kept),
                     card_price_table(prices, kept))


def read_warehouse(spark: SparkSession, path: str) -> Warehouse:
    return Warehouse(*[sinks.read_table(spark, path, t) for t in ("card", "card_types", "card_mana", "card_price")])


def write_warehouse(wh: Warehouse, target: str, batch_rows: int = sinks.PRICE_BATCH_ROWS) -> None:
    """Write the tables in dependency order; ``card_price`` in files of at most ``batch_rows`` rows."""
    for name in ("card", "card_types", "card_mana"):
        sinks.write_parquet(sinks.conform(wh.tables()[name], name), f"{target}/{name}")
    sinks.write_parquet(sinks.conform(wh.card_price, "card_price"), f"{target}/card_price",
                        max_records_per_file=batch_rows)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    cols = ", ".join(f"{k} bigint" for k in counts)
    return spark.createDataFrame([tuple(int(v) for v in counts.values())], cols)


def build_warehouse(spark: SparkSession, sets: DataFrame, docs: DataFrame, target: str,
                    staging: str) -> DataFrame:
    """Run the whole load and write ``card``, ``card_types``, ``card_mana``, ``card_price`` under ``target``.

    The daily store prices are parsed once and staged under ``staging`` (a
    shared folder); every table and count is then derived from the staged
    copy, which also cuts the lineage back to the JSON payloads.  First printings
    and kept cards are found once and checkpointed.  Returns one
    row of load counts.
    """
    health = Observation("payloads")
    sinks.write_parquet(P.daily_store_prices(docs, observation=health), f"{staging}/daily_store_prices")
    bad_payloads = health.get["bad_payloads"]
    prices = spark.read.parquet(f"{staging}/daily_store_prices")
    printings = C.flatten_cards(sets)
    first = cut_lineage(C.first_printing_rows(printings))
    kept = cut_lineage(kept_from_first(first, price_card_ids(prices)))
    write_warehouse(frames_of(kept, prices), target)
    written = read_warehouse(spark, target)
    counts = {
        "printings": printings.count(),
        "first_printings": first.count(),
        "price_rows": prices.count(),
        "shared_ids": shared_card_ids(first, prices).count(),
        "card_rows": written.card.count(),
        "price_table_rows": written.card_price.count(),
        "bad_payloads": bad_payloads,
    }
    return counts_frame(spark, counts)


def card_price_totals(wh: Warehouse) -> DataFrame:
    """One row per card with its mana cost and the count and sum of its price rows, to compare loads."""
    sums = wh.card_price.groupBy("card_id").agg(F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("price_sum"))
    return (wh.card.join(wh.card_mana.select("card_id", "cmc"), "card_id").join(sums, "card_id", "left")
            .select("card_id", "name", "print_date", "cmc", F.coalesce("_rows", F.lit(0)).alias("price_rows"),
                    F.col("price_sum").cast("decimal(18,2)").alias("price_sum")))


PUBLISH_LOG = "_published"


def current_version(spark: SparkSession, target: str) -> str | None:
    """The run whose tables are published under ``target``, or None."""
    try:
        log = spark.read.parquet(f"{target}/{PUBLISH_LOG}")
    except AnalysisException as error:
        # Only a missing log means that nothing is published yet.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = log.agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("r")).first()
    return row["r"] if row else None


def read_current_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """The four tables of the last successful refresh under ``target``."""
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published warehouse under {target}")
    return read_warehouse(spark, f"{target}/runs/{version}")


class ValidationFailed(RuntimeError):
    """A refresh produced tables that break the warehouse rules; nothing was replaced."""

    def __init__(self, report: dict[str, int]):
        super().__init__(f"warehouse refresh rejected: {report}")
        self.report = report


def refresh_warehouse(spark: SparkSession, sets: DataFrame, docs: DataFrame, target: str,
                      run_id: str) -> DataFrame:
    """Rebuild all four tables, validate them, and publish them together.

    Every attempt writes to a new folder under ``target/runs``, named after the
    run, so published tables are never written to; a rerun with the same
    ``run_id`` (after a stop at any point) yields identical tables.  Only when no rule is broken is a row
    appended to the publish log, which switches readers to the new version in
    one step; otherwise the old version stays current, the new tables are deleted and
    :class:`ValidationFailed` is raised after the counts are computed.  Earlier
    runs are never deleted here; :func:`superseded_runs` lists them.
    """
    from cardlake.operators import quality

    version = f"{run_id}-{uuid.uuid4().hex[:12]}"
    run_dir = f"{target}/runs/{version}"
    counts = build_warehouse(spark, sets, docs, run_dir, f"{run_dir}/_staging").first().asDict()
    written = read_warehouse(spark, run_dir)
    prices = spark.read.parquet(f"{run_dir}/_staging/daily_store_prices")
    shared = prices.join(written.card.select("card_id"), "card_id", "left_semi")
    checks = quality.constraint_violations(written.card, written.card_types, written.card_mana,
                                           written.card_price, shared)
    violations = checks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    report = {**counts, "violations": int(violations)}
    sinks.delete_folder(spark, f"{run_dir}/_staging")
    if violations:
        sinks.delete_folder(spark, run_dir)
        raise ValidationFailed(report)
    log = spark.createDataFrame([(version,)], "run_id string").withColumn("published_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{target}/{PUBLISH_LOG}")
    return counts_frame(spark, report)


def superseded_runs(spark: SparkSession, target: str, keep: int = 2) -> list[str]:
    """Folders of runs under ``target`` that storage rules may delete: neither the ``keep`` last published nor newer than those.

    Runs that stopped midway are listed too once ``keep`` later ones are published.
    """
    log = spark.read.parquet(f"{target}/{PUBLISH_LOG}").orderBy(F.desc("published_at"), F.desc("run_id")).limit(keep)
    kept = {row["run_id"]: row["published_at"] for row in log.collect()}
    if len(kept) < keep:
        return []
    runs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/runs")
    found = runs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(runs)
    oldest = min(kept.values()).timestamp() * 1000
    return sorted(run.getPath().toString() for run in found
                  if run.getPath().getName() not in kept and run.getModificationTime() < oldest)
