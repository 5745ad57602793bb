"""Published queries: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables ``card_sets.parquet``, ``price_docs.parquet``,
``price_ticks.parquet`` and ``currency_rates.parquet``.  Every job reads them whole and returns a
DataFrame; jobs whose purpose is to write a table write it under the shared
working folder (see :mod:`cardlake.session`) and return the table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import session
from cardlake.operators import cards as C
from cardlake.operators import prices as P
from cardlake.operators import quality as Q
from cardlake.operators import stats
from cardlake.operators import ticks as K
from cardlake.plans import alternatives
from cardlake.plans import analyses as A
from cardlake.plans import buying
from cardlake.plans import feed as FP
from cardlake.plans import forecast
from cardlake.plans import price_studies as PS
from cardlake.plans import report as R
from cardlake.plans import warehouse as W
from cardlake.sources import sinks
from cardlake.sources import tables as S


class Inputs:
    """Lazy frames over the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def sets(self) -> DataFrame:
        return S.read_card_sets(self.spark, S.table_path(self.data_dir, "card_sets"))

    @property
    def docs(self) -> DataFrame:
        return S.read_price_docs(self.spark, S.table_path(self.data_dir, "price_docs"), session.read_partitions(self.spark))

    @property
    def ticks(self) -> DataFrame:
        return S.read_price_ticks(self.spark, S.table_path(self.data_dir, "price_ticks"), session.read_partitions(self.spark))

    @property
    def ticks_path(self) -> str:
        return S.table_path(self.data_dir, "price_ticks")

    @property
    def sets_path(self) -> str:
        return S.table_path(self.data_dir, "card_sets")

    def printings(self) -> DataFrame:
        return C.flatten_cards(self.sets)

    def prices(self) -> DataFrame:
        return P.daily_store_prices(self.docs)

    def warehouse(self, with_prices: bool = False) -> W.Warehouse:
        """The four tables, staged: see :class:`StagedWarehouse`.

        Jobs that read ``card_price`` pass ``with_prices=True`` so the
        payloads are parsed once for both the prices and the kept cards.
        """
        return StagedWarehouse(self, with_prices)

    def staged_prices(self) -> DataFrame:
        """Daily store prices parsed once and checkpointed."""
        return session.cut_lineage(self.prices())


class StagedWarehouse(W.Warehouse):
    """Warehouse tables of one job, each intermediate materialized at most once.

    The kept cards come from the ids with a quoted date (no series is
    exploded for them) and are checkpointed, so ``card``, ``card_types`` and
    ``card_mana`` are cheap projections that stay partitioned by
    ``card_id``.  ``card_price`` is built and checkpointed only when an
    analysis first reads it.
    """

    def __init__(self, inputs: Inputs, with_prices: bool = False):
        self._inputs = inputs
        self._prices = inputs.staged_prices() if with_prices else None
        self._kept: DataFrame | None = None
        self._price: DataFrame | None = None

    @property
    def kept(self) -> DataFrame:
        if self._kept is None:
            if self._prices is not None:
                ids = W.price_card_ids(self._prices)
            else:
                ids = P.priced_card_ids(self._inputs.docs)
            self._kept = session.cut_lineage(W.kept_from_ids(self._inputs.printings(), ids))
        return self._kept

    @property
    def card(self) -> DataFrame:
        return W.card_table(self.kept)

    @property
    def card_types(self) -> DataFrame:
        return W.card_types_table(self.kept)

    @property
    def card_mana(self) -> DataFrame:
        return W.card_mana_table(self.kept)

    @property
    def card_price(self) -> DataFrame:
        if self._price is None:
            if self._prices is not None:
                self._price = W.card_price_table(self._prices, self.kept)
            else:
                self._price = session.cut_lineage(W.card_price_table(self._inputs.prices(), self.kept))
        return self._price


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, **options) -> DataFrame:
    path = f"{session.warehouse_root(spark, name)}/{name}"
    sinks.write_parquet(df, path, **options)
    return spark.read.parquet(path)


# -- card document -----------------------------------------------------------

def flatten_card_printings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).printings()


def first_printing_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.first_printing_per_name(Inputs(spark, data_dir).printings())


def reprint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reprint_counts(Inputs(spark, data_dir).printings())


def printing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards whose printings disagree on their rules; the warehouse shows only the first printing."""
    return C.printing_conflicts(Inputs(spark, data_dir).printings())


def card_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field listings of every card name in the document (the name list is the document's own)."""
    printings = Inputs(spark, data_dir).printings()
    return C.card_records(printings, printings.select("name").distinct())


def null_empty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.null_empty_profile(Inputs(spark, data_dir).printings())


# -- price document ----------------------------------------------------------

def daily_store_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).prices()


def price_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_and_read(spark, P.payload_quarantine(Inputs(spark, data_dir).docs), "price_payload_quarantine")


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payload_key_counts(Inputs(spark, data_dir).docs)


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.store_coverage(Inputs(spark, data_dir).docs)


def snapshot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of all payloads."""
    return _write_and_read(spark, P.snapshot_prices(Inputs(spark, data_dir).docs, None), "price_snapshot")


# -- warehouse load -------------------------------------------------------------

def shared_card_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return W.shared_card_ids(C.first_printing_per_name(inputs.printings()), inputs.prices())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    prices = inputs.prices()
    first = C.first_printing_per_name(inputs.printings())
    return Q.load_audit(first, W.shared_card_ids(first, prices), prices)


def build_card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _write_and_read(spark, sinks.conform(Inputs(spark, data_dir).warehouse().card, "card"), "card")


def build_card_types_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Inputs(spark, data_dir).warehouse()
    return _write_and_read(spark, sinks.conform(wh.card_types, "card_types"), "card_types")


def build_card_mana_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Inputs(spark, data_dir).warehouse()
    return _write_and_read(spark, sinks.conform(wh.card_mana, "card_mana"), "card_mana")


def build_card_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Inputs(spark, data_dir).warehouse(with_prices=True)
    return _write_and_read(spark, sinks.conform(wh.card_price, "card_price"), "card_price",
                           max_records_per_file=sinks.PRICE_BATCH_ROWS)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    root = session.warehouse_root(spark, "warehouse")
    return W.build_warehouse(spark, inputs.sets, inputs.docs, root, f"{root}/_staging")


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, all-or-nothing refresh under a run id of its own.

    Returns the report row either way.  When the new tables break a rule
    the library call raises after reporting and nothing is published; the
    report row (with its ``violations`` count) is what this query returns.
    """
    inputs = Inputs(spark, data_dir)
    run_id = uuid.uuid4().hex
    try:
        return W.refresh_warehouse(spark, inputs.sets, inputs.docs, session.warehouse_root(spark, "refresh"), run_id)
    except W.ValidationFailed as failed:
        return W.counts_frame(spark, failed.report)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    prices = inputs.staged_prices()
    kept = session.cut_lineage(W.kept_cards(inputs.printings(), prices))
    shared = prices.join(kept.select("card_id"), "card_id", "left_semi")
    return Q.constraint_violations(W.card_table(kept), W.card_types_table(kept), W.card_mana_table(kept),
                                   W.card_price_table(prices, kept), shared)


def cards_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    prices = inputs.prices()
    return W.cards_with_prices(prices, W.kept_cards(inputs.printings(), prices))


def card_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_catalog(Inputs(spark, data_dir).warehouse())


def card_keyword_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.card_keyword_points(A.card_catalog(Inputs(spark, data_dir).warehouse()))


# -- analyses ----------------------------------------------------------------------

def power_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.power_creep(A.card_catalog(Inputs(spark, data_dir).warehouse()))


def power_creep_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.power_creep_trend(power_creep(spark, data_dir))


def power_creep_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    creep = power_creep(spark, data_dir)
    return A.power_creep_curve(creep, A.power_creep_trend(creep))


def complexity_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.complexity_creep(A.card_catalog(Inputs(spark, data_dir).warehouse()))


def complexity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.complexity_trend(complexity_creep(spark, data_dir))


def complexity_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    creep = complexity_creep(spark, data_dir)
    return A.complexity_trend_line(creep, A.complexity_trend(creep))


def latest_card_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_card_price(Inputs(spark, data_dir).warehouse(with_prices=True).card_price)


def price_by_characteristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_by_characteristic(Inputs(spark, data_dir).warehouse(with_prices=True))


def price_box_by_characteristic(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_box_by_characteristic(price_by_characteristic(spark, data_dir))


def price_by_era_and_cmc(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_by_era_and_cmc(Inputs(spark, data_dir).warehouse(with_prices=True))


def price_box_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_box_by_era(price_by_era_and_cmc(spark, data_dir))


def price_change_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_change_by_era(Inputs(spark, data_dir).warehouse(with_prices=True))


def price_volatility_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_volatility_by_color(Inputs(spark, data_dir).warehouse(with_prices=True))


def color_group_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.color_group_daily_price(Inputs(spark, data_dir).warehouse(with_prices=True))


def peak_volatility_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.peak_volatility_week(Inputs(spark, data_dir).warehouse(with_prices=True))


def volatility_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.volatility_outliers(Inputs(spark, data_dir).warehouse(with_prices=True))


def power_creep_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.power_creep_evidence(power_creep(spark, data_dir))


def card_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return PS.card_price_volatility(Inputs(spark, data_dir).warehouse(with_prices=True).card_price)


def printing_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return PS.printing_price_range(inputs.printings(), inputs.prices())


def characteristic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    wh = inputs.warehouse(with_prices=True)
    priced = session.cut_lineage(A.price_by_characteristic(wh).select("card_id", "price"))
    return PS.characteristic_prices(priced, PS.card_characteristics(wh.kept, inputs.sets))


def characteristic_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each characteristic raises or lowers a card's price when all others are equal."""
    inputs = Inputs(spark, data_dir)
    wh = inputs.warehouse(with_prices=True)
    terms = PS.price_terms(A.price_by_characteristic(wh), wh.kept, inputs.sets, C.reprint_counts(inputs.printings()))
    return stats.multiple_fit(session.cut_lineage(terms), "log_price", "terms")


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three cheaper cards with similar rules text for each card, without further colors."""
    wh = Inputs(spark, data_dir).warehouse(with_prices=True)
    return alternatives.cheaper_alternatives(session.cut_lineage(alternatives.card_wordings(A.price_by_characteristic(wh), wh.kept)))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each card's forecast for the coming week to a folder of its own; returns forecasts of the last known week."""
    daily = session.cut_lineage(forecast.daily_prices(Inputs(spark, data_dir).warehouse(with_prices=True).card_price))
    sinks.write_parquet(forecast.coming_forecast(daily), f"{session.warehouse_root(spark, 'price_forecast')}/{uuid.uuid4().hex}")
    return forecast.tested_forecast(daily)


def volatility_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return PS.volatility_drivers(Inputs(spark, data_dir).warehouse(with_prices=True))


def question_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers all five questions in one run and writes the data behind every chart to a folder of its own."""
    folder = f"{session.warehouse_root(spark, 'question_report')}/{uuid.uuid4().hex}"
    return R.question_report(Inputs(spark, data_dir).warehouse(with_prices=True), folder)


# -- quote feed (batch) ---------------------------------------------------------------

def _feed(spark: SparkSession, data_dir: str) -> FP.Feed:
    """The quote feed of ``data_dir`` checked against its card document."""
    inputs = Inputs(spark, data_dir)
    return FP.Feed(inputs.ticks, inputs.printings())


def validate_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes bad ticks to their quarantine table and returns it; valid ticks feed the reports."""
    return _write_and_read(spark, K.bad_ticks(_feed(spark, data_dir).validated()), "tick_quarantine")


def daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir).ohlc()


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.late_tick_report(_feed(spark, data_dir).deduped())


def price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.price_change_alerts(_feed(spark, data_dir).close())


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.quote_gaps(_feed(spark, data_dir).close())


def stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.stale_quotes(_feed(spark, data_dir).close())


def cross_store_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cross_store_spread(_feed(spark, data_dir).close_detail())


def store_currency_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = session.cut_lineage(_feed(spark, data_dir).close_detail())
    return K.closes_in_dollars(closes, S.read_currency_rates(spark, S.table_path(data_dir, "currency_rates")))


def set_buying_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stores to buy each set's cards from, by the number of stores ordered from."""
    offers = session.cut_lineage(buying.latest_offers(store_currency_prices(spark, data_dir)))
    return buying.set_buying_plan(Inputs(spark, data_dir).sets, offers)


def buylist_retail_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.buylist_retail_ratio(_feed(spark, data_dir).close())


def foil_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.foil_premium(_feed(spark, data_dir).close())


def top_ticked_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_ticked_cards(_feed(spark, data_dir).deduped())


def approx_distinct_cards_per_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_distinct_cards_per_store_day(Inputs(spark, data_dir).ticks)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_price_quantiles(_feed(spark, data_dir).valid())


def rolling_7day_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rolling_mean(_feed(spark, data_dir).card_prices())


def card_price_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feed-derived price table by date to a folder of its own, then deletes the expired date partitions."""
    from cardlake.streaming import retention
    path = f"{session.warehouse_root(spark, 'feed_card_price')}/{uuid.uuid4().hex}/card_price"
    retention.write_and_expire(spark, _feed(spark, data_dir).card_prices(), path)
    return spark.read.parquet(path).select("card_id", "date", "price", "is_foil_price")


def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    prices = inputs.staged_prices()
    doc = W.card_price_table(prices, session.cut_lineage(W.kept_cards(inputs.printings(), prices)))
    feed = _feed(spark, data_dir)
    return K.reconcile_prices(doc, feed.card_prices(), tasks=K.tasks_for(max(prices.count(), feed.raw.count())))


# -- quote feed and card sets (streaming) ---------------------------------------------

def _stream_tables(spark: SparkSession, name: str):
    from cardlake.streaming.feed import FeedTables
    return FeedTables(session.work_dir(spark, name))


def dedup_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import feed as SF
    tables = _stream_tables(spark, "dedup_price_ticks")
    SF.dedup(spark, Inputs(spark, data_dir).ticks_path, tables)
    return SF.distinct_ticks(spark, tables)


def _closes_stream(spark: SparkSession, data_dir: str, name: str, derive_prices: bool):
    from cardlake.streaming import feed as SF
    inputs = Inputs(spark, data_dir)
    tables = _stream_tables(spark, name)
    SF.dedup(spark, inputs.ticks_path, tables)
    SF.closes(spark, tables, inputs.printings(), derive_prices=derive_prices)
    return tables


def stream_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import feed as SF
    tables = _closes_stream(spark, data_dir, "stream_daily_close", derive_prices=False)
    return SF.current_closes(spark, tables, Inputs(spark, data_dir).printings()).select(*K.SERIES_KEYS, "close", "quotes", "last_quoted_at")


def stream_card_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import feed as SF
    tables = _closes_stream(spark, data_dir, "stream_card_price_upsert", derive_prices=True)
    return SF.current_card_prices(spark, tables)


def stream_weekly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import feed as SF
    tables = _closes_stream(spark, data_dir, "stream_weekly_volatility", derive_prices=True)
    return SF.current_weekly(spark, tables)


def stream_tick_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import feed as SF
    tables = _stream_tables(spark, "stream_tick_counts_hourly")
    SF.dedup(spark, Inputs(spark, data_dir).ticks_path, tables)
    SF.hourly(spark, tables)
    return SF.hourly_report(spark, tables)


def stream_card_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.streaming import cards as SC
    tables = _stream_tables(spark, "stream_card_upsert")
    SC.card_upsert(spark, Inputs(spark, data_dir).sets_path, tables)
    return SC.current_first_printings(spark, tables)


# -- learned checks ---------------------------------------------------------------------

def predict_power_from_pips(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.plans import models
    wh = Inputs(spark, data_dir).warehouse()
    return models.predict_power_from_pips(A.power_creep(A.card_catalog(wh)), wh.card_mana)


def predict_power_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.plans import models
    wh = Inputs(spark, data_dir).warehouse()
    catalog = A.card_catalog(wh)
    return models.predict_power_from_text(A.power_creep(catalog), A.card_keyword_points(catalog))


def predict_price_from_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.plans import models
    inputs = Inputs(spark, data_dir)
    wh = inputs.warehouse(with_prices=True)
    return models.predict_price_from_reprints(A.price_by_characteristic(wh), C.reprint_counts(inputs.printings()))
