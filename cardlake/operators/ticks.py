"""Operators over the quote feed.

The feed is the largest input and one card holds a large share of it, so
every per-group result is an aggregation with map-side partial aggregation
(``max_by``/``min_by`` over ``(quoted_at, tick_id)``) rather than a window over
raw quotes.  Windows are used only after quotes are reduced to one row per
series and day, where a group is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.functions import columns as X

SERIES_KEYS = ("card_id", "store_key", "price_list", "finish", "day")
BAD_REASONS = ("no_price", "bad_price", "no_currency", "unknown_store", "unknown_card")
# Quotes that one task sorts in memory, about 60 MB.
ROWS_PER_TASK = 250_000


def dealt_out(rows: DataFrame, keys: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Rows with equal keys in one task, in as many tasks as their number calls for, so that a task's memory is bounded.

    Counting a Parquet table reads only its footers; ``tasks`` spares the count where it is known.
    """
    return rows.repartition(tasks or tasks_for(rows), *keys)


def tasks_for(rows: DataFrame | int) -> int:
    """Tasks that so many rows call for; rows given as a frame are counted."""
    return max(2, (rows if isinstance(rows, int) else rows.count()) // ROWS_PER_TASK + 1)


def dedup_ticks(ticks: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per tick id; redelivered copies are identical, so any copy may stay.

    Few quotes are copies, so quotes are dealt out by id first: a search in each
    file split would sort the whole split in memory and drop next to nothing.
    """
    return dealt_out(ticks, ["tick_id"], tasks).dropDuplicates(["tick_id"])


def unseen_ticks(ticks: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per tick id that is not in ``seen``, the table that earlier parts of the feed went to.

    Seen ids go through the same sort as the new quotes, and of them only those between
    the smallest and the largest new id are read: ids rise with the feed, so few are.
    """
    n, first, last = ticks.agg(F.count(F.lit(1)), F.min("tick_id"), F.max("tick_id")).first()
    rows = ticks.select("tick_id", F.struct(*ticks.columns).alias("_row"))
    if seen is not None:
        near = seen.where(F.col("tick_id").between(first, last) | F.col("tick_id").isNull()).select("tick_id")
        n += near.count()
        rows = rows.unionByName(near, allowMissingColumns=True)
    per_id = dealt_out(rows, ["tick_id"], tasks_for(n)).groupBy("tick_id").agg(
        F.first("_row", ignorenulls=True).alias("_row"), F.bool_or(F.col("_row").isNull()).alias("_seen"))
    return per_id.where(~F.col("_seen")).select("_row.*")


def known_card_ids(printings: DataFrame) -> DataFrame:
    """Distinct printing ids of the card document (every printing, not only first ones)."""
    return printings.select("card_id").where(F.col("card_id").isNotNull()).distinct()


def validate_ticks(ticks: DataFrame, known_ids: DataFrame,
                   stores: Sequence[str] = schemas.FEED_STORES) -> DataFrame:
    """The ticks with ``store_key`` and ``reason`` (null for a usable quote).

    The first reason that applies wins: ``no_price``, ``bad_price`` (zero or
    negative), ``no_currency``, ``unknown_store``, ``unknown_card``.  The id
    lookup is a left join that adaptive execution broadcasts when the id list
    is small and splits on skewed card ids otherwise.
    """
    flagged = known_ids.select("card_id", F.lit(True).alias("_known"))
    joined = ticks.join(flagged, "card_id", "left")
    key = X.store_key("store")
    reason = (F.when(F.col("price").isNull(), "no_price")
              .when(F.col("price") <= 0, "bad_price")
              .when(F.col("currency").isNull(), "no_currency")
              .when(~key.isin(*stores), "unknown_store")
              .when(F.col("_known").isNull(), "unknown_card"))
    return joined.select(*[c for c in ticks.columns], key.alias("store_key"), reason.alias("reason"))


def usable_rows(ticks: DataFrame, stores: Sequence[str] = schemas.FEED_STORES) -> DataFrame:
    """Ticks that pass every row-level check (price, currency, store), with ``store_key``.

    The remaining check, a known card id, is a property of the card alone,
    so callers that aggregate per card apply it after aggregating: the join
    then touches one row per series and day instead of every quote.
    """
    key = X.store_key("store")
    ok = (F.col("price").isNotNull() & (F.col("price") > 0) & F.col("currency").isNotNull() & key.isin(*stores))
    return ticks.where(ok).withColumn("store_key", key)


def bad_ticks(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNotNull()).select("tick_id", "card_id", "store_key", "reason")


def valid_ticks(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reason").isNull()).drop("reason")


def with_day(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn("day", X.utc_day("quoted_at"))


def _latest():
    """Ordering of quotes within a group: quote time, then tick id."""
    return F.struct("quoted_at", "tick_id")


def known_only(per_card: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Keep aggregated rows of known card ids (a semi-join on the reduced rows)."""
    return per_card.join(known_ids.select("card_id"), "card_id", "left_semi")


def _by_series_day(valid: DataFrame, tasks: int | None):
    """Quotes grouped by series and UTC quote day, dealt out to ``tasks`` first if given.

    Most groups hold one or two quotes, so aggregating before the shuffle would sort every quote once more for little.
    """
    rows = with_day(valid)
    return (dealt_out(rows, SERIES_KEYS, tasks) if tasks else rows).groupBy(*SERIES_KEYS)


def daily_close_detail(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per series and UTC quote day: close (latest quote, ties to the highest tick id), quotes,
    last quote time, and the latest quote's currency and channel."""
    return _by_series_day(valid, tasks).agg(
        F.max_by("price", _latest()).alias("close"), F.count(F.lit(1)).alias("quotes"),
        F.max("quoted_at").alias("last_quoted_at"), F.max_by("currency", _latest()).alias("currency"),
        F.max_by("channel", _latest()).alias("channel"))


def daily_close(valid: DataFrame) -> DataFrame:
    return daily_close_detail(valid).select(*SERIES_KEYS, "close", "quotes", "last_quoted_at")


def close_shares(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """What a part of the feed adds to the daily closes: per series and day its quotes and the latest of them."""
    latest = F.struct("quoted_at", "tick_id", "price", "currency", "channel")
    return _by_series_day(valid, tasks).agg(F.max(latest).alias("latest"), F.count(F.lit(1)).alias("quotes"))


def merge_close_shares(shares: DataFrame) -> DataFrame:
    """One share per series and day that stands for all of them, in whatever order they came."""
    return dealt_out(shares, SERIES_KEYS).groupBy(*SERIES_KEYS).agg(
        F.max("latest").alias("latest"), F.sum("quotes").alias("quotes"))


def closes_of_shares(merged: DataFrame) -> DataFrame:
    """The columns of :func:`daily_close_detail` from merged shares."""
    return merged.select(*SERIES_KEYS, F.col("latest.price").alias("close"), "quotes",
                         F.col("latest.quoted_at").alias("last_quoted_at"), "latest.currency", "latest.channel")


def daily_ohlc(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Open, high, low, close and quote count per series and day."""
    return _by_series_day(valid, tasks).agg(
        F.min_by("price", _latest()).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", _latest()).alias("close"), F.count(F.lit(1)).alias("quotes"))


def retail_normal(close: DataFrame) -> DataFrame:
    return close.where((F.col("price_list") == "retail") & (F.col("finish") == "normal"))


def _series_window() -> Window:
    return Window.partitionBy("card_id", "store_key").orderBy("day")


def price_change_alerts(close: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Days whose retail normal close moved by at least ``threshold`` since the series' previous day."""
    w = _series_window()
    prev = retail_normal(close).select(
        "card_id", "store_key", "day", F.lag("day").over(w).alias("prev_day"),
        F.lag("close").over(w).alias("prev_close"), "close")
    ratio = F.col("close") / F.col("prev_close") - 1
    return (prev.where(F.col("prev_day").isNotNull()).withColumn("change_ratio", ratio)
            .where(F.abs("change_ratio") >= threshold))


def quote_gaps(close: DataFrame) -> DataFrame:
    """Runs of days without a retail normal close strictly between two quoted days of a series."""
    w = _series_window()
    prev = retail_normal(close).select("card_id", "store_key", "day", F.lag("day").over(w).alias("_prev"))
    gap = F.datediff("day", "_prev") - 1
    return prev.where(gap > 0).select(
        "card_id", "store_key", F.date_add("_prev", 1).alias("gap_start"), F.date_sub("day", 1).alias("gap_end"),
        gap.cast("int").alias("days"))


def stale_quotes(close: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Series whose last quoted day is more than ``max_age_days`` before the feed's last day.

    The feed's last day is a scalar subquery, evaluated once.
    """
    feed_end = close.select(F.max("day")).scalar()
    last = close.groupBy("card_id", "store_key").agg(F.max("day").alias("last_day"))
    stale = F.datediff(feed_end, F.col("last_day"))
    return last.select("card_id", "store_key", "last_day", stale.cast("int").alias("days_stale")).where(
        F.col("days_stale") > max_age_days)


def cross_store_spread(detail: DataFrame) -> DataFrame:
    """Cheapest and dearest paper store per card, day and currency, where at least two stores quote."""
    rows = retail_normal(detail).where(F.col("channel") == "paper")
    agg = rows.groupBy("card_id", "day", "currency").agg(
        F.count(F.lit(1)).alias("stores"), F.min("close").alias("min_close"), F.max("close").alias("max_close"))
    return agg.where(F.col("stores") >= 2).select(
        "card_id", "day", "currency", "stores", "min_close", "max_close",
        (F.col("max_close") - F.col("min_close")).alias("spread"),
        (F.col("max_close") / F.col("min_close") - 1).alias("spread_ratio"))


def daily_rates(rates: DataFrame, wanted: DataFrame) -> DataFrame:
    """``currency, day, usd_rate`` for each wanted currency and day: the latest rate up to that day.

    Rates that are null or not positive and finite are passed over, and a rate issued
    again replaces the earlier one.  The window runs over one row per currency and day.
    """
    rate = F.col("usd_rate")
    usable = rates.where((rate > 0) & (rate < float("inf"))).select(
        "currency", F.col("rate_date").alias("day"), F.struct("rate_id", "usd_rate").alias("_rate"))
    days = usable.unionByName(wanted.select("currency", "day").withColumn("_wanted", F.lit(True)), allowMissingColumns=True)
    per_day = days.groupBy("currency", "day").agg(F.max("_rate").alias("_rate"), F.max("_wanted").alias("_wanted"))
    so_far = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_day.select("currency", "day", "_wanted", F.last("_rate.usd_rate", ignorenulls=True).over(so_far).alias("usd_rate"))
            .where("_wanted").drop("_wanted"))


def closes_in_dollars(detail: DataFrame, rates: DataFrame) -> DataFrame:
    """Each daily close in US dollars, beside the mean over the stores quoting the same card, list, finish and day.

    ``detail`` is read twice, so it should be staged.  The mean's window holds one row per store.
    The rates, one per currency and day, go to the closes, which stay dealt out by card.
    """
    by_day = daily_rates(rates, detail.select("currency", "day").distinct())
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_rate"))
    priced = detail.join(F.broadcast(by_day), ["currency", "day"], "left").select(*SERIES_KEYS, "currency", "close", rate.alias("usd_rate"))
    dollars = priced.withColumn("close_usd", F.col("close") * F.col("usd_rate"))
    # In the order of stores, so that the last digit of a mean does not depend on the order of arrival.
    stores = (Window.partitionBy("card_id", "price_list", "finish", "day").orderBy("store_key")
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return dollars.select(
        "*", F.count("close_usd").over(stores).alias("stores"), F.avg("close_usd").over(stores).alias("mean_usd"),
    ).withColumn("ratio_to_mean", F.col("close_usd") / F.col("mean_usd"))


def buylist_retail_ratio(close: DataFrame) -> DataFrame:
    """Buylist over retail close per card, store and day (normal finish, both lists present)."""
    rows = close.where(F.col("finish") == "normal")
    agg = rows.groupBy("card_id", "store_key", "day").agg(
        F.max(F.when(F.col("price_list") == "retail", F.col("close"))).alias("retail_close"),
        F.max(F.when(F.col("price_list") == "buylist", F.col("close"))).alias("buylist_close"))
    return (agg.where(F.col("retail_close").isNotNull() & F.col("buylist_close").isNotNull())
            .withColumn("ratio", F.col("buylist_close") / F.col("retail_close")))


def foil_premium(close: DataFrame) -> DataFrame:
    """Mean foil-over-normal retail close ratio per card, over store days quoting both."""
    rows = close.where(F.col("price_list") == "retail")
    pairs = rows.groupBy("card_id", "store_key", "day").agg(
        F.max(F.when(F.col("finish") == "foil", F.col("close"))).alias("_foil"),
        F.max(F.when(F.col("finish") == "normal", F.col("close"))).alias("_normal"))
    pairs = pairs.where(F.col("_foil").isNotNull() & F.col("_normal").isNotNull())
    return pairs.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(F.col("_foil") / F.col("_normal")).alias("mean_ratio"))


def top_ticked_cards(ticks: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` cards with the most distinct ticks, ties by card id; ranked 1..k."""
    per_card = ticks.groupBy("card_id").agg(F.count(F.lit(1)).alias("ticks"))
    top = per_card.orderBy(F.desc("ticks"), F.asc("card_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("ticks"), F.asc("card_id"))).alias("rank"),
                      "card_id", "ticks")


def approx_distinct_cards_per_store_day(ticks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct cards per store and quote day, estimated with mergeable HLL sketches.

    Each task builds one sketch per group and only sketches are shuffled.
    Small groups stay in the sketch's exact list mode, so low counts come out
    exact; ``lg_config_k=14`` gives about 0.8% relative standard error for
    large ones, with sketches of at most a few KB per group.
    """
    sketch = F.hll_sketch_agg(F.col("card_id"), lg_config_k)
    grouped = ticks.groupBy(X.store_key("store").alias("store_key"), X.utc_day("quoted_at").alias("day"))
    return grouped.agg(F.hll_sketch_estimate(sketch).alias("approx_cards"))


def approx_price_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile price per store, list and finish."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = valid.groupBy("store_key", "price_list", "finish").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("store_key", "price_list", "finish", "n", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def late_tick_report(ticks: DataFrame) -> DataFrame:
    """Per quote day: ticks, ticks over one hour and over 24 hours late, and the largest delay."""
    delay = F.unix_micros("received_at") - F.unix_micros("quoted_at")
    return ticks.groupBy(X.utc_day("quoted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if(delay > 3_600_000_000).alias("late_1h"),
        F.count_if(delay > 86_400_000_000).alias("late_24h"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_seconds"))


def tick_counts_hourly(ticks: DataFrame) -> DataFrame:
    """Per store and UTC quote hour: ticks, distinct cards and ticks without a price."""
    return ticks.groupBy(X.store_key("store").alias("store_key"), X.utc_hour("quoted_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_distinct("card_id").alias("cards"),
        F.count_if(F.col("price").isNull()).alias("null_prices"))


def feed_card_prices(close: DataFrame, first_ids: DataFrame, stores: Sequence[str] = schemas.STORES) -> DataFrame:
    """One averaged paper price per first-printing card and day from daily retail closes.

    A card with no normal-finish retail close at the listed stores is in
    foil mode and is priced from its foil closes; otherwise from normal ones.
    Closes are averaged as decimals, so the mean does not depend on the order
    of arrival, and rounded half up to decimal(8,2).
    """
    rows = (close.where((F.col("price_list") == "retail") & F.col("store_key").isin(*stores))
            .join(first_ids.select("card_id"), "card_id", "left_semi"))
    exact = F.col("close").try_cast("decimal(20,6)")
    per_day = rows.groupBy("card_id", "day").agg(
        F.avg(F.when(F.col("finish") == "normal", exact)).alias("_normal"),
        F.avg(F.when(F.col("finish") == "foil", exact)).alias("_foil"))
    # A card's days are bounded by the price window, so this window stays small.
    joined = per_day.withColumn("_n_normal", F.count("_normal").over(Window.partitionBy("card_id")))
    foil = F.col("_n_normal") == 0
    price = F.when(foil, F.col("_foil")).otherwise(F.col("_normal"))
    return (joined.select("card_id", F.col("day").alias("date"), X.money(price).alias("price"),
                          foil.alias("is_foil_price"))
            .where(price.isNotNull()))


def rolling_mean(prices: DataFrame, days: int = 7) -> DataFrame:
    """Mean price over the ``days`` calendar days ending at each card's date, over days present."""
    w = (Window.partitionBy("card_id").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return prices.select("card_id", "date", F.avg(F.col("price").cast("double")).over(w).alias("avg_7d"),
                         F.count(F.lit(1)).over(w).cast("int").alias("days_used"))


def reconcile_prices(doc: DataFrame, feed: DataFrame, tolerance: float = 0.01, tasks: int | None = None) -> DataFrame:
    """Pairs (card, date) where the document and the feed disagree or only one has a price.

    Few pairs have several prices, so both sides are dealt out to ``tasks`` first: a search for the
    highest price in each file split would hold all pairs of the split in memory and drop next to nothing.
    """
    keys = ["card_id", "date"]
    tasks = tasks or tasks_for(max(doc.count(), feed.count()))
    d = dealt_out(doc.select(*keys, "price"), keys, tasks).groupBy(*keys).agg(F.max("price").alias("doc_price"))
    f = dealt_out(feed.select(*keys, "price"), keys, tasks).groupBy(*keys).agg(F.max("price").alias("feed_price"))
    both = d.join(f, keys, "full_outer")
    status = (F.when(F.col("feed_price").isNull(), "doc_only").when(F.col("doc_price").isNull(), "feed_only")
              .when(F.abs(F.col("doc_price") - F.col("feed_price")) > tolerance, "differ").otherwise("match"))
    return both.select("card_id", "date", "doc_price", "feed_price", status.alias("status")).where(
        F.col("status") != "match")
