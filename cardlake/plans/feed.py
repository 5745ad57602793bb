"""Reports over the live quote feed, composed from :mod:`cardlake.operators.ticks`.

Batch versions read the whole feed; the streaming jobs in
:mod:`cardlake.streaming` maintain the same results incrementally and end in
exactly these tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators import cards as C
from cardlake.operators import ticks as K
from cardlake.plans import analyses as A


class Feed:
    """The feed after deduplication and validation, against a card document."""

    def __init__(self, ticks: DataFrame, printings: DataFrame):
        self.raw = ticks
        self.printings = printings

    @cached_property
    def tasks(self) -> int:
        """Tasks that the feed is dealt out to, in proportion to its quotes."""
        return K.tasks_for(self.raw)

    def deduped(self) -> DataFrame:
        return K.dedup_ticks(self.raw, self.tasks)

    def _of_known_cards(self, per_series: DataFrame) -> DataFrame:
        """Rows of known cards, each card's in one task, as the reports want them."""
        return K.known_only(K.dealt_out(per_series, ["card_id"], self.tasks), self.known_ids())

    def validated(self) -> DataFrame:
        return K.validate_ticks(self.deduped(), K.known_card_ids(self.printings))

    def valid(self) -> DataFrame:
        return K.valid_ticks(self.validated())

    def known_ids(self) -> DataFrame:
        return K.known_card_ids(self.printings)

    def close_detail(self) -> DataFrame:
        """Daily closes of valid quotes: row checks, then aggregation, then the card check."""
        return self._of_known_cards(K.daily_close_detail(K.usable_rows(self.deduped()), self.tasks))

    def close(self) -> DataFrame:
        return self.close_detail().select(*K.SERIES_KEYS, "close", "quotes", "last_quoted_at")

    def ohlc(self) -> DataFrame:
        return self._of_known_cards(K.daily_ohlc(K.usable_rows(self.deduped()), self.tasks))

    def first_ids(self) -> DataFrame:
        return C.first_printing_per_name(self.printings).select("card_id").where(F.col("card_id").isNotNull())

    def card_prices(self) -> DataFrame:
        return K.feed_card_prices(self.close(), self.first_ids())


def first_printing_colors(printings: DataFrame) -> DataFrame:
    """``card_id, color_count`` from each first printing's color identity list (0 when null or empty)."""
    first = C.first_printing_rows(printings).where(F.col("card_id").isNotNull())
    n = F.coalesce(F.size("color_id"), F.lit(0))
    return C.first_per_key(first.select("card_id", "set_pos", "card_pos", n.alias("color_count")),
                           "card_id", ["color_count"]).select("card_id", "color_count")


def feed_weekly_volatility(card_prices: DataFrame, printings: DataFrame) -> DataFrame:
    """Weekly color-group volatility of feed-derived card prices."""
    rows = card_prices.join(first_printing_colors(printings), "card_id")
    return A.weekly_volatility(rows)
