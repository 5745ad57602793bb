"""DuckDB statements that state the expected result of some queries.

Each ``sql/<query>.sql`` file is one SELECT over the raw tables
(``card_sets``, ``price_docs``, ``price_ticks``) registered as views; files
whose name starts with an underscore are shared ``WITH`` preludes.  The tests
run them with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDES = {
    "_dedup": ("late_tick_report", "top_ticked_cards", "validate_price_ticks", "daily_ohlc",
               "stream_daily_close", "stream_tick_counts_hourly", "stale_quotes", "quote_gaps",
               "price_change_alerts", "buylist_retail_ratio", "foil_premium", "cross_store_spread"),
    "_cards": ("first_printing_per_name", "reprint_counts", "flatten_card_printings", "null_empty_profile"),
}


def _read(name: str) -> str:
    return resources.files("cardlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _body(name: str) -> str:
    return "\n".join(line for line in _read(name).splitlines() if not line.startswith("--"))


SAME_AS = {"stream_card_upsert": "first_printing_per_name"}
"""Queries whose final result is defined as another query's result."""


def statement(name: str) -> str:
    """The complete statement for query ``name``."""
    name = SAME_AS.get(name, name)
    for prelude, users in PRELUDES.items():
        if name in users:
            return _body(prelude) + "\n" + _body(name)
    return _body(name)


STANDALONE = ("payload_key_counts", "store_coverage", "dedup_price_ticks")


def all_statements() -> dict[str, str]:
    names = [name for users in PRELUDES.values() for name in users] + list(STANDALONE) + list(SAME_AS)
    return {name: statement(name) for name in names}
