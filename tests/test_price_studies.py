"""Studies of single cards' prices and currencies, on made-up rows and against plain Python."""

import datetime as dt
import math
import random
import statistics
from decimal import Decimal

import pytest

from cardlake import schemas
from cardlake.operators import cards as C
from cardlake.operators import ticks as K
from cardlake.plans import analyses as A
from cardlake.plans import price_studies as PS
from cardlake.plans import warehouse as W


def day(n):
    return dt.date(2026, 4, 1) + dt.timedelta(days=n)


def price_table(spark, rows):
    return spark.createDataFrame([(c, Decimal(p), day(d), "") for c, p, d in rows], schemas.CARD_PRICE_TABLE)


def test_volatility_counts_only_successive_days(spark):
    prices = price_table(spark, [("a", "2.00", 0), ("a", "3.00", 1), ("a", "1.00", 1), ("a", "3.00", 2), ("a", "9.00", 4),
                                 ("b", "0.00", 0), ("b", "1.00", 1), ("c", "1.00", 0), ("c", "0.50", 1)])
    got = {r[0]: tuple(r)[1:] for r in PS.card_price_volatility(prices).collect()}
    assert got["a"] == (4, 2, pytest.approx(0.353553, abs=1e-6), 0.5)
    assert got["b"] == (2, 0, None, None)
    assert got["c"] == (2, 1, None, 0.5)


def test_printing_price_range(spark):
    printings = spark.createDataFrame(
        [("n", "old", 0, 0), ("n", "p1", 1, 0), ("n", "p1", 1, 1), ("n", "p2", 2, 0), ("n", "p0", 3, 0), (None, "p1", 0, 1),
         ("unpriced", "x", 0, 2), ("no id", None, 0, 3), ("no id", "p2", 5, 0)], "name string, card_id string, set_pos long, card_pos int")
    prices = spark.createDataFrame(
        [("p1", "2026-4-1", 9.0), ("p1", "2026-04-02", 2.0), ("p2", "2026-04-01", 5.0), ("p0", "2026-04-01", 5.0), ("x", "soon", 1.0)],
        "card_id string, date string, price double")
    got = {tuple(map(str, r)) for r in PS.printing_price_range(printings, prices).collect()}
    assert got == {("n", "3", "p1", "2.00", "p0", "5.00", "None"), ("no id", "1", "p2", "5.00", "p2", "5.00", "None")}


def test_characteristic_medians_match_plain_medians(spark):
    rng = random.Random(5)
    prices = {f"c{i}": Decimal(rng.choice([25, 25, 25, 30, 99, rng.randrange(1, 400)])) / 100 for i in range(61)}
    traits = {(c, "color", v) for c in prices for v in "WUB" if rng.random() < 0.4} | {(c, "layout", "normal") for c in prices}
    got = PS.characteristic_prices(
        spark.createDataFrame(list(prices.items()), "card_id string, price decimal(8,2)"),
        spark.createDataFrame(sorted(traits), "card_id string, characteristic string, value string"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()}
    assert len(found) == 4
    for (kind, value), (cards, median, rest) in found.items():
        own = [p for c, p in prices.items() if (c, kind, value) in traits]
        others = [p for c, p in prices.items() if (c, kind, value) not in traits]
        assert cards == len(own) and median == pytest.approx(float(statistics.median(own)))
        assert rest == (pytest.approx(float(statistics.median(others))) if others else None)


def test_card_characteristics(spark):
    card = {f.name: None for f in schemas.CARD_FIELDS}
    cards = [{**card, "uuid": "a", "name": "A", "colors": ["W", "W", None], "types": ["Creature"], "convertedManaCost": "2.0",
              "rarity": "rare", "text": "FLYING"}, {**card, "uuid": "b", "name": "B", "colors": []}]
    sets = spark.createDataFrame([("SETA", 7, None, None, None, cards)], schemas.CARD_SETS)
    got = sorted(map(tuple, PS.card_characteristics(C.flatten_cards(sets), sets).collect()))
    assert got == [("a", "cmc", "2"), ("a", "color", "W"), ("a", "keyword", "flying"), ("a", "rarity", "rare"), ("a", "type", "Creature"),
                   ("b", "cmc", "0"), ("b", "color", "Colorless")]


def test_volatility_drivers_match_leaving_each_card_out(spark):
    rng = random.Random(3)
    rows = [("a", "1.00", 0), ("a", "2.00", 1), ("b", "10.00", 0)]
    rows += [(f"d{i}", str(Decimal(rng.randrange(10, 3000)) / 100), 7 + rng.randrange(7)) for i in range(9) for _ in range(4)]
    rows += [("t1", "1.10", 14), ("t2", "1.20", 14), ("t3", "1.30", 14), ("solo", "1.00", 21), ("solo", "2.00", 22), ("solo", "4.00", 23)]
    ids = sorted({r[0] for r in rows})
    mana = spark.createDataFrame([(i, "W", "W", 1, "", 1) for i in ids], schemas.CARD_MANA_TABLE)
    wh = W.Warehouse(None, None, mana, price_table(spark, rows))
    weeks = {}
    for card, price, n in rows:
        date = day(n)
        weeks.setdefault(date - dt.timedelta(days=date.weekday()), []).append((card, Decimal(price)))
    got = {r["week_start"]: r for r in PS.volatility_drivers(wh).collect()}
    assert set(got) == {w for w, prices in weeks.items() if len(prices) >= 3}
    for week, r in got.items():
        def spread(left_out):
            rest = [p for c, p in weeks[week] if c != left_out]
            return statistics.variance(rest) if len(rest) > 1 else None
        spreads = {c: spread(c) for c, _ in weeks[week]}
        driver = min(spreads, key=lambda c: (spreads[c] is None, spreads[c] or 0, c))
        assert (r["driver_card_id"], r["sample_size"]) == (driver, len(weeks[week]))
        assert r["price_volatility"] == pytest.approx(float(statistics.stdev([p for _, p in weeks[week]])))
        assert r["volatility_without"] == (None if spreads[driver] is None else pytest.approx(math.sqrt(spreads[driver])))


def test_power_creep_evidence(spark):
    rows = [(3, p, "pre-2020") for p in (1, 3)] + [(3, p, "post-2020") for p in (4, 6)] + [(5, 1, "pre-2020"), (5, 2, "post-2020")]
    creep = spark.createDataFrame(rows, "cmc int, power_points int, era string")
    got = {r["cmc"]: r for r in A.power_creep_evidence(creep).collect()}
    assert set(got) == {3, None}
    for r in got.values():
        assert (r["difference"], r["std_error"], r["t"]) == (3.0, pytest.approx(math.sqrt(2)), pytest.approx(2.12132, abs=1e-5))
    assert A.power_creep_evidence(creep.where("cmc = 5")).count() == 0


def test_closes_in_dollars(spark):
    detail = spark.createDataFrame(
        [("a", "s1", "retail", "normal", day(3), "EUR", 2.0), ("a", "s2", "retail", "normal", day(3), "USD", 3.6),
         ("a", "s3", "retail", "normal", day(3), "TIX", 1.0), ("a", "s1", "retail", "normal", day(0), "EUR", 2.0)],
        "card_id string, store_key string, price_list string, finish string, day date, currency string, close double")
    rates = spark.createDataFrame(
        [(1, "EUR", day(1), 9.0), (2, "EUR", day(1), 1.2), (3, "EUR", day(2), None), (4, "EUR", day(3), float("nan")),
         (5, "EUR", day(4), 7.0), (6, "USD", day(1), 5.0)], schemas.CURRENCY_RATES)
    got = {(r["store_key"], r["day"]): (r["usd_rate"], r["close_usd"], r["stores"], r["mean_usd"], r["ratio_to_mean"])
           for r in K.closes_in_dollars(detail, rates).collect()}
    assert got == {("s1", day(3)): (1.2, 2.4, 2, 3.0, pytest.approx(0.8)), ("s2", day(3)): (1.0, 3.6, 2, 3.0, pytest.approx(1.2)),
                   ("s3", day(3)): (None, None, 2, 3.0, None), ("s1", day(0)): (None, None, 0, None, None)}
