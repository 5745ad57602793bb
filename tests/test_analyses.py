"""Analyses over a few made-up cards, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cardlake import schemas
from cardlake.plans import analyses as A
from cardlake.plans import warehouse as W


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def warehouse(spark):
    cards = [
        # id, name, print date, power, toughness, text, types, colors, cost
        ("a", "Old Bear", "2019-12-31", "2", "2", "Flying", "Creature", "G", 2),
        ("b", "New Bear", "2020-01-01", "+3", "2.0", None, "Creature", "G,W", 3),
        ("c", "Star", "2021-01-01", "*", "1", "Flying", "Creature", "", 4),
        ("d", "Stone", "1999-12-31", None, None, "Tap", "Artifact", None, 5),
        ("e", "Undated", None, "1", "1", "x", "Creature", "U", 7),
        ("f", "Herd", "2000-01-01", "1", "1", "", "Creatures", "B", 6),
    ]
    card = [(i, n, False, "normal", text, d and day(d), p, t) for i, n, d, p, t, text, *_ in cards]
    types = [(c[0], "", c[6], "") for c in cards]
    mana = [(c[0], c[7], c[7], c[8], "", c[8]) for c in cards]
    prices = [("a", "1.00", "2026-01-01"), ("a", "3.00", "2026-01-02"), ("a", "2.00", "2026-01-02"), ("b", "5.00", "2026-01-01"),
              ("d", "9.00", "2026-01-03"), ("d", "4.00", "2026-01-04"), ("e", "0.50", "2026-01-01"), ("f", "7.00", "2026-01-01")]
    return W.Warehouse(
        spark.createDataFrame(card, schemas.CARD_TABLE), spark.createDataFrame(types, schemas.CARD_TYPES_TABLE),
        spark.createDataFrame(mana, schemas.CARD_MANA_TABLE),
        spark.createDataFrame([(i, Decimal(p), day(d), "") for i, p, d in prices], schemas.CARD_PRICE_TABLE))


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("card_id", *columns).collect()}


def test_latest_card_price(warehouse):
    # two rows on the last day: the higher price counts
    assert rows(A.latest_card_price(warehouse.card_price), "price", "price_date") == {
        "a": (Decimal("3.00"), day("2026-01-02")), "b": (Decimal("5.00"), day("2026-01-01")), "d": (Decimal("4.00"), day("2026-01-04")),
        "e": (Decimal("0.50"), day("2026-01-01")), "f": (Decimal("7.00"), day("2026-01-01"))}


def test_power_creep(warehouse):
    # "*" is no number, "Creatures" is another word, undated cards belong to no era
    got = rows(A.power_creep(A.card_catalog(warehouse)), "cmc", "power_int", "toughness_int", "keyword_points", "power_points", "era")
    assert got == {"a": (2, 2, 2, 1, 5, "pre-2020"), "b": (3, 3, 2, 0, 5, "post-2020")}


def test_power_creep_trend_and_curve(spark):
    # y = x^2 + 1 before the split; after it there are too few costs for a curve
    points = [("pre-2020", x, x * x + 1) for x in (0, 1, 2, 4)] + [("post-2020", 1, 3), ("post-2020", 2, 5)]
    creep = spark.createDataFrame([(f"c{i}", *p) for i, p in enumerate(points)], "card_id string, era string, cmc int, power_points int")
    trend = A.power_creep_trend(creep)
    got = {r.era: (r.n, *(v and round(v, 6) for v in (r.a2, r.a1, r.a0))) for r in trend.collect()}
    assert trend.columns == ["era", "n", "a2", "a1", "a0"]
    assert got["pre-2020"] == (4, 1.0, 0.0, 1.0) and got["post-2020"] == (2, None, None, None)
    curve = {(r.era, r.cmc): round(r.fitted, 6) for r in A.power_creep_curve(creep, trend).collect()}
    assert curve == {("pre-2020", x): x * x + 1.0 for x in (0, 1, 2, 4)}


def test_complexity_trend_and_line(spark):
    creep = spark.createDataFrame([("a", 2000, 10), ("b", 2001, 12), ("c", 2001, 12), ("d", 2003, 16), ("e", None, 99), ("f", 2010, None)],
                                  "card_id string, year int, txt_len int")
    trend = A.complexity_trend(creep)
    row = trend.first()
    assert (row.n, round(row.slope, 6), round(row.intercept, 4), round(row.r2, 6)) == (4, 2.0, -3990.0, 1.0)
    assert {r.year: round(r.fitted, 4) for r in A.complexity_trend_line(creep, trend).collect()} == {2000: 10.0, 2001: 12.0, 2003: 16.0}


@pytest.mark.parametrize("run, group", [(A.price_box_by_characteristic, "card_class"), (A.price_box_by_era, "print_era")])
def test_price_boxes(spark, run, group):
    rows = [("0-2", "x", p) for p in (1, 2, 3, 4, 5, 100)] + [("0-2", "y", 7), ("3-4", "x", 2), ("3-4", "x", 4)]
    prices = spark.createDataFrame([(b, g, Decimal(p)) for b, g, p in rows], f"cmc_bucket string, {group} string, price decimal(8,2)")
    got = {(r.cmc_bucket, r[group]): tuple(r)[2:] for r in run(prices).collect()}
    assert got == {("0-2", "x"): (6, 2.0, 3.5, 5.0, 1.0, 5.0, 1), ("0-2", "y"): (1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
                   ("3-4", "x"): (2, 2.0, 3.0, 4.0, 2.0, 4.0, 0)}


def test_color_group_daily_price(warehouse):
    got = {(str(r.date), r.color_amount): (round(r.mean_price, 6), r.cards, r.rows) for r in A.color_group_daily_price(warehouse).collect()}
    assert got == {("2026-01-01", "Mono-colored"): (2.833333, 3, 3), ("2026-01-01", "2 colors"): (5.0, 1, 1), ("2026-01-02", "Mono-colored"): (2.5, 1, 2),
                   ("2026-01-03", "Colorless"): (9.0, 1, 1), ("2026-01-04", "Colorless"): (4.0, 1, 1)}


def test_complexity_creep(warehouse):
    got = rows(A.complexity_creep(A.card_catalog(warehouse)), "year", "txt_len")
    assert got == {"a": (2019, 6), "b": (2020, None), "c": (2021, 6), "d": (1999, 3), "e": (None, 1), "f": (2000, 0)}


def test_price_by_characteristic(warehouse):
    got = rows(A.price_by_characteristic(warehouse), "colors", "cmc_bucket", "card_class")
    assert got == {"a": ("G", "0-2", "Creature"), "b": ("G,W", "3-4", "Creature"), "d": ("Colorless", "5-6", "Non-Creature"),
                   "e": ("U", "7+", "Creature"), "f": ("B", "5-6", "Creature")}


def test_price_by_era_and_cmc(warehouse):
    got = rows(A.price_by_era_and_cmc(warehouse), "price", "cmc_bucket", "print_era")
    assert got == {"a": (Decimal("3.00"), "0-2", "2010s"), "b": (Decimal("5.00"), "3-4", "2020+"),
                   "d": (Decimal("4.00"), "5-6", "pre-2000"), "f": (Decimal("7.00"), "5-6", "2000s")}


def test_price_change_by_era(warehouse):
    got = {r.print_era: (r.cards, r.mean_change, r.rising, r.falling) for r in A.price_change_by_era(warehouse).collect()}
    assert got == {"2010s": (1, 2.0, 1, 0), "2020+": (1, 0.0, 0, 0), "pre-2000": (1, -5.0, 0, 1), "2000s": (1, 0.0, 0, 0)}


def test_card_catalog_needs_all_three_tables(spark, warehouse):
    fewer = W.Warehouse(warehouse.card, warehouse.card_types.where("card_id <> 'a'"), warehouse.card_mana.where("card_id <> 'b'"), None)
    assert {r.card_id for r in A.card_catalog(fewer).collect()} == {"c", "d", "e", "f"}
    assert len(A.card_catalog(fewer).columns) == 16


def test_cards_with_prices(spark):
    kept = spark.createDataFrame([("a", "Bear", None, None)], "card_id string, name string, layout string, is_funny boolean")
    prices = spark.createDataFrame([("a", "2026-4-3", False, 1.0, None, None, 2.0, 1.5), ("z", "2026-04-03", False, 1.0, None, None, None, 1.0)],
                                   "card_id string, date string, is_foil_price boolean, cardmarket double, tcgplayer double, "
                                   "manapool double, cardkingdom double, price double")
    assert [tuple(r) for r in W.cards_with_prices(prices, kept).collect()] == [
        ("a", "Bear", None, False, "2026-04-03T00:00:00Z", False, 1.0, None, None, 2.0, 1.5)]
