"""Buying plans, forecasts, price effects, conflicts and changes, on made-up rows and against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake import jobs, schemas
from cardlake.operators import cards as C
from cardlake.operators import stats
from cardlake.plans import buying, changes, forecast
from cardlake.plans import price_studies as PS
from cardlake.plans import warehouse as W


def test_latest_offer_counts_however_old(spark):
    day = dt.date(2026, 1, 1)
    rows = [("a", "s", "retail", "normal", day, 3.0), ("a", "s", "retail", "normal", day + dt.timedelta(1), 2.0),
            ("a", "s", "retail", "normal", day + dt.timedelta(2), None), ("a", "s", "retail", "foil", day + dt.timedelta(3), 9.0),
            ("a", "s", "buylist", "normal", day + dt.timedelta(3), 1.0), ("a", "cardhoarder", "retail", "normal", day, 0.1)]
    closes = spark.createDataFrame(rows, "card_id string, store_key string, price_list string, finish string, day date, close_usd double")
    assert [tuple(r) for r in buying.latest_offers(closes).collect()] == [("a", "s", 2.0)]


def test_buying_plan_equals_trying_every_combination(spark):
    rng = random.Random(1)
    sets = {"AAA": [f"c{i}" for i in range(12)] + ["c1", None], "BBB": [f"c{i}" for i in range(9, 20)], "CCC": ["none"], "DDD": None}
    offers = {(f"c{i}", s): rng.randrange(1, 64) / 4 for i in range(20) for s in ("w", "x", "y", "z") if rng.random() < 0.5}
    got = {tuple(r)[:2]: r for r in buying.set_buying_plan(
        spark.createDataFrame([(k, v and [(c,) for c in v]) for k, v in sets.items()], "set_code string, cards array<struct<uuid:string>>"),
        spark.createDataFrame([(*k, v) for k, v in offers.items()], "card_id string, store_key string, usd double")).collect()}
    expected = {}
    for code, listed in sets.items():
        cards = set(listed or ()) - {None}
        stores = sorted({s for c, s in offers if c in cards})
        for n in range(1, len(stores) + 1):
            totals = []
            for chosen in itertools.combinations(stores, n):
                cheapest = [min(p) for c in cards if (p := [offers[c, s] for s in chosen if (c, s) in offers])]
                totals.append((-len(cheapest), sum(cheapest)))
            expected[code, n] = (len(cards), -min(totals)[0], min(totals)[1])
    assert {k: (r.cards, r.offered, r.cost_usd) for k, r in got.items()} == expected
    assert all(len(r.stores.split(",")) == r.stores_used for r in got.values()) and got["AAA", 4].stores == "w,x,y,z"


def history(spark, price, cards=200, days=40):
    start = dt.date(2026, 1, 1)
    rows = [(f"c{c}", start + dt.timedelta(d), round(price(c, d), 2)) for c in range(cards) for d in range(days)]
    return spark.createDataFrame(rows, "card_id string, date date, price double")


def errors(rows):
    return (sum(abs(r.predicted - r.price) for r in rows), sum(abs(r.last_price - r.price) for r in rows))


def test_forecast_follows_growth_that_all_cards_share(spark):
    ours, last = errors(forecast.tested_forecast(history(spark, lambda c, d: (1 + c / 10) * 1.02 ** d)).collect())
    assert ours < 0.1 * last


def test_forecast_of_random_prices_is_no_worse_than_the_last_price(spark, sf001):
    ours, last = errors(jobs.price_forecast(spark, sf001).collect())
    assert 0 < ours <= 1.05 * last


def test_forecast_uses_no_later_price(spark):
    rng = random.Random(2)
    daily = history(spark, lambda c, d: 5 + rng.random() + d / 10, cards=20)
    later = F.col("date") > dt.date(2026, 2, 2)
    changed = daily.withColumn("price", F.when(later, F.col("price") * 7).otherwise(F.col("price")))
    before, after = ({tuple(r)[:2]: (r.last_price, round(r.predicted, 9)) for r in forecast.tested_forecast(d).collect()} for d in (daily, changed))
    assert len(before) == 140 and before == after
    coming = forecast.coming_forecast(daily).collect()
    assert len(coming) == 140 and min(r.date for r in coming) == dt.date(2026, 2, 10)


def test_forecast_of_odd_prices_is_finite(spark):
    start = dt.date(2026, 1, 1)
    rows = [("zero", start, 0.0), ("zero", start + dt.timedelta(900), 1.0), ("old", start, 3.0), ("old", start + dt.timedelta(899), 3.0), ("new", start + dt.timedelta(900), 2.0)]
    daily = spark.createDataFrame(rows, "card_id string, date date, price double")
    assert sorted((r.card_id, r.price, r.predicted) for r in forecast.tested_forecast(daily).collect()) == [("old", 3.0, 3.0), ("zero", 1.0, 0.0)]
    assert forecast.tested_forecast(daily.where("false")).count() == forecast.coming_forecast(daily.where("false")).count() == 0


def fit(spark, rows):
    listed = [(y, [(k, float(v)) for k, v in terms.items()]) for y, terms in rows]
    return {r.term: tuple(r)[1:] for r in stats.multiple_fit(
        spark.createDataFrame(listed, "y double, terms array<struct<term:string,value:double>>"), "y", "terms").collect()}


def test_multiple_fit_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack([np.ones(80), rng.integers(0, 9, 80), rng.integers(0, 2, 80)])
    y = x @ [1.0, -0.5, 2.0] + rng.normal(size=80)
    got = fit(spark, [(float(v), {"a": r[1], "never": 0} | ({"b": 1} if r[2] else {})) for v, r in zip(y, x)])
    best, rest = np.linalg.lstsq(x, y)[:2]
    error = np.sqrt(rest[0] / 77 * np.diag(np.linalg.inv(x.T @ x)))
    for i, term in enumerate(("intercept", "a", "b")):
        assert got[term] == pytest.approx((best[i], error[i], best[i] / error[i]))
    assert got["never"] == (None, None, None)


def test_multiple_fit_leaves_out_what_rows_do_not_determine(spark):
    # Every row has one of two kinds, so the intercept can't be told from them.
    got = fit(spark, [(1.0, {"old": 1, "a": 1}), (2.0, {"old": 1, "a": 2}), (5.0, {"new": 1, "a": 3}), (7.0, {"new": 1, "a": 4}), (6.5, {"new": 1, "a": 5})])
    assert got["old"] == got["new"] == got["intercept"] == (None, None, None) and got["a"][0] is not None
    assert fit(spark, [(1.0, {"a": 1}), (2.0, {"a": 2})])["a"] == (pytest.approx(1.0), None, None)
    assert fit(spark, [(1.0, {"a": 1})])["a"] == (None, None, None)
    assert fit(spark, [(i, {"a": i}) for i in (1.0, 2.0, 4.0)])["a"] == (pytest.approx(1.0), 0.0, None)


def test_price_terms(spark):
    cards = spark.createDataFrame(
        [("a", "n", Decimal(1), 3, "Creature"), ("b", None, Decimal(2), 0, "Other"), ("free", "n", Decimal(0), 1, "Other")],
        "card_id string, name string, price decimal(8,2), cmc int, card_class string")
    kept = spark.createDataFrame(
        [("a", 0, 0, ["Legendary"], "Flying, haste", ["W", "U", "W"]), ("b", 0, 1, None, None, None), ("free", 0, 2, [], "", [])],
        "card_id string, set_pos long, card_pos int, super_types array<string>, text string, colors array<string>")
    sets = spark.createDataFrame([(0, [("rare",), (None,), ("common",)])], "set_pos long, cards array<struct<rarity:string>>")
    reprints = spark.createDataFrame([("n", 4)], "name string, distinct_sets long")
    got = {round(r.log_price, 6): {t.term: t.value for t in r.terms} for r in PS.price_terms(cards, kept, sets, reprints).collect()}
    assert got == {
        0.0: {"cmc": 3, "creature": 1, "colors": 2, "legendary": 1, "keyword_points": 2, "printings": 4, "rarity rare": 1},
        0.693147: {"cmc": 0, "creature": 0, "colors": 0, "legendary": 0, "keyword_points": 0, "printings": 0}}


def test_printing_conflicts(spark):
    rows = [("n", "2", ["W", "U"], 1, 0), ("n", "2", ["U", "W", "W"], 0, 0), ("n", None, ["U", "W"], 2, 0), ("n", "3", ["W", "U"], 2, 1),
            ("once", "9", [], 3, 0), ("empty", None, None, 4, 0), ("empty", "", [], 4, 1), (None, "1", [], 5, 0), (None, "2", [], 5, 1)]
    printings = spark.createDataFrame([(*r, "id", "S") for r in rows], "name string, power string, colors array<string>, set_pos long, card_pos int, card_id string, set_code string")
    got = {tuple(r) for r in C.printing_conflicts(printings, ["power", "colors"]).collect()}
    assert got == {("n", "power", 3, 4, 2), ("empty", "power", 2, 2, 1), ("empty", "colors", 2, 2, 1)}


def test_changes_turn_old_tables_into_new_ones(spark, scratch):
    rng = random.Random(4)
    start = dt.date(2026, 1, 1)

    def prices():
        return [(f"c{rng.randrange(12)}", rng.choice((None, Decimal(1), Decimal(2))), start + dt.timedelta(rng.randrange(2)), "") for _ in range(60)]

    def load(rows, names):
        return W.Warehouse(
            spark.createDataFrame([(c, n, False, None, None, None, None, None) for c, n in names], schemas.CARD_TABLE),
            *[spark.createDataFrame([], s) for s in (schemas.CARD_TYPES_TABLE, schemas.CARD_MANA_TABLE)],
            spark.createDataFrame(rows, schemas.CARD_PRICE_TABLE))

    before, after = prices(), prices()
    report = changes.update_warehouse(spark, load(before, [("a", "x"), ("b", "y")]), load(after, [("a", "x"), ("b", "z")]), scratch + "/w")
    added, removed = Counter(after) - Counter(before), Counter(before) - Counter(after)
    expected = {("card_price", c, sum(n for r, n in added.items() if r[0] == c), sum(n for r, n in removed.items() if r[0] == c))
                for c in {r[0] for r in added | removed}} | {("card", "b", 1, 1)}
    assert {tuple(r) for r in report.collect()} == expected
    assert Counter(tuple(r) for r in spark.read.parquet(scratch + "/w/tables/card_price").collect()) == Counter(after)
