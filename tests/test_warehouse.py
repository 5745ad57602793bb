"""The load order, table projections, validation and the all-or-nothing refresh."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.operators import cards as C
from cardlake.operators import prices as P
from cardlake.operators import quality as Q
from cardlake.plans import analyses as A
from cardlake.plans import warehouse as W
from cardlake.sources import tables as S


def card(uuid, name, **extra):
    base = {f.name: None for f in schemas.CARD_FIELDS.fields}
    base.update(uuid=uuid, name=name, **extra)
    return base


def inputs(spark, sets, prices):
    # made-up card sets and price payloads
    set_rows = [(code, pos, None, None, None, cards) for code, pos, cards in sets]
    sets_df = spark.createDataFrame(set_rows, schemas.CARD_SETS)
    docs = spark.createDataFrame([(cid, json.dumps(p) if not isinstance(p, str) else p) for cid, p in prices],
                                 "card_id string, payload string")
    return sets_df, docs


def quote(date, value):
    return {"paper": {"tcgplayer": {"retail": {"normal": {date: value}}}}}


def test_match_after_dedup_and_drop_after_match(spark):
    sets, docs = inputs(spark, [("AAAA", 0, [card("a1", "Only later priced"), card("b1", "Null quote")]),
                                ("BBBB", 1, [card("a2", "Only later priced")])],
                        [("a2", quote("2026-01-01", 1.0)), ("b1", quote("2026-01-01", None))])
    wh = W.warehouse_frames(C.flatten_cards(sets), P.daily_store_prices(docs))
    assert [r.card_id for r in wh.card.collect()] == ["b1"]
    assert wh.card_price.count() == 0


def test_table_projections(spark):
    long_codes = [f"S{i:02d}" for i in range(30)]
    c = card("c1", "Grim", isFunny=None, colorIdentity=["W", "U"], colors=[], convertedManaCost="2.5",
             manaValue=None, manaCost=None, types=["Artifact", "Creature"], subtypes=[], supertypes=None,
             originalReleaseDate='{"date": " ", "value": "2020-1-2"}', printings=long_codes, power="2", toughness="3")
    sets, docs = inputs(spark, [("AAAA", 0, [c])], [("c1", {"paper": {"tcgplayer": {"retail": {"normal": {
        "2026-4-3": 1.125, "2026-04-03": "2.50", "bad": 3.0}}}, "cardmarket": {"retail": {"normal": {"2026-4-3": 1.13}}}}})])
    wh = W.warehouse_frames(C.flatten_cards(sets), P.daily_store_prices(docs))
    row = wh.card.first()
    assert row.is_funny is False and str(row.print_date) == "2020-01-02"
    t = wh.card_types.first()
    assert (t.types, t.sub_types, t.super_types) == ("Artifact, Creature", "", None)
    m = wh.card_mana.first()
    assert (m.color_id, m.colors, m.cmc, m.mana_cost, m.mana_value) == ("W,U", "", 2, "", 0)
    prices = sorted((str(r.date), str(r.price), len(r.printings)) for r in wh.card_price.collect())
    assert prices == [("2026-04-03", "1.13", 100), ("2026-04-03", "2.50", 100)]


def test_build_counts_and_constraints(spark, sf001, scratch):
    sets = S.read_card_sets(spark, os.path.join(sf001, "card_sets.parquet"))
    docs = S.read_price_docs(spark, os.path.join(sf001, "price_docs.parquet"))
    counts = W.build_warehouse(spark, sets, docs, f"{scratch}/wh", f"{scratch}/stage").first()
    printings = C.flatten_cards(sets)
    prices = P.daily_store_prices(docs)
    first = C.first_printing_per_name(printings)
    assert counts.printings == printings.count() and counts.first_printings == first.count()
    assert counts.price_rows == prices.count() and counts.shared_ids == W.shared_card_ids(first, prices).count()
    written = W.read_warehouse(spark, f"{scratch}/wh")
    assert counts.card_rows == written.card.count() == written.card_types.count() == written.card_mana.count()
    assert counts.bad_payloads == docs.where(P.payload_reason(F.col("payload")).isin("null", "invalid_json")).count()
    audit = Q.load_audit(first, W.shared_card_ids(first, prices), prices).first()
    assert audit.shared_ids == counts.shared_ids and audit.card_rows == counts.card_rows


def test_constraint_checks_count_each_rule(spark):
    card_t = spark.createDataFrame([("a", "x" * 151, False, "normal", None, None, "10.5", "1"),
                                    ("a", "n", None, None, None, None, None, None)], schemas.CARD_TABLE)
    types = spark.createDataFrame([("a", None, None, None), ("zz", None, None, None)], schemas.CARD_TYPES_TABLE)
    mana = spark.createDataFrame([("a", "W", "W", 1, "", 1), ("orphan", None, None, None, "", 0)], schemas.CARD_MANA_TABLE)
    price = spark.createDataFrame([], schemas.CARD_PRICE_TABLE)
    shared = spark.createDataFrame([(1e6,), (1.0,)], "price double")
    got = {(r.table_name, r.column_name, r.rule): r.n for r in Q.constraint_violations(card_t, types, mana, price, shared).collect()}
    assert len(got) == 29
    assert got[("card", "card_id", "primary_key")] == 1 and got[("card", "name", "max_length")] == 1
    assert got[("card", "power", "max_length")] == 1 and got[("card", "is_funny", "not_null")] == 1
    assert got[("card_types", "card_id", "foreign_key")] == 1 and got[("card_mana", "card_id", "foreign_key")] == 1
    assert got[("card_mana", "cmc", "not_null")] == 1 and got[("card_price", "price", "range")] == 1


def test_refresh_is_idempotent_and_keeps_old_tables(spark, scratch):
    good_sets, good_docs = inputs(spark, [("AAAA", 0, [card("a", "Good")])], [("a", quote("2026-01-01", 1.0))])
    target = f"{scratch}/target"
    first = W.refresh_warehouse(spark, good_sets, good_docs, target, "run1").first()
    again = W.refresh_warehouse(spark, good_sets, good_docs, target, "run1").first()
    assert first == again and first.violations == 0
    before = sorted(map(tuple, W.read_current_warehouse(spark, target).card_price.collect()))
    bad_sets, bad_docs = inputs(spark, [("AAAA", 0, [card("b", "y" * 200)])], [("b", quote("2026-01-01", 2.0))])
    with pytest.raises(W.ValidationFailed) as failed:
        W.refresh_warehouse(spark, bad_sets, bad_docs, target, "run2")
    assert failed.value.report["violations"] == 1
    assert W.current_version(spark, target).startswith("run1-")
    assert sorted(map(tuple, W.read_current_warehouse(spark, target).card_price.collect())) == before


def test_only_superseded_runs_may_go(spark, scratch):
    target = f"{scratch}/target"
    for name in ("First", "Second", "Third"):
        if name == "Third":
            # A run that stopped midway left some files behind.
            os.makedirs(f"{target}/runs/stopped/card")
        sets, docs = inputs(spark, [("AAAA", 0, [card("a", name)])], [("a", quote("2026-01-01", 1.0))])
        W.refresh_warehouse(spark, sets, docs, target, name)
    bad_sets, bad_docs = inputs(spark, [("AAAA", 0, [card("b", "y" * 200)])], [("b", quote("2026-01-01", 2.0))])
    with pytest.raises(W.ValidationFailed):
        W.refresh_warehouse(spark, bad_sets, bad_docs, target, "bad")
    runs = os.listdir(f"{target}/runs")
    assert sorted(run.split("-")[0] for run in runs) == ["First", "Second", "Third", "stopped"]
    assert not any(os.path.exists(f"{target}/runs/{run}/_staging") for run in runs)
    assert [run.rsplit("/", 1)[1].split("-")[0] for run in W.superseded_runs(spark, target)] == ["First"]
    assert [run.rsplit("/", 1)[1].split("-")[0] for run in W.superseded_runs(spark, target, keep=1)] == ["First", "Second", "stopped"]
    assert W.superseded_runs(spark, target, keep=4) == []
    assert [r.name for r in W.read_current_warehouse(spark, target).card.collect()] == ["Third"]


def test_refresh_job_never_touches_published_tables(spark, scratch):
    from cardlake import jobs, session
    data = f"{scratch}/data"

    def deliver(sets, prices):
        sets_df, docs = inputs(spark, sets, prices)
        sets_df.write.mode("overwrite").parquet(f"{data}/card_sets.parquet")
        docs.write.mode("overwrite").parquet(f"{data}/price_docs.parquet")

    spark.conf.set(session.WAREHOUSE_CONF, f"{scratch}/warehouse")
    try:
        deliver([("AAAA", 0, [card("a", "Good")])], [("a", quote("2026-01-01", 1.0))])
        assert jobs.refresh_warehouse(spark, data).first().violations == 0
        target = session.warehouse_root(spark, "refresh")
        deliver([("AAAA", 0, [card("b", "y" * 200)])], [("b", quote("2026-01-01", 2.0))])
        assert jobs.refresh_warehouse(spark, data).first().violations == 1
        assert [r.name for r in W.read_current_warehouse(spark, target).card.collect()] == ["Good"]
        # Tables of different jobs lie in folders of their own.
        jobs.build_warehouse(spark, data)
        jobs.build_card_table(spark, data)
        jobs.build_card_price_table(spark, data)
        assert [r.name for r in W.read_current_warehouse(spark, target).card.collect()] == ["Good"]
        roots = {session.warehouse_root(spark, name) for name in ("refresh", "warehouse", "card_price", "feed_card_price")}
        assert len(roots) == 4
    finally:
        spark.conf.unset(session.WAREHOUSE_CONF)


def test_volatility_examples(spark):
    mana = spark.createDataFrame([("a", "W", "W", 1, "", 1), ("b", "W,U,B,R", "", 4, "", 4),
                                  ("c", "B, G,R,U", "", 4, "", 4), ("d", None, None, 0, "", 0)], schemas.CARD_MANA_TABLE)
    card_t = spark.createDataFrame([(k, k.upper(), False, None, None, None, None, None) for k in "abcd"], schemas.CARD_TABLE)
    import datetime as dt
    from decimal import Decimal
    mon = dt.date(2026, 3, 30)
    rows = [("a", Decimal(p), mon, None) for p in ("1", "2", "3")] + [("d", Decimal("5"), mon, None)] * 2
    rows += [("b", Decimal("1"), mon + dt.timedelta(7), None), ("c", Decimal("1"), mon + dt.timedelta(8), None),
             ("b", Decimal("10"), mon + dt.timedelta(9), None)]
    rows += [("b", Decimal(p), mon, None) for p in ("1", "2", "3")]
    price = spark.createDataFrame(rows, schemas.CARD_PRICE_TABLE)
    wh = W.Warehouse(card_t, None, mana, price)
    vol = {(str(r.week_start), r.color_amount): (r.price_volatility, r.sample_size)
           for r in A.price_volatility_by_color(wh).collect()}
    assert vol[("2026-03-30", "Mono-colored")] == (1.0, 3) and ("2026-03-30", "Colorless") not in vol
    peak = A.peak_volatility_week(wh).first()
    assert str(peak.week_start) == "2026-04-06" and round(peak.week_avg_price, 6) == 4.0
    out = A.volatility_outliers(wh).collect()
    assert [r.abs_deviation for r in out] == [6.0, 3.0, 3.0] and out[0].week_stddev_price == 5.2
