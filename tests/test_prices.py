"""The price load against a direct reading of the payload rules, and worked edge cases."""

import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from cardlake.operators import prices as P
from cardlake.sources import tables as S

STORES = ("cardmarket", "tcgplayer", "manapool", "cardkingdom")
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _get(obj, *keys):
    for key in keys:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


def _num(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and NUMBER.match(value.strip()):
        return float(value.strip())
    return None


def brute_daily_prices(card_id, payload):
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError):
        return []
    if not isinstance(doc, dict):
        return []
    paper = doc.get("paper")
    foil = not any(isinstance(_get(paper, s, "retail", "normal"), dict) and len(_get(paper, s, "retail", "normal")) > 0
                   for s in STORES)
    series = {}
    for s in STORES:
        if foil:
            first = _get(paper, s, "foil", "normal")
            second = _get(paper, s, "retail", "foil")
            chosen = first if isinstance(first, dict) else (second if isinstance(second, dict) else {})
        else:
            normal = _get(paper, s, "retail", "normal")
            chosen = normal if isinstance(normal, dict) else {}
        series[s] = chosen
    rows = []
    for date in sorted(set().union(*[set(v) for v in series.values()])):
        values = [_num(series[s].get(date)) for s in STORES]
        present = [v for v in values if v is not None]
        total = 0.0
        for v in present:
            total += v
        price = round(total / len(present), 2) if present else None
        rows.append((card_id, date, foil, *values, price))
    return rows


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_store_prices_matches_direct_reading(spark, data_root, folder):
    docs = S.read_price_docs(spark, os.path.join(data_root, folder, "price_docs.parquet"))
    expected = sorted(row for r in docs.collect() for row in brute_daily_prices(r.card_id, r.payload))
    got = sorted(tuple(r) for r in P.daily_store_prices(docs).collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)


def docs_of(spark, payloads):
    # made-up price payloads for the edge cases
    return spark.createDataFrame([(f"id{i}", p) for i, p in enumerate(payloads)], "card_id string, payload string")


def test_foil_mode_rules(spark):
    payloads = [
        json.dumps({"paper": {"tcgplayer": {"retail": {"normal": {"2026-01-01": 1.0}}},
                              "cardmarket": {"retail": {"foil": {"2026-01-01": 9.0}}}}}),
        json.dumps({"paper": {"tcgplayer": {"retail": {"normal": {}, "foil": {"2026-01-02": 2.0}}}}}),
        json.dumps({"paper": {"tcgplayer": {"foil": {"normal": {}}, "retail": {"foil": {"2026-01-03": 3.0}}}}}),
        json.dumps({"mtgo": {"cardhoarder": {"retail": {"normal": {"2026-01-04": 4.0}}}},
                    "paper": {"cardsphere": {"retail": {"normal": {"2026-01-04": 4.0}}}}}),
        json.dumps({"paper": {"tcgplayer": None, "manapool": {"retail": None}}}),
        '{"paper": {"tcgplayer": {"retail": {"normal": {"2026-01-05": 1.0}',
    ]
    got = {r.card_id: r for r in P.daily_store_prices(docs_of(spark, payloads)).collect()}
    assert got["id0"].is_foil_price is False and got["id0"].cardmarket is None and got["id0"].price == 1.0
    assert got["id1"].is_foil_price is True and got["id1"].tcgplayer == 2.0
    assert set(got) == {"id0", "id1"}


def test_quarantine_reasons(spark):
    payloads = ['{"paper": {}}', '{"paper": ', "[1, 2]", None, "null", '  {"mtgo": {}}']
    got = {r.card_id: r.reason for r in P.payload_quarantine(docs_of(spark, payloads)).collect()}
    assert got == {"id1": "invalid_json", "id2": "not_object", "id3": "null", "id4": "not_object"}


def test_key_counts_and_coverage(spark):
    payloads = [json.dumps({"paper": {"tcgplayer": {"retail": {"normal": {"d1": 1, "d2": 2}}}, "cardsphere": None},
                            "mtgo": {"cardhoarder": {"buylist": {"normal": {"d1": 1}}}}}),
                json.dumps({"paper": {"tcgplayer": {"retail": {"normal": {}}}}}), "{bad"]
    docs = docs_of(spark, payloads)
    keys = {(r.parent, r.key): r.payloads for r in P.payload_key_counts(docs).collect()}
    assert keys == {(None, "paper"): 2, (None, "mtgo"): 1, ("paper", "tcgplayer"): 2, ("paper", "cardsphere"): 1,
                    ("mtgo", "cardhoarder"): 1}
    cov = {(r.channel, r.store, r.series): (r.cards, r.quotes) for r in P.store_coverage(docs).collect()}
    assert cov == {("paper", "tcgplayer", "retail.normal"): (1, 2), ("mtgo", "cardhoarder", "buylist.normal"): (1, 1)}


def test_snapshot(spark):
    docs = docs_of(spark, ["{}", "{}", "{}"])
    got = sorted(r.card_id for r in P.snapshot_prices(docs, ["id0", "id2", "id2", "nope"]).collect())
    assert got == ["id0", "id2"]
    assert P.snapshot_prices(docs, None).count() == 3


def test_bad_payload_count_is_observed(spark, sf001):
    from pyspark.sql import Observation
    obs = Observation("payloads")
    docs = S.read_price_docs(spark, os.path.join(sf001, "price_docs.parquet"))
    P.daily_store_prices(docs, observation=obs).write.format("noop").mode("overwrite").save()
    expected = docs.where(P.payload_reason(F.col("payload")).isin("null", "invalid_json")).count()
    assert obs.get["bad_payloads"] == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_priced_ids_equal_ids_of_price_rows(spark, data_root, folder):
    docs = S.read_price_docs(spark, os.path.join(data_root, folder, "price_docs.parquet"))
    expected = {r.card_id for r in P.daily_store_prices(docs).select("card_id").distinct().collect()}
    assert {r.card_id for r in P.priced_card_ids(docs).collect()} == expected


def test_one_verdict_on_payloads_everywhere(spark):
    # made-up payloads, each with a price that a lenient reader could find
    good = '{"paper": {"tcgplayer": {"retail": {"normal": {"2026-01-01": 1.0}}}}}'
    cases = {
        "good": (good, None), "spaced": (f" {good}\n", None), "null": (None, "null"), "empty": ("", "invalid_json"), "blank": ("  ", "invalid_json"),
        "text behind": (good + " x", "invalid_json"), "second value": (good + "{}", "invalid_json"), "list behind": (good + ",1", "invalid_json"),
        "single quotes": (good.replace('"', "'"), "invalid_json"), "nan": (good.replace("1.0", "NaN"), "invalid_json"),
        "repeated key": ('{"paper": {}, ' + good[1:], "invalid_json"), "cut short": (good[:-3], "invalid_json"), "list": (f"[{good}]", "not_object"),
    }
    docs = spark.createDataFrame([(k, p) for k, (p, _) in cases.items()], "card_id string, payload string")
    expected = {k: reason for k, (_, reason) in cases.items() if reason}
    assert {r.card_id: r.reason for r in P.payload_quarantine(docs).collect()} == expected
    assert {r.card_id for r in P.daily_store_prices(docs).collect()} == {"good", "spaced"}
    assert {r.card_id for r in P.readable_payloads(docs).collect()} == {"good", "spaced"}
    assert P.parse_payloads(docs).agg(P.count_unparseable()).first()[0] == sum(r != "not_object" for r in expected.values())
