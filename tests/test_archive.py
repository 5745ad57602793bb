"""The price archive: overlapping, repeated and late deliveries of made-up payloads."""

import json

from cardlake.plans import archive


def delivery(spark, **days):
    store = {"currency": "EUR", "retail": {"normal": {d.replace("_", "-")[1:]: p for d, p in days.items()}}}
    return spark.createDataFrame([("a", json.dumps({"paper": {"newstore": store}})), ("b", "{broken"), ("c", None)],
                                 "card_id string, payload string")


def state(spark, folder):
    return {str(r["date"]): r["price"] for r in archive.read_archive(spark, folder).collect()}


def test_deliveries_merge(spark, scratch):
    folder = f"{scratch}/archive"
    first = delivery(spark, d2026_04_01=1.005, d2026_04_02="2.0", d2026_4_2=3, d2026_04_03=None, soon=4)
    later = delivery(spark, d2026_04_02=5, d2026_04_04=6)
    archive.merge_delivery(spark, first, folder, 1)
    archive.merge_delivery(spark, later, folder, 2)
    merged = {"2026-04-01": 1.005, "2026-04-02": 5.0, "2026-04-04": 6.0}
    assert state(spark, folder) == merged
    for number, docs in ((2, later), (1, first), (3, later)):
        archive.merge_delivery(spark, docs, folder, number)
        assert state(spark, folder) == merged
    assert spark.read.parquet(f"{folder}/_batch=3").count() == 0
    row = archive.read_archive(spark, folder).first()
    assert tuple(row)[:4] == ("a", "paper", "newstore", "retail.normal") and row["currency"] == "EUR"


def test_empty_first_delivery(spark, scratch):
    archive.merge_delivery(spark, delivery(spark), f"{scratch}/archive", 0)
    archive.merge_delivery(spark, delivery(spark), f"{scratch}/archive", 1)
    assert state(spark, f"{scratch}/archive") == {}


def test_quotes_are_summed_up_without_sorting(spark):
    plan = archive.store_quotes(delivery(spark, d2026_04_01=1))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
