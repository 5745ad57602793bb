"""Round trips through the JSON document layout, Parquet and JDBC (embedded, in-process Derby)."""

import json
import os

from pyspark.sql import functions as F

from cardlake import jobs
from cardlake.operators import cards as C
from cardlake.operators import prices as P
from cardlake.sources import sinks
from cardlake.sources import tables as S


def test_card_document_round_trip(spark, sf0001, scratch):
    sets = S.read_card_sets(spark, os.path.join(sf0001, "card_sets.parquet"))
    ordered = sorted(sets.collect(), key=lambda r: r.set_pos)
    data = {r.set_code: {"name": r.set_name, "type": r.set_type, "releaseDate": r.release_date,
                         "cards": [c.asDict(recursive=True) if c is not None else None for c in (r.cards or [])]}
            for r in ordered}
    path = os.path.join(scratch, "AllPrintings.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump({"data": data}, f)
    back = S.read_card_document(spark, path)
    expected = C.first_printing_per_name(C.flatten_cards(sets)).select("name", "card_id", "set_code", "card_pos")
    got = C.first_printing_per_name(C.flatten_cards(back)).select("name", "card_id", "set_code", "card_pos")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_price_document_round_trip(spark, sf0001, scratch):
    docs = S.read_price_docs(spark, os.path.join(sf0001, "price_docs.parquet"))
    good = [r for r in docs.collect() if r.payload is not None and _valid(r.payload)]
    body = ", ".join(f"{json.dumps(r.card_id)}: {r.payload}" for r in good)
    path = os.path.join(scratch, "AllPrices.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"data": {' + body + "}}")
    back = S.read_price_document(spark, path)
    expected = P.daily_store_prices(docs)
    assert sorted(map(tuple, P.daily_store_prices(back).collect())) == sorted(map(tuple, expected.collect()))


def _valid(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_jdbc_round_trip(spark, sf0001):
    wh = jobs.Inputs(spark, sf0001).warehouse()
    target = sinks.jdbc_options("jdbc:derby:memory:cardlake_test;create=true", "app", "app",
                                driver="org.apache.derby.jdbc.EmbeddedDriver")
    for name, df in wh.tables().items():
        if name == "card_price":
            sinks.append_batched(df, name, target, batch_rows=500, declare_types=False)
        else:
            sinks.append_table(df, name, target, declare_types=False)
        back = sinks.read_table(spark, target, name).select(*sinks.conform(df, name).columns)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sinks.conform(df, name).collect()))


def test_missing_credentials_fail_early():
    import pytest
    with pytest.raises(ValueError):
        sinks.jdbc_options("jdbc:derby:memory:x", None, "pw")


def test_parquet_batches_are_bounded(spark, sf0001, scratch):
    wh = jobs.Inputs(spark, sf0001).warehouse()
    sinks.append_batched(wh.card_price, "card_price", scratch, batch_rows=500)
    files = [f for f in os.listdir(os.path.join(scratch, "card_price")) if f.endswith(".parquet")]
    counts = [spark.read.parquet(os.path.join(scratch, "card_price", f)).count() for f in files]
    assert max(counts) <= 500 and sum(counts) == wh.card_price.count()
    assert spark.read.parquet(os.path.join(scratch, "card_price")).where(F.col("price").isNull()).count() == 0
