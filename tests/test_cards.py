"""Card document operators: flattening, first printings in document order, reprints, profiles."""

import os

from pyspark.sql import functions as F

from cardlake import schemas
from cardlake.operators import cards as C
from cardlake.sources import tables as S


def card(uuid, name, **extra):
    base = {f.name: None for f in schemas.CARD_FIELDS.fields}
    base.update(uuid=uuid, name=name, **extra)
    return base


def sets_df(spark, sets):
    # made-up sets: (set_code, set_pos, [cards])
    rows = [(code, pos, None, None, None, cards) for code, pos, cards in sets]
    return spark.createDataFrame(rows, schemas.CARD_SETS)


def brute_first(printings):
    best = {}
    for r in printings:
        key = r["name"]
        if key not in best or (r["set_pos"], r["card_pos"]) < (best[key]["set_pos"], best[key]["card_pos"]):
            best[key] = r
    return {k: (v["card_id"], v["set_code"], v["set_pos"], v["card_pos"]) for k, v in best.items()}


def test_document_order_not_file_order(spark):
    sets = sets_df(spark, [("AAAA", 1, [card("a1", "Ash Drake")]),
                           ("ZZZZ", 0, [card("z1", "Ash Drake"), card("z2", "Ash Drake "), card("z3", None)]),
                           ("BBBB", 2, [card("b1", None), card("b2", "Ash Drake ")])])
    first = {r.name: r.card_id for r in C.first_printing_per_name(C.flatten_cards(sets)).collect()}
    assert first == {"Ash Drake": "z1", "Ash Drake ": "z2", None: "z3"}


def test_flatten_copies_and_empty_sets(spark):
    copy = card("c1", "Twin", convertedManaCost="x", manaValue="2.0", colorIdentity=[], types=["Creature"])
    sets = sets_df(spark, [("AAAA", 0, [copy, copy]), ("BBBB", 1, []), ("CCCC", 2, None)])
    rows = C.flatten_cards(sets).collect()
    assert [(r.set_code, r.card_pos) for r in rows] == [("AAAA", 0), ("AAAA", 1)]
    assert rows[0].cmc is None and rows[0].mana_value == 2.0 and rows[0].color_id == []


def test_first_printing_law_on_real_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sets = S.read_card_sets(spark, os.path.join(data_root, folder, "card_sets.parquet"))
        printings = C.flatten_cards(sets)
        expected = brute_first([r.asDict() for r in printings.collect()])
        for shuffled in (printings, printings.repartition(7), printings.orderBy(F.rand(3))):
            got = {r.name: (r.card_id, r.set_code, r.set_pos, r.card_pos)
                   for r in C.first_printing_per_name(shuffled).collect()}
            assert got == expected


def test_reprint_counts(spark):
    sets = sets_df(spark, [("AAAA", 0, [card("a", "X", printings=["AAAA", "BBBB", "AAAA"])]),
                           ("BBBB", 1, [card("b", "X"), card("b", "X"), card(None, None)])])
    got = {r.name: tuple(r)[1:] for r in C.reprint_counts(C.flatten_cards(sets)).collect()}
    assert got == {"X": (3, 2, 2, "a")}


def test_card_records_belong_to_the_card(spark):
    sets = sets_df(spark, [("AAAA", 0, [card("a", "First", isFunny=True, convertedManaCost="3.0"),
                                        card("b", "Second", types=["Artifact", "Creature"])])])
    got = {(r.name, r.field): r.value for r in C.card_records(C.flatten_cards(sets), ["Second", "Missing"]).collect()}
    assert got[("Second", "card_id")] == "b" and got[("Second", "types")] == "Artifact, Creature"
    assert got[("Second", "is_funny")] is None and ("First", "card_id") not in got
    assert len([k for k in got if k[0] == "Second"]) == len(C.PRINTING_COLUMNS) - 1
    first = {(r.field): r.value for r in C.card_records(C.flatten_cards(sets), ["First"]).collect()}
    assert first["is_funny"] == "true" and first["cmc"] == "3.0"


def test_null_empty_profile(spark):
    sets = sets_df(spark, [("AAAA", 0, [card("a", "", colors=[], text=" "), card(None, "n", colors=None)])])
    got = {r.column_name: (r.null_values, r.empty_values) for r in C.null_empty_profile(C.flatten_cards(sets)).collect()}
    assert got["name"] == (0, 1) and got["colors"] == (1, 1) and got["text"] == (1, 0) and got["card_id"] == (1, 0)
    assert got["set_pos"] == (0, 0) and len(got) == len(C.PRINTING_COLUMNS)
