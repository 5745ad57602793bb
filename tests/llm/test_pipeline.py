"""All stages of the corpus pipeline on small tables of made-up texts."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def sentence(rng):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 7))) for _ in range(12)).capitalize() + "."


def test_good_documents_reach_the_sequences_once(spark, scratch):
    rng, docs, labels = random.Random(9), [], []
    for i in range(200):
        good = i % 4 > 0
        lines = [sentence(rng) for _ in range(6)]
        docs.append((i, "\n".join(lines if good else [line.upper().replace(" ", "!! ") for line in lines]), "ab"[i % 2]))
        labels.append((i, int(good), 0))
    docs += [(300, docs[1][1] + " end.", "a"), (301, docs[2][1] + "\nThe password: hunter2hunter2 is kept.", "b"), (302, None, None), (303, "", "a")]
    write_tables(spark, scratch, docs, labels)
    kept, stages = spark.read.parquet(f"{scratch}/documents.parquet"), dict(corpus_pipeline.STAGES)
    seen = {}
    for name in ("quality", "near_copies", "secrets"):
        kept = stages[name](spark, kept, scratch)
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    good = {i for i in range(200) if i % 4}
    assert len(good - set(seen["quality"])) < 5 and len({i for i in range(0, 200, 4)} & set(seen["quality"])) < 5
    assert 300 in seen["quality"] and 300 not in seen["near_copies"] and set(seen["secrets"]) == set(seen["near_copies"])
    assert not any("hunter2" in (text or "") for text in seen["secrets"].values())
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} <= set(seen["secrets"]) and len({r.doc_id for r in pieces}) > 100
    assert all(r.offset + r.length <= 2048 for r in pieces)


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


@pytest.mark.parametrize("text", ["a", "x " * 300_000])
def test_one_document(spark, scratch, text):
    write_tables(spark, scratch, [(1, text, "a")], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1}
