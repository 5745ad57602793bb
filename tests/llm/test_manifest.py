"""The Merkle manifest against a plain recursive tree, on tables made up here."""

import random
from hashlib import sha256

from pyspark.sql import functions as F

from cardlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def top(level):
    return level[0] if len(level) == 1 else top([hashed(*level[i:i + 8]) for i in range(0, len(level), 8)])


def leaf(row):
    return hashed(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]])


def documents(n, seed=1):
    rng = random.Random(seed)
    return [(i * 7, rng.choice(["a", None, ""]), rng.choice(["en"] * 6 + ["", "é", None]), rng.choice([None, i]), rng.choice([None, "", f"Text é {i}"]), "x")
            for i in range(n)]


def test_equals_a_plain_tree_and_proofs_lead_to_the_root(spark):
    rows = documents(300) + [(10 ** 17 + 1, "a", "one", 1, "long id", "x"), (None, None, None, None, None, None)]
    rows += [rows[3], rows[3], (rows[3][0], "other", *rows[3][2:])]
    got = (manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
           .withColumn("back", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect())
    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(leaf(row))
    subroots = [top(leaves) for leaves in trees.values()]
    assert sorted((r.doc_id or -1, r.leaf) for r in got) == sorted((r[0] or -1, leaf(r)) for r in rows)
    assert {r.root for r in got} == {r.back for r in got} == {top(subroots)} and {r.subroot for r in got} == set(subroots)


def test_more_than_one_tier_of_blocks(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("en").alias("lang"),
                                    F.lit(1).alias("n_chars"), F.col("id").cast("string").alias("text"))
    found = manifest.build_manifest(docs).withColumn("back", manifest.folded_root(F.col("leaf"), F.col("proof")))
    levels = [leaf((i, "a", "en", 1, str(i))) for i in range(5000)]
    assert [tuple(r) for r in found.select("root", "back", F.size("proof")).distinct().collect()] == [(top(levels), top(levels), 5)]


def test_one_changed_letter_is_noticed(spark):
    docs = spark.createDataFrame(documents(40), SCHEMA)
    kept = manifest.build_manifest(docs).select("doc_id", "root", "proof")
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 14, F.lit("Changed")).otherwise(F.col("text")))
    back = changed.select("doc_id", manifest.leaf_digest().alias("leaf")).join(kept, "doc_id")
    assert [r.doc_id for r in back.where(manifest.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).collect()] == [14]


def test_one_document_and_none(spark):
    one = manifest.build_manifest(spark.createDataFrame(documents(1), SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == leaf(documents(1)[0]) and one.proof == []
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
