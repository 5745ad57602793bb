"""Link documents whose word shingles overlap, and name the class each belongs to.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more.  Equal sets count once.  Similar sets are partitioned
into groups; a group is kept as the union of its members' shingles, each with
the members that hold it.  A set asks only the groups it may link into: if it shares less than
0.8 of its shingles with a group's union, it links with no member and the group
stays closed.

Sets that may be similar are found by MinHash: each set has 48 keys made of five
minima, and similar sets share a key.  Most sets share none and are done.  The
others get 104 stricter keys of eight minima, which sets that merely have a
passage in common seldom share.  With either kind, a pair right at 0.8 shares no
key with a probability of 5 in a billion, more similar pairs with less.  Each set first
asks the smallest set it shares a key with, which connects most copies at the
cost of one comparison each.  Only where sets that are still in different classes
share a key do they ask the groups under that key, so a family of thousands of
copies never becomes millions of pairs, and a passage that many otherwise different
documents hold brings hardly any together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.common import staged
from cardlake.llm.words import find_words, in_slices, keys, mixed

SHINGLE = 5
LEAST = 80  # Per cent of the union that two sets must share.
LOOSE, STRICT = (48, 5), (104, 8)  # Keys of a set, and minima in each.
GROUP_SETS, ASKING_SETS = 256, 512  # About so many sets in a group, and asking it in one task at a time.


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, end to end, and where each text's begin."""
    words = find_words(texts, lower=True)
    places, n = keys(SHINGLE, 2), np.diff(words.first)
    long = np.zeros(max(len(words.hash) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        long += words.hash[k:k + len(long)] * places[k]
    long = mixed(long)
    out, first = [], [0]
    for a, size in zip(words.first.tolist(), n.tolist()):
        if size >= SHINGLE:
            found = np.sort(long[a:a + size - SHINGLE + 1])
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            found = mixed((words.hash[a:a + size] * places[:size]).sum(keepdims=True) + np.uint64(size)) if size else long[:0]
        out.append(found)
        first.append(first[-1] + len(found))
    return np.concatenate([np.zeros(0, np.uint64), *out]), np.array(first)


def min_keys(found: np.ndarray, starts: np.ndarray, bands: int, minima: int) -> np.ndarray:
    """One row of MinHash keys for each set; sets lie end to end in ``found`` and none is empty."""
    out = np.zeros((len(starts), bands), np.uint64)
    if len(starts):
        for i, key in enumerate(keys(bands * minima, 3)):
            least = np.minimum.reduceat((found ^ (key >> np.uint64(7))) * key, starts)
            out[:, i // minima] = mixed(out[:, i // minima] + least + np.uint64(i))
    return out.view(np.int64)


def identities(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of every set; 0 for empty ones."""
    sizes, out = np.diff(first), np.zeros(len(first) - 1, np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        out[full] = mixed(np.add.reduceat(mixed(found), first[full]) + sizes[full].astype(np.uint64))
    return out.view(np.int64)


def sketch(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sizes, identities and MinHash keys of the texts' shingle sets (no keys for empty sets)."""
    found, first = shingles(texts)
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    keyed: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
    for i, row in zip(full.tolist(), min_keys(found, first[full], *LOOSE)):
        keyed[i] = row
    return sizes, identities(found, first), keyed


def sketch_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
        for s in in_slices(texts):
            sizes, identity, bands = sketch(texts[s])
            yield pd.DataFrame({"doc_id": ids[s], "n_shingles": sizes, "set_id": identity, "bands": bands})


def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts, ids = batch["text"].tolist(), batch["set_id"].to_numpy()
        for s in in_slices(texts):
            found, first = shingles(texts[s])
            # Where rows repeat a doc_id, another text than the set's may have come along.
            right = (identities(found, first) == ids[s]) & (np.diff(first) > 0)
            found, size = found[np.repeat(right, np.diff(first))], np.diff(first)[right]
            first = np.concatenate(([0], np.cumsum(size)))
            yield pd.DataFrame({"set_id": ids[s][right], "shingles": [found[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                                "bands": list(min_keys(found, first[:-1], *STRICT))})


def ask_group(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of a group and the sets that ask it.

    A link is reported only if it joins what earlier ones left apart; the others
    would not change any class.
    """
    root: dict[int, int] = {}

    def joins(a: int, b: int) -> bool:
        ends = []
        for node in (a, b):
            while root.setdefault(node, node) != node:
                root[node] = node = root[root[node]]
            ends.append(node)
        root[ends[0]] = ends[1]
        return ends[0] != ends[1]

    sets = [np.frombuffer(s, np.uint64) for s in members["shingles"]]
    links: list[tuple[int, int]] = []
    if sets and len(asking):
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        union, begin = np.unique(every[order], return_index=True)
        holder, held_by = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order], np.diff(begin, append=len(every))
        sizes, ids = np.array([len(s) for s in sets]), members["set_id"].to_numpy()
        for set_id, data in zip(asking["asking_id"], asking["asking_shingles"]):
            query = np.frombuffer(data, np.uint64)
            at = np.minimum(np.searchsorted(union, query), len(union) - 1)
            at = at[union[at] == query]
            if 100 * len(at) < LEAST * len(query):
                continue
            times = held_by[at]
            rows = np.repeat(begin[at] - np.cumsum(times) + times, times) + np.arange(times.sum())
            shared = np.bincount(holder[rows], minlength=len(sets))
            links += [(set_id, other) for other in ids[100 * shared >= LEAST * (sizes + len(query) - shared)].tolist() if joins(set_id, other)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_into_groups(members: DataFrame, asking: DataFrame, sets: DataFrame) -> DataFrame:
    """Links found by sending sets to groups.

    ``members`` and ``asking`` have ``group`` and ``set_id``; ``sets`` has the
    shingles by ``set_id``.  A group that many sets ask is copied, so that each
    task holds one group and some hundreds of the sets that ask it.
    """
    copies = asking.groupBy("group").agg(F.ceil(F.count("*") / ASKING_SETS).cast("int").alias("copies"))
    sent = (asking.join(copies, "group").join(sets, "set_id")
            .select(F.col("group").alias("asked"), F.pmod(F.xxhash64("set_id"), F.col("copies")).cast("int").alias("turn"),
                    F.col("set_id").alias("asking_id"), F.col("shingles").alias("asking_shingles")))
    held = (members.join(copies, "group").join(sets, "set_id")
            .select("group", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "set_id", "shingles"))
    return held.groupBy("group", "copy").cogroup(sent.groupBy("asked", "turn")).applyInPandas(ask_group, "a long, b long")


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the smallest node it is connected with, for all ends of ``links`` (``a``, ``b``).

    Each round links every node's neighbours to the smallest among them, first
    those above the node, then those below, until nothing changes; long chains
    shrink to stars in a few rounds.
    """
    def rewired(edges: DataFrame, both_ways: bool) -> DataFrame:
        seen = edges.union(edges.select("b", "a")) if both_ways else edges
        least = seen.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        near = seen.join(least, "a")
        if both_ways:
            out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))
        return out.where("a <> b").distinct()

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = staged(rewired(rewired(edges, True), False), "class-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).union(edges.select("b", "b").distinct())


def under_shared_keys(sets: DataFrame) -> DataFrame:
    """A row for each key that a set shares with others, with ``key`` in place of ``bands``, and ``first``, the smallest set there."""
    keyed = sets.withColumn("key", F.explode("bands")).drop("bands")
    shared = keyed.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("_last")).where("first < _last")
    return keyed.join(shared.select("key", "first"), "key")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own if it has none.  Texts of one to four words are one shingle;
    null texts and texts without words have no shingles and link with nothing.
    Rows that repeat a ``doc_id`` are told apart only by their text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = staged(texts.mapInPandas(sketch_documents, "doc_id long, n_shingles long, set_id long, bands array<long>"), "similar-sketches")
    distinct = (sketched.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")))
    company = under_shared_keys(distinct).groupBy("set_id").agg(F.any_value("doc_id").alias("doc_id"))
    listed = staged(texts.join(company, "doc_id").select("set_id", "text")
                    .mapInPandas(list_shingles, "set_id long, shingles binary, bands array<long>").dropDuplicates(["set_id"]), "similar-sets")
    sets = listed.select("set_id", "shingles")
    near = staged(under_shared_keys(listed.drop("shingles")), "similar-keys")
    homes = near.groupBy("set_id").agg(F.min("first").alias("home"))

    asking = homes.where("home <> set_id").select(F.col("home").alias("group"), "set_id")
    first_links = staged(links_into_groups(asking.select("group", F.col("group").alias("set_id")).distinct(), asking, sets), "similar-links")
    # Sets whose homes have the same home are similar, so they form groups.
    far = homes.join(homes.select(F.col("set_id").alias("home"), F.col("home").alias("far")), "home").select("set_id", "far")
    parts = far.groupBy("far").agg(F.count("*").alias("_sets")).withColumn("parts", F.ceil(F.col("_sets") / GROUP_SETS))
    grouped = staged(far.join(parts, "far").select(
        "set_id", F.xxhash64("far", F.pmod(F.xxhash64("set_id"), F.col("parts"))).alias("group"),
        (F.col("_sets") / F.col("parts")).alias("size")), "similar-groups")
    found = staged(near.select("set_id", "key").join(grouped, "set_id").join(classes(first_links).withColumnRenamed("node", "set_id"), "set_id", "left")
                   .withColumn("class", F.coalesce("class", "set_id")), "similar-classes")

    # Where sets of different classes share a key, they ask each other's groups; of two groups, the sets of the smaller ask.
    mixed_keys = found.groupBy("key").agg(F.min("class").alias("_a"), F.max("class").alias("_b")).where("_a < _b").select("key")
    open_keys = staged(found.join(mixed_keys, "key"), "similar-open")
    held = open_keys.groupBy("key", "group").agg(F.min("class").alias("_a"), F.max("class").alias("_b"), F.max("size").alias("_size"))
    others = held.select("key", F.col("group").alias("other"), F.col("_a").alias("_c"), F.col("_b").alias("_d"), F.col("_size").alias("_other"))
    pairs = (held.join(others, "key")
             .where((F.struct("_other", "other") >= F.struct("_size", "group")) & (F.least("_a", "_c") < F.greatest("_b", "_d")))
             .select("group", "other").distinct())
    asking = open_keys.select("group", "set_id").distinct().join(pairs, "group").select(F.col("other").alias("group"), "set_id")
    links = staged(first_links.union(links_into_groups(grouped.drop("size"), staged(asking, "similar-asking"), sets)), "similar-links")

    by_set = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("_least"))
    joined = by_set.join(classes(links).withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("class", F.coalesce("class", "set_id"))
    least = joined.groupBy("class").agg(F.min("_least").alias("component_id"))
    of_set = joined.join(least, "class").select("set_id", "component_id")
    return (sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
            .join(of_set, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every class: that of the smallest ``doc_id``.

    Rows that repeat that id all stay, and so do rows without an id.
    """
    kept = similar_documents(docs).where("doc_id = component_id OR doc_id IS NULL").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
