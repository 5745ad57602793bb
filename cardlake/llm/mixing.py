"""Mix sources of text to target weights, in blocks of words.

The words of each source, in a pseudorandom order of its documents, are cut
into blocks of ``block_words``, or shorter ones where a source would have fewer
than ``LEAST_BLOCKS``, so that small sources meet their targets too.  The output
is made of shards of ``shard_slots`` slots.  For each shard the number of slots of every source is
drawn at random around its weight: whole expected slots are granted, and the
rest of the shard is drawn from a multinomial distribution over the remaining
fractions.  A source's slots are numbered through all shards and mapped to its
blocks by a pseudorandom permutation, a new one for each pass, so a block comes
again only once all others of its source have been used.  Slots and blocks meet
in a join on the block's index.

Everything is DataFrame functions; nothing depends on row order or partitions,
so reruns agree.  Documents without words belong to their source but have
nothing to give.  A null source is a source of its own, ordered last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import WORD, running_start, spread_key, staged

# Sources in code point order take these weights in turn.
WEIGHTS = (3, 1, 2)
# Runs that a source's documents are cut into for running totals.
RUNS = 4096
# Blocks that a source is cut into at least, if it has as many words.
LEAST_BLOCKS = 256
# Rounds of the permutation; each swaps about half of the index pairs.
ROUNDS = 16


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, written once with a number for every row (``_row``), so that rows which repeat an id or a text stay apart."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-texts")


def word_counts(rows: DataFrame) -> DataFrame:
    """``_row``, ``doc_id``, ``source``, ``size``, the number of words of the text (null: 0), and ``text_hash``."""
    return rows.select(
        "_row", F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("text").alias("text_hash"))


def source_targets(sized: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source with its words and the words it should give.

    The sources divide ``share`` times all words by weight.  None gives more
    than ``most`` times what it has; what exceeds that goes to the others by
    weight until no source is above its limit.  ``share`` may not exceed
    ``most``.  The level of words per unit of weight at which this holds is
    found in one pass over the sources, ordered by the level at which each
    reaches its limit.
    """
    if share > most:
        raise ValueError("share may not exceed most: the sources could not give that much")
    ranks = Window.orderBy(F.asc_nulls_last("source"))
    by_level = Window.orderBy("_full_at", "rank")
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(ranks) - 1)
        .withColumn("_weight", F.element_at(turn, (F.col("rank") % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(share))
                    - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onwards))
        # The first source that stays below its limit sets the level for all after it.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "rank", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "rank", "source_size", "target"))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size - 1``.

    Every round pairs each index with its mirror around a keyed centre and
    swaps the pair or not by a hash of the pair, which keeps it one to one for
    any size.
    """
    def swapped(x: Column, turn: Column) -> Column:
        mirror = F.pmod(F.xxhash64(turn, *key) % size - x, size)
        return F.when(F.xxhash64(F.greatest(x, mirror), turn, *key) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swapped)


def block_length(block_words: int) -> Column:
    """Words in each block of a source of ``source_size`` words; its last block may be shorter."""
    return F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")


def mixed_pieces(sized: DataFrame, targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """The mix as pieces of documents: one row per slot and document in its block.

    Columns: ``shard``, ``rank`` (of the source), ``pass`` (from 0), ``block``,
    ``_row``, ``first`` (words of the document before the piece), ``words`` and
    ``whole`` (whether the piece is the whole document).
    """
    owned = (sized.where("size > 0").withColumn("_null", F.col("source").isNull())
             .withColumn("source", F.coalesce("source", F.lit("")))
             .join(targets.select(F.col("source").isNull().alias("_null"), F.coalesce("source", F.lit("")).alias("source"), "rank",
                                  block_length(block_words).alias("_length")),
                   ["source", "_null"])
             .select("rank", "_length", "_row", "size", F.xxhash64("doc_id", "text_hash", F.lit(seed)).alias("_order"))
             .withColumn("_run", spread_key(F.col("_order"), RUNS)))
    length = F.col("_length")
    blocks = (
        running_start(owned, "rank", ["_run"], ["_order", "_row"], "size", "_start")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("_start") / length), F.floor((F.col("_start") + F.col("size") - 1) / length))))
        .withColumn("_from", F.greatest("_start", F.col("block") * length))
        .select("rank", "block", "_row", "size", (F.col("_from") - F.col("_start")).alias("first"),
                (F.least(F.col("_start") + F.col("size"), (F.col("block") + 1) * length) - F.col("_from")).alias("words"))
        .withColumn("whole", F.col("words") == F.col("size")).drop("size"))
    return blocks.join(drawn_slots(targets, block_words, shard_slots, seed), ["rank", "block"])


def drawn_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Which block of which source fills each slot: ``shard``, ``rank``, ``pass``, ``block``."""
    everything = Window.partitionBy()
    ordered = Window.orderBy("rank")
    shares = (targets.where("target > 0")
              .withColumn("_blocks", F.ceil(F.col("source_size") / block_length(block_words)))
              # As many slots as blocks of mean length make up the target.
              .withColumn("_wanted", F.col("target") * F.col("_blocks") / F.col("source_size"))
              .withColumn("_slots", F.ceil(F.sum("_wanted").over(everything)))
              .withColumn("_share", F.col("_wanted") / F.sum("_wanted").over(everything)))
    shards = (shares.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_slots") - 1) / shard_slots))))
              .withColumn("_size", F.least(F.lit(shard_slots), F.col("_slots") - F.col("shard") * shard_slots))
              .withColumn("_expected", F.col("_size") * F.col("_share"))
              .withColumn("_whole", F.floor("_expected")))
    by_shard = Window.partitionBy("shard")
    rest = (shards.withColumn("_part", F.col("_expected") - F.col("_whole"))
            .withColumn("_open", F.col("_size") - F.sum("_whole").over(by_shard))
            .withColumn("_upto", F.sum("_part").over(by_shard.orderBy("rank")) / F.greatest(F.sum("_part").over(by_shard), F.lit(1e-300))))
    # One multinomial draw for each open slot: a hash picks a place on the scale of fractions.
    draws = (rest.groupBy("shard", "_open").agg(F.sort_array(F.collect_list(F.struct("_upto", "rank"))).alias("_scale"))
             .where("_open > 0").withColumn("_draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_open"))))
             .withColumn("_place", F.pmod(F.xxhash64("shard", "_draw", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30))
             .select("shard", F.coalesce(F.filter("_scale", lambda s: s["_upto"] > F.col("_place"))[0]["rank"],
                                         F.element_at("_scale", -1)["rank"]).alias("rank"))
             .groupBy("shard", "rank").agg(F.count("*").alias("_drawn")))
    counts = (shards.join(draws, ["shard", "rank"], "left")
              .withColumn("_count", F.col("_whole") + F.coalesce("_drawn", F.lit(0)))
              # A source that chance passed over in all shards gets a slot in one of them.
              .withColumn("_count", F.when(
                  (F.sum("_count").over(Window.partitionBy("rank")) == 0)
                  & (F.col("shard") == F.pmod(F.xxhash64("rank", F.lit(seed)), F.floor((F.col("_slots") - 1) / shard_slots) + 1)), 1).otherwise(F.col("_count")))
              .withColumn("_first", F.coalesce(F.sum("_count").over(
                  Window.partitionBy("rank").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    # Chance may draw a few slots beyond what a source may give at most; those stay empty.
    # A fixed number of partitions: few rows make many slots, which the planner cannot foresee.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = (staged(counts, "mix-counts").repartition(tasks, "rank", "shard").withColumn("_last", F.least(F.col("_first") + F.col("_count"), 2 * F.col("_blocks")) - 1)
             .where("_last >= _first")
             .withColumn("_slot", F.explode(F.sequence("_first", "_last")))
             .withColumn("pass", F.floor(F.col("_slot") / F.col("_blocks"))))
    # Written, so that the join with blocks is planned by the true number of slots.
    return staged(slots.where("pass < 2").select(
        "shard", "rank", "pass",
        permuted(F.col("_slot") % F.col("_blocks"), F.col("_blocks"), F.col("rank"), F.col("pass"), F.lit(seed)).alias("block")), "mix-slots")


def mixed_texts(rows: DataFrame, sized: DataFrame, targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """``rows`` with the text of one piece each, once for every time the mix takes the piece."""
    pieces = (mixed_pieces(sized, targets, block_words, shard_slots, seed)
              .groupBy("_row").agg(F.collect_list(F.struct(
                  (F.col("first") + 1).cast("int").alias("first"), F.col("words").cast("int").alias("words"), "whole")).alias("_pieces")))
    spaced = F.regexp_extract_all("text", F.lit(r"(?:^[\x20\x09-\x0D]+)?" + WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    # As an array's only element, the list of words is made once per text, however many pieces are cut from it.
    words = F.array(F.when(F.exists("_pieces", lambda p: ~p["whole"]), spaced))
    texts = F.flatten(F.transform(words, lambda w: F.transform("_pieces", lambda p: F.when(p["whole"], F.col("text")).otherwise(
        F.array_join(F.slice(w, p["first"], p["words"]), "")))))
    others = [c for c in rows.columns if c != "text"]
    return rows.join(pieces, "_row").select(*others, F.explode(texts).alias("text"))


def mix_plan(docs: DataFrame, block_words: int = 2048, shard_slots: int = 1 << 16, seed: int = 17) -> DataFrame:
    """How much of every document the mix takes, counted in the texts that the mix is made of.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` (of the source,
    in words) and ``taken`` (words taken, repeats counted; at most twice the
    size).  There is a row for every row of ``docs``, also where ids are null
    or repeat.  An empty table gives an empty result.
    """
    rows = numbered(docs.select("doc_id", "source", "text"))
    sized = staged(word_counts(rows), "mix-sizes")
    targets = staged(source_targets(sized), "mix-targets")
    taken = (mixed_texts(rows, sized, targets, block_words, shard_slots, seed)
             .groupBy("_row").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("taken")))
    return (sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("_row", "doc_id", "size", "source_size", "target")
            .join(taken, "_row", "left").drop("_row").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long")))


def mixed_documents(docs: DataFrame, block_words: int = 2048, shard_slots: int = 1 << 16, seed: int = 17) -> DataFrame:
    """The mix itself, as rows like those of ``docs`` with the text of one piece each.

    A document that lies within one block stays whole; others are cut at block
    boundaries, between words.  A piece taken twice gives two rows.  ``n_chars``,
    where there is one, is that of the piece.  Pieces of a document keep the
    white space that follows their words.  Rows with null or repeated ids take
    part like all others; texts without words have nothing to give and go.
    """
    rows = numbered(docs)
    sized = staged(word_counts(rows), "mix-sizes")
    out = mixed_texts(rows, sized, staged(source_targets(sized), "mix-targets"), block_words, shard_slots, seed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
