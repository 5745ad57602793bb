"""Move documents between shards so that new capacities hold and few bytes move.

The sizes of the old shards and the capacities of the new ones form a small
transport network: keeping a byte where it is costs nothing, moving it costs
one.  A minimum-cost flow says how many bytes go from each old shard to each
new one.  Every old shard then keeps a first stretch of its documents and gives
away the following ones; large documents come first, so the cuts fall among
small ones and sizes come out near equal.  Shards whose contents change are then
written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.common import running_start, spread_key, staged
from cardlake.session import work_dir

# What orders the documents of an old shard; the first three cut it into short runs.
PLACE = ["_class", "_texts", "_docs", "_text", "_id"]


def cheapest_flow(supply: dict[int, int], capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """Units to send from each supplier to each receiver at least total cost.

    A unit that stays (supplier and receiver of the same number) is free, any
    other costs one.  Receivers must be able to hold the whole supply.  Works by
    augmenting along cheapest paths; the network has one node per shard, so it
    is small however large the shards are.
    """
    if sum(supply.values()) > sum(capacity.values()):
        raise ValueError("the new shards cannot hold the old ones")
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(supply), dict(capacity)
    while any(left.values()):
        # Cheapest way to reach each node: ("from", i) for suppliers, ("to", j) for receivers.
        cost = {("from", i): 0 for i, units in left.items() if units}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in capacity:
                    step = int(i != j)
                    for a, b, price in ((("from", i), ("to", j), step), (("to", j), ("from", i), -step)):
                        if price == -step and a[0] == "to" and not flow.get((i, j)):
                            continue
                        if a in cost and cost[a] + price < cost.get(b, float("inf")):
                            cost[b], came[b], changed = cost[a] + price, a, True
        end = min((("to", j) for j, units in room.items() if units and ("to", j) in cost), key=cost.__getitem__)
        path, node = [], end
        while node in came:
            path.append((came[node], node))
            node = came[node]
        units = min([left[node[1]], room[end[1]], *(flow[b[1], a[1]] for a, b in path if a[0] == "to")])
        for a, b in path:
            key = (a[1], b[1]) if a[0] == "from" else (b[1], a[1])
            flow[key] = flow.get(key, 0) + (units if a[0] == "from" else -units)
        left[node[1]] -= units
        room[end[1]] -= units
    return {key: units for key, units in flow.items() if units}


def stretches(flow: dict[tuple[int, int], int]) -> list[tuple[int, int, int, int]]:
    """(old shard, new shard, first byte, end byte): what stays comes first, the last stretch is open."""
    out = []
    for old in sorted({i for i, _ in flow}):
        at, parts = 0, sorted(((i != j, j, n) for (i, j), n in flow.items() if i == old))
        for k, (_, new, units) in enumerate(parts):
            out.append((old, new, at, at + units if k < len(parts) - 1 else 1 << 62))
            at += units
    return out


def with_places(docs: DataFrame, old_shards: int) -> DataFrame:
    """Add each row's size, its old shard and its place there, all from ``doc_id`` and ``text``, which may be null or repeat."""
    text, doc_id = F.coalesce(F.col("text"), F.lit("")), F.col("doc_id").cast("long")
    return (docs.withColumn("_size", (F.octet_length(text) + 16).cast("long"))
            .withColumn("_text", F.xxhash64(text)).withColumn("_id", F.xxhash64(doc_id))
            .withColumn("_old", F.pmod("_text", F.lit(old_shards)).cast("int"))
            .withColumn("_class", -F.floor(F.log2("_size")).cast("int"))
            .withColumn("_texts", spread_key(F.col("_text"), 64)).withColumn("_docs", spread_key(doc_id, 64)))


def plan_cuts(docs: DataFrame, old_shards: int, new_shards: int) -> list[tuple]:
    """Where to cut the old shards: (old shard, new shard, first place, end place or None)."""
    sized = staged(with_places(docs, old_shards).select("_old", "_size", *PLACE), "shard-sizes")
    supply = {r["_old"]: r["bytes"] for r in sized.groupBy("_old").agg(F.sum("_size").alias("bytes")).collect()}
    total = sum(supply.values())
    capacity = {j: total * (j + 1) // new_shards - total * j // new_shards for j in range(new_shards)}
    plan = sized.sparkSession.createDataFrame(
        stretches(cheapest_flow(supply, capacity)), "_old int, shard int, _from long, _to long")
    placed = running_start(sized, "_old", PLACE[:3], PLACE[3:], "_size", "_start")
    # A document goes where its middle byte goes; the plan has at most one row per pair of shards.
    middle = placed["_start"] + F.floor(placed["_size"] / 2)
    firsts = sorted(
        (r["_old"], r["_from"], r["shard"], tuple(r["first"]))
        for r in placed.join(F.broadcast(plan), (placed["_old"] == plan["_old"]) & (middle >= plan["_from"]) & (middle < plan["_to"]))
        .groupBy(placed["_old"], "_from", "shard").agg(F.min(F.struct(*PLACE)).alias("first")).collect())
    return [(old, shard, first, after[3] if after and after[0] == old else None)
            for (old, _, shard, first), after in zip(firsts, [*firsts[1:], None])]


def assign(docs: DataFrame, cuts: list[tuple], old_shards: int) -> DataFrame:
    """Every row of ``docs`` once, with its new ``shard`` in place of any column of that name."""
    place = "struct<" + ",".join(f"{name}:{kind}" for name, kind in zip(PLACE, ("int", "int", "int", "long", "long"))) + ">"
    plan = F.broadcast(docs.sparkSession.createDataFrame(cuts, f"_from_shard int, shard int, _first {place}, _end {place}"))
    here = F.struct(*PLACE)
    return with_places(docs.drop("shard"), old_shards).join(
        plan, (F.col("_old") == F.col("_from_shard")) & (here >= F.col("_first")) & (F.col("_end").isNull() | (here < F.col("_end"))))


def write_shards(assigned: DataFrame, columns: list[str]) -> DataFrame:
    """Write one folder per shard and return the written table; rows are in order through the files of a shard."""
    order = ["shard", "_id", "_text"]
    rows = assigned.repartitionByRange(*order).sortWithinPartitions(*order).select(*columns, "shard")
    path = work_dir(assigned.sparkSession, "shards")
    rows.write.partitionBy("shard").parquet(path)
    return assigned.sparkSession.read.schema(rows.schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, the place of each row in the files of its shard."""
    rows = written.withColumn("_file", F.col("_metadata.file_name")).withColumn("_row", F.col("_metadata.row_index"))
    earlier = Window.partitionBy("shard").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("shard", "_file").agg(F.count("*").alias("_rows"))
             .select("shard", "_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return rows.join(F.broadcast(files), ["shard", "_file"]).withColumn("slot", F.col("_before") + F.col("_row"))


def reshard(docs: DataFrame, old_shards: int = 32, new_shards: int = 40) -> DataFrame:
    """Move documents to ``new_shards`` shards of near equal bytes and say what stands where.

    The old layout places documents by a hash of their text in ``old_shards``
    shards, so equal texts start side by side and are parted only where a cut
    falls among them; rows that share both ``doc_id`` and text stay together.
    Shards that gain or lose documents are written with all columns of ``docs``,
    and their rows here come from those files; the others are left as they are.
    Columns: ``doc_id``, ``size`` (UTF-8 bytes plus 16 for the row; a null text
    has none), ``text_crc32``, ``old_shard``, ``shard`` and ``slot`` (place in
    the shard, gapless from 0).
    """
    cuts = plan_cuts(docs, old_shards, new_shards)
    assigned = assign(docs, cuts, old_shards)
    changed = {shard for old, new, *_ in cuts if old != new for shard in (old, new)}
    kept = {new for _, new, *_ in cuts} - changed
    text = F.coalesce(F.col("text"), F.lit(""))
    shown = [F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
             F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.pmod(F.xxhash64(text), F.lit(old_shards)).cast("int").alias("old_shard"), "shard"]
    moved = assigned.where(~F.col("shard").isin(*kept)) if kept else assigned
    out = with_slots(write_shards(moved, [c for c in docs.columns if c != "shard"])).select(*shown, "slot")
    if kept:
        same = assigned.where(F.col("shard").isin(*kept)).select(*shown, "_id", "_text", F.lit(1).alias("_one"), spread_key(F.col("_id"), 1024).alias("_run"))
        out = out.unionByName(running_start(same, "shard", ["_run"], ["_id", "_text"], "_one", "slot").select(out.columns))
    return out
