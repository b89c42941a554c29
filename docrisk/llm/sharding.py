"""Shard documents by balanced label propagation.

Documents with the same text are linked. They start in shards dealt by hash;
in every round the members of a group move towards the shard where most of
their neighbours are, as far as that shard's quota has room. Documents without
a link then fill every shard to its exact size, so row counts differ by one at
most while few links are cut.

Members of a group are alike, so a group moves as counts per shard: a group of
any size is one row, and no task ever holds all its members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrisk.llm.running import ROWS_PER_RANGE, running_sum, uniform_hash
from docrisk.session import materialize

SHARDS = 16
ROUNDS = 6


def _number(values: list[int], index: Column) -> Column:
    return F.get(F.array(*[F.lit(int(v)) for v in values]), index)


def _loads(groups: DataFrame, shards: int) -> list[int]:
    sums = groups.agg(*[F.coalesce(F.sum(F.get("held", F.lit(k))), F.lit(0)) for k in range(shards)]).first()
    return [int(x) for x in sums]


def _propagate(groups: DataFrame, room: list[int], ranges: int) -> DataFrame:
    """One round: (key, held) after members moved to their group's best shard with room."""
    shards = len(room)
    ranked = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        # Ties go to a shard of the group's own, so equal groups spread out.
        lambda k: F.struct(
            (_number(room, k) > 0).alias("open"), F.get("held", k).alias("n"),
            F.pmod(F.xxhash64("key", k), F.lit(1 << 20)).alias("tie"), k.alias("shard"),
        ),
    )
    aimed = groups.withColumn("_best", F.array_max(ranked)).filter(F.col("_best.open"))
    # A member stays where more of its group are; the others want to move.
    leaves = F.transform(
        "held", lambda n, k: F.when((k != F.col("_best.shard")) & (n <= F.col("_best.n")), n).otherwise(F.lit(0).cast("long"))
    )
    aimed = aimed.select("key", "held", F.col("_best.shard").alias("to"), leaves.alias("leaves"))
    aimed = aimed.withColumn("wish", F.aggregate("leaves", F.lit(0).cast("long"), lambda a, b: a + b))
    aimed = materialize(aimed.filter(F.col("wish") > 0).withColumn("place", uniform_hash("key", F.lit("round"))))
    queued = running_sum(aimed, ["to"], "place", "wish", ranges, ["key"])
    granted = F.greatest(F.lit(0), F.least("wish", _number(room, F.col("to")) - (F.col("size_before"))))
    moves = queued.withColumn("size_before", F.col("wish_cum") - F.col("wish")).select(
        "key", "to", "leaves", granted.cast("long").alias("granted")
    ).filter(F.col("granted") > 0)
    before = lambda k: F.aggregate(F.slice("leaves", 1, k), F.lit(0).cast("long"), lambda a, b: a + b)
    moves = moves.select(
        "key", "to", "granted",
        F.transform("leaves", lambda n, k: F.least(n, F.greatest(F.lit(0), F.col("granted") - before(k)))).alias("gone"),
    )
    changed = F.transform("held", lambda n, k: n - F.get("gone", k) + F.when(k == F.col("to"), F.col("granted")).otherwise(0))
    return groups.join(moves, "key", "left").select(
        "key", F.when(F.col("to").isNull(), F.col("held")).otherwise(changed).alias("held")
    )


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, group_size, shard and slot.

    Shards hold row counts at most one apart; slots count from 0 without a gap
    in each. ``size`` is the text's UTF-8 bytes plus one. Null texts count as
    empty and are linked with each other; repeated rows are rows of their own.
    An empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"), (F.octet_length(whole) + 1).cast("long").alias("size"),
            F.crc32(whole.cast("binary")).alias("text_crc32"), F.xxhash64(whole, F.octet_length(whole)).alias("key"),
            uniform_hash(F.col(doc_id), F.lit("shard")).alias("place"),
        )
    )
    total = rows.count()
    ranges = max(1, -(-total // ROWS_PER_RANGE))
    goal = [total // shards + (k < total % shards) for k in range(shards)]
    start = F.floor(F.col("place") * shards)
    held = F.array(*[F.count_if(start == k) for k in range(shards)])
    groups = materialize(rows.groupBy("key").agg(held.alias("held"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    # The hash may start a shard over its quota; what is over moves with the first free room.
    load = _loads(groups, shards)
    if any(x > g for x, g in zip(load, goal)):
        groups = _dealt_in_order(groups, shards, ranges)
        load = _loads(groups, shards)
    for _ in range(rounds):
        room = [max(g - x, 0) for g, x in zip(goal, load)]
        moved = materialize(_propagate(groups, room, ranges))
        after = _loads(moved, shards)
        groups, same, load = moved, after == load, after
        if same:
            break
    # Where each group's members stand in each shard, counted from slot 0.
    flat = groups.select("key", F.posexplode("held").alias("shard", "n")).filter("n > 0")
    placed = running_sum(materialize(flat.withColumn("place", uniform_hash("key"))), ["shard"], "place", "n", ranges, ["key"])
    cells = placed.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("shard", "n", (F.col("n_cum") - F.col("n")).alias("slot")))).alias("cells")
    )
    # All documents without a link are one queue that fills the rest of each shard.
    alone = F.col("cells").isNull()
    linked = materialize(
        rows.join(cells, "key", "left").withColumns({"group": F.when(~alone, F.col("key")), "one": F.lit(1).cast("long")})
    )
    ranked = running_sum(
        linked,
        ["group"], "place", "one", ranges, ["doc_id", "size"],
    ).withColumn("rank", F.col("one_cum") - 1)
    free = F.array(*[F.struct(F.lit(k).alias("shard"), F.lit(g - x).cast("long").alias("n"), F.lit(x).cast("long").alias("slot")) for k, (g, x) in enumerate(zip(goal, load))])
    found = F.aggregate(
        F.when(alone, free).otherwise(F.col("cells")),
        F.struct(F.col("rank").alias("left"), F.lit(-1).alias("shard"), F.lit(-1).cast("long").alias("slot")),
        lambda at, cell: F.when(at["shard"] >= 0, at)
        .when(at["left"] < cell["n"], F.struct(at["left"].alias("left"), cell["shard"].alias("shard"), (cell["slot"] + at["left"]).alias("slot")))
        .otherwise(F.struct((at["left"] - cell["n"]).alias("left"), at["shard"].alias("shard"), at["slot"].alias("slot"))),
    )
    sizes = F.when(alone, F.lit(1).cast("long")).otherwise(F.aggregate("cells", F.lit(0).cast("long"), lambda a, c: a + c["n"]))
    return ranked.select("doc_id", "size", "text_crc32", sizes.alias("group_size"), found.alias("_at")).select(
        "doc_id", "size", "text_crc32", "group_size", F.col("_at.shard").alias("shard"), F.col("_at.slot").alias("slot")
    )


def _dealt_in_order(groups: DataFrame, shards: int, ranges: int) -> DataFrame:
    """Deals all linked documents to the shards in turn, so that no shard starts over its quota."""
    size = F.aggregate("held", F.lit(0).cast("long"), lambda a, b: a + b)
    sized = groups.select("key", size.alias("n"), uniform_hash("key").alias("place"))
    first = running_sum(sized, [], "place", "n", ranges, ["key"]).withColumn("first", F.col("n_cum") - F.col("n"))
    # Of n members numbered from ``first``, shard k gets the numbers equal to k modulo the shards.
    held = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda k: (F.floor((F.col("n_cum") - 1 - k) / shards) - F.floor((F.col("first") - 1 - k) / shards)).cast("long"),
    )
    return materialize(first.select("key", held.alias("held")))
