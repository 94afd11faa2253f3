"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: linked documents start side by side, an equal
number in every shard, so that only groups at the edge of a shard are parted.
Their documents move, round by round, to the shard where most of their
neighbours are, as long as that shard has room. Documents without links fill
the rest, so that shard sizes differ by one row at most. Only DataFrame
functions are used.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.frames import bucket_count, running_total
from vaultline.sources.storage import materialize


def _room(shards: int, total: int) -> Column:
    """Rows that each shard gets in the end, as an array by shard."""
    return F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.lit(total // shards) + F.when(s < total % shards, 1).otherwise(0))


def _side_by_side(linked: DataFrame, shards: int, tie: list[str], buckets: int) -> DataFrame:
    """Add ``shard``: equal numbers of rows, in an order that keeps the rows
    of a key together."""
    keys = materialize(linked.groupBy("key").agg(F.count("*").alias("n")), "shard-keys")
    first = running_total(keys, [], ["key"], F.col("n"), "first", buckets).select(F.col("key").alias("_k"), "first")
    placed = running_total(linked, ["key"], tie, F.lit(1), "at", buckets).join(first, F.col("key") == F.col("_k"))
    size, longer = divmod(linked.count(), shards)  # the first shards get one row more
    at = F.col("first") + F.col("at")
    after = at - longer * (size + 1)
    shard = F.when(after < 0, F.floor(at / (size + 1))).otherwise(longer + F.floor(after / max(size, 1)))
    return placed.select(*linked.columns, shard.cast("int").alias("shard"))


def _wanted_shards(linked: DataFrame, free: DataFrame, shards: int) -> DataFrame:
    """For each link key the shards to gather in, best first: those with most
    of its documents, as many as the key's documents need; ``open`` has those
    of them that take more."""
    votes = linked.groupBy("key", "shard").agg(F.count("*").alias("n"))
    votes = votes.join(F.broadcast(free), "shard")  # one row per shard
    # A shard can hold what it has of the key and what it has room for.
    ranked = votes.groupBy("key").agg(
        F.sum("n").alias("size"),
        F.sort_array(F.collect_list(F.struct("n", (-F.col("shard")).alias("last"), (F.col("n") + F.col("free")).alias("fits"))), asc=False).alias("best"),
    )
    filled = F.aggregate(
        "best",
        F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<int>").alias("to")),
        lambda s, x: F.when(s["sum"] >= F.col("size"), s).otherwise(
            F.struct((s["sum"] + x["fits"]).alias("sum"), F.concat(s["to"], F.array((-x["last"]).cast("int"))).alias("to"))),
    )["to"]
    with_room = F.transform(F.filter("best", lambda x: x["fits"] > x["n"]), lambda x: (-x["last"]).cast("int"))
    return ranked.select("key", filled.alias("to"), F.array_intersect(filled, with_room).alias("open"))


def linked_shards(docs: DataFrame, key: Column, shards: int) -> DataFrame:
    """Assign documents to ``shards`` shards of equal row counts.

    ``docs`` has ``doc_id`` and ``text``; documents with an equal, non-NULL
    ``key`` are linked. Returns ``doc_id, text_key, size, text_crc32, key,
    shard, slot``, one row per document: ``size`` is the text's UTF-8 length
    plus 8, ``text_crc32`` its CRC-32 (of the empty text if NULL), and
    ``slot`` numbers each shard's rows from 0 without gaps.

    A group larger than the room in a shard is spread over the shards that
    already hold most of it. Ties go
    to the lower shard. Repeated rows and NULL ids are rows like any other;
    an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), (F.octet_length(text) + 8).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")),
        "shard-rows",
    )
    total = rows.count()
    buckets = bucket_count(rows, total)
    several = rows.where("key is not null").groupBy("key").count().where("count > 1").select(F.col("key").alias("_k"))
    marked = materialize(rows.join(several, F.col("key") == F.col("_k"), "left").withColumn("linked", F.col("_k").isNotNull()).drop("_k"), "shard-links")
    tie = ["doc_id", "text_key"]
    one = F.lit(1)

    linked = materialize(_side_by_side(marked.where("linked"), shards, tie, buckets), "shard-round")
    every = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.get(_room(shards, total), F.col("id").cast("int")).cast("long").alias("room"))

    def free_rows(now: DataFrame) -> DataFrame:
        held = now.groupBy("shard").agg(F.count("*").alias("held"))
        return every.join(held, "shard", "left").select("shard", (F.col("room") - F.coalesce("held", F.lit(0))).alias("free"))

    parted = total + 1
    while True:
        free = materialize(free_rows(linked), "shard-room")
        wanted = _wanted_shards(linked, free, shards)
        spread = F.get("open", F.pmod(F.xxhash64(*tie, F.lit(1)), F.greatest(F.size("open"), F.lit(1)).cast("long")).cast("int"))
        # A row already in one of its key's shards stays, as it does if none of them has room.
        target = F.when(F.array_contains("to", F.col("shard")), F.col("shard")).otherwise(F.coalesce(spread, "shard"))
        asking = materialize(linked.join(wanted, "key").withColumn("target", target).drop("to", "open"), "shard-moves")
        moving = asking.where("target <> shard")
        before, parted = parted, moving.count()
        if not 0 < parted < before:
            break  # all together, or no nearer to it than a round ago
        queued = running_total(moving, ["target"], tie, one, "at", buckets)
        decided = queued.join(F.broadcast(free.select(F.col("shard").alias("_s"), "free")), F.col("target") == F.col("_s"))
        moved = decided.withColumn("shard", F.when(F.col("at") < F.col("free"), F.col("target")).otherwise(F.col("shard")))
        linked = materialize(asking.where("target = shard").select(*linked.columns).unionAll(moved.select(*linked.columns)), "shard-round")

    # Unlinked rows fill each shard up to its size, in order of the shards.
    room = {r.shard: r.free for r in free_rows(linked).collect()}  # one row per shard
    upto = F.array(*[F.lit(x) for x in accumulate(room[s] for s in range(shards))])
    single = running_total(marked.where("not linked"), [], tie, one, "at", buckets)
    single = single.withColumn("shard", F.size(F.filter(upto, lambda u: u <= F.col("at"))))
    placed = materialize(linked.unionAll(single.select(*linked.columns)), "shard-placed")
    return running_total(placed, ["shard"], tie, one, "slot", buckets).select(
        "doc_id", "text_key", "size", "text_crc32", "key", "shard", "slot")
