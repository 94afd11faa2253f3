"""Interleave sources so that every stretch of the stream has target weights.

Documents of a source are packed into blocks of about equal size. A source
of weight w is owed w blocks per slot, so its i-th block (from 0) may start
at slot i / w and is due by slot (i + 1) / w. Taking in every slot the
startable block that is due first keeps each source within one block of its
target at all times. The order is worked out block by block with exact
fractions, in one pass whose memory grows with the number of sources alone;
documents then find their slot by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.frames import broadcast_if_small, bucket_count, running_total
from vaultline.sources.storage import materialize, new_run_dir

#: Size of a block, in the unit of the documents' sizes.
BLOCK_SIZE = 64_000
#: Blocks whose slots are written together.
CHUNK_BLOCKS = 1_000_000


def exact_weights(weights: list[float | None]) -> list[int]:
    """Whole numbers in exactly the proportions of the weights. Those that
    are None, not finite or not above 0 count as the smallest other one."""
    good = [Fraction(w) if w is not None and math.isfinite(w) and w > 0 else None for w in weights]
    least = min((w for w in good if w is not None), default=Fraction(1))
    good = [least if w is None else w for w in good]
    scale = math.lcm(*[w.denominator for w in good])
    return [int(w * scale) for w in good]


def block_slots(weights: list[int], blocks: list[int]) -> Iterator[tuple[int, int, int]]:
    """``(source, block, slot)`` of every block in order of the slots, for
    sources numbered from 0 with these weights and numbers of blocks. Of
    equal deadlines the larger weight wins, then the earlier source."""
    total = sum(weights)
    waiting = [(0, s, 0) for s, n in enumerate(blocks) if n]  # start, source, block
    ready: list[tuple[int, int, int, int]] = []  # deadline, less weight, source, block
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, s, i = heappop(waiting)
            heappush(ready, (-(-(i + 1) * total // weights[s]), -weights[s], s, i))
        _, _, s, i = heappop(ready)
        yield s, i, slot
        if i + 1 < blocks[s]:
            heappush(waiting, ((i + 1) * total // weights[s], s, i + 1))
        slot += 1


def _stored_slots(spark: SparkSession, weights: list[int], blocks: list[int]) -> DataFrame:
    """``block_slots`` as a stored table ``(number, block, slot)``."""
    path = new_run_dir(spark, "mix-slots")
    order = block_slots(weights, blocks)
    while True:
        chunk = np.fromiter(islice(order, CHUNK_BLOCKS), np.dtype((np.int64, 3)))
        columns = pa.table({name: chunk[:, i] for i, name in enumerate(("number", "block", "slot"))})
        spark.createDataFrame(columns, "number long, block long, slot long").write.mode("append").parquet(path)
        if len(chunk) < CHUNK_BLOCKS:
            return spark.read.parquet(path)


def interleave_sources(docs: DataFrame, weights: DataFrame | None = None, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Place every document in a stream that mixes sources by target weight.

    ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has
    ``source`` and ``weight`` (default: sources count equally). Sources
    without a weight above 0 get the smallest one given, and NULL is a source
    like any other. Returns ``doc_id, text_key, source, size, block, slot`` and
    ``offset``, one row per document: read by ``slot`` and then ``offset``.
    ``size`` is the text's length in UTF-8 bytes plus 1, and ``text_key`` is
    ``xxhash64(text)``.

    All documents are kept. A document larger than a block fills its blocks
    alone. When a source has run out, its slots stay empty and the others
    keep their proportions. Repeated rows get places of their own; an empty
    table gives no rows.
    """
    rows = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "source",
                    (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")),
        "mix-sizes",
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("total"))
    if weights is None:
        known = sources.withColumn("weight", F.lit(1.0))
    else:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.max("weight").cast("double").alias("weight"))
        known = sources.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").select("source", "total", "weight")
    listed = known.orderBy(F.col("source").asc_nulls_first()).collect()  # one row per source
    slots = _stored_slots(docs.sparkSession, exact_weights([r["weight"] for r in listed]), [-(-r["total"] // block_size) for r in listed])
    numbers = docs.sparkSession.createDataFrame([(r["source"], i) for i, r in enumerate(listed)], f"_s {dict(docs.dtypes)['source']}, number long")

    placed = running_total(rows, ["source"], ["doc_id", "text_key"], F.col("size"), "before", bucket_count(rows, rows.count()))
    placed = placed.withColumns({"block": F.floor(F.col("before") / block_size), "offset": F.pmod("before", F.lit(block_size))})
    return (
        placed.join(broadcast_if_small(numbers), F.col("source").eqNullSafe(F.col("_s")))
        .join(broadcast_if_small(slots), ["number", "block"])
        .select("doc_id", "text_key", "source", "size", "block", "slot", "offset")
    )
