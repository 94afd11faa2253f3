"""Near copies among documents: an exact similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join is exact:

* equal sets are one node, so groups of copies cost one row;
* linked sets share one of the first shingles in a common order (rare ones
  first), so only sets that meet there are compared;
* there they meet in tiles of neighbouring size bands, and a bitmap of hashed
  shingles bounds the overlap from above before the sorted arrays are
  intersected;
* within a shingle's group, sets are first compared with a typical member and
  a few drawn ones; pairs already connected through them need no comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vaultline.llm.components import connected_components
from vaultline.llm.frames import broadcast_if_small
from vaultline.llm.hash_counts import frequent_hashes
from vaultline.sources.storage import materialize

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, in hundredths.
LINK_PERCENT = 75
#: Times that further pivots are drawn before the rest is compared in full.
PIVOT_ROUNDS = 1
#: Documents from which a shingle counts as common.
COMMON = 4
#: Common shingles are looked up by so many of their bits (4 MB).
RARITY_BITS = 22
#: Bits in a set's bitmap for each of its shingles, at least.
BITS_PER_SHINGLE = 2

#: Odd multiplier whose powers weigh the words of a shingle by place.
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(0xFFFFFFFF00000000)


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles, A-Z in
    lower case, words parted by ASCII white space. A text of fewer words is
    one shingle; a text without words has none."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    k = min(words, len(found))
    n = len(found) - k + 1
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= _ODD
        out += hashes[i : i + n]
    out ^= out >> np.uint64(29)
    out *= _ODD
    out.sort()
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def _set_id(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxh3_64_intdigest(shingles.tobytes())).view(np.int64)))


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles hashed to each bit, in 64-bit words. The width,
    a power of two, follows the size band of the set."""
    width = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    bits = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (width - 1), minlength=width)
    return np.packbits((bits & 1).astype(np.uint8)).view(np.int64)


def _texts(batch: pa.RecordBatch) -> list:
    return [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]


def _rarity_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def _frequency_classes(docs: DataFrame) -> np.ndarray:
    """How many documents have a shingle, in powers of two, by its slot; 0 for
    shingles of few documents. All shingles of all documents are counted, by
    half of their bits. Where common shingles share a slot, the higher count
    stands: any order of shingles that all documents follow gives the same
    links."""

    def halves(batch: pa.RecordBatch) -> np.ndarray:
        sets = [shingle_set(text) & _HALF for text in _texts(batch)]
        return np.concatenate(sets) if sets else np.empty(0, np.uint64)

    def classes(found: np.ndarray, n: np.ndarray) -> dict[str, pa.Array]:
        return {"slot": pa.array(_rarity_slots(found).astype(np.int32)), "class": pa.array(np.log2(n).astype(np.int32))}

    common = frequent_hashes(docs.select("text"), halves, COMMON, classes, "slot int, class int")
    highest = common.groupBy("slot").agg(F.max("class").alias("class")).toArrow()  # one row per slot at most
    table = np.zeros(1 << RARITY_BITS, np.uint8)
    table[highest["slot"].to_numpy()] = highest["class"].to_numpy()
    return table


_SET_SCHEMA = "doc_id {id}, text_key long, n_shingles long, set_id long, prefix array<long>, bitmap array<long>"


def _described_sets(docs: DataFrame, id_type: str) -> DataFrame:
    """Every document's set: size, id, bitmap and the shingles of its prefix."""
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(_frequency_classes(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = classes.value
        for batch in batches:
            sizes, ids, prefixes, bitmaps = [], [], [], []
            for text in _texts(batch):
                s = shingle_set(text)
                n = len(s)
                sizes.append(n)
                ids.append(_set_id(s) if n else None)
                # A linked set shares at least this many shingles, so it has one of the others' first ones.
                least = -(-n * LINK_PERCENT // 100)
                order = np.lexsort((s, rarity[_rarity_slots(s)]))
                prefixes.append(s[order[: n - least + 1]].view(np.int64) if n else s.view(np.int64))
                bitmaps.append(_bitmap(s) if n else s.view(np.int64))
            arrays = [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            arrays += [pa.array(x, pa.list_(pa.int64())) for x in (prefixes, bitmaps)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "text_key", "n_shingles", "set_id", "prefix", "bitmap"])

    narrow = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return narrow.mapInArrow(describe, _SET_SCHEMA.format(id=id_type))


def _shingle_arrays(docs: DataFrame) -> DataFrame:
    """``(set_id, shingles)`` of the given texts."""

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in _texts(batch):
                s = shingle_set(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_id(s)]), pa.array([s.view(np.int64)], pa.list_(pa.int64()))], names=["set_id", "shingles"]
                )

    return docs.select("text").mapInArrow(arrays, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def _differing_bits(x: Column, y: Column) -> Column:
    """Bits in which two bitmaps differ; each takes a shingle that only one
    set has. A wider bitmap is folded once, enough for sizes that fit."""

    def xor(u: Column, v: Column) -> Column:
        return F.zip_with(u, v, lambda p, q: p.bitwiseXOR(q))

    def folded(wide: Column, other: Column) -> Column:
        half = (F.size(wide) / 2).cast("int")
        return F.when(F.size(wide) > F.size(other), xor(F.slice(wide, 1, half), F.slice(wide, half + 1, half))).otherwise(wide)

    return F.aggregate(xor(folded(x, y), folded(y, x)), F.lit(0), lambda n, bits: n + F.bit_count(bits))


def _linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set ids that reach the similarity."""
    facts = sets.select("set_id", "n_shingles", "bitmap", "text_key")
    side = lambda p: facts.select(*[F.col(c).alias(f"{p}_{c}") for c in facts.columns])
    joined = pairs.join(side("a"), F.col("a") == F.col("a_set_id")).join(side("b"), F.col("b") == F.col("b_set_id"))
    differing = _differing_bits(F.col("a_bitmap"), F.col("b_bitmap"))
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    # |A and B| is at most (|A| + |B| - differing bits) / 2, and links need 100 i >= p (|A| + |B| - i).
    close = materialize(
        joined.where(_sizes_fit(F.col("a_n_shingles"), F.col("b_n_shingles")))
        .where((100 + LINK_PERCENT) * (total - differing) >= 2 * LINK_PERCENT * total)
        .select("a", "b", "a_n_shingles", "b_n_shingles", "a_text_key", "b_text_key"),
        "close-pairs",
    )
    needed = close.select(F.col("a_text_key").alias("k")).unionAll(close.select("b_text_key")).distinct()
    needed = broadcast_if_small(materialize(needed, "close-texts"))
    texts = docs.select(F.xxhash64("text").alias("k"), "text").join(needed, "k", "left_semi")
    arrays = materialize(_shingle_arrays(texts), "close-sets")
    both = close.join(arrays.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a").join(
        arrays.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    common = F.size(F.array_intersect("x", "y"))
    total = F.col("a_n_shingles") + F.col("b_n_shingles")
    return materialize(both.where(100 * common >= LINK_PERCENT * (total - common)).select("a", "b"), "links")


def _sizes_fit(x: Column, y: Column) -> Column:
    """Whether sets of these sizes can reach the similarity at all."""
    return 100 * F.least(x, y) >= LINK_PERCENT * F.greatest(x, y)


def _unsettled(entries: DataFrame, found: DataFrame) -> DataFrame:
    """Entries of shingles whose sets are not all connected yet, with the
    sets' components ``c``. Two sets alone have been compared already."""
    placed = entries.drop("c").join(found, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", "n", "rest", F.coalesce("component", "set_id").alias("c")
    )
    placed = materialize(placed, "placed-shingles")
    keys = placed.groupBy("key").agg(F.min("c").alias("c0"), F.max("c").alias("c1"), F.count("*").alias("m")).where("c0 < c1 and m > 2")
    return materialize(placed.join(keys.select("key"), "key", "left_semi"), "open-shingles")


def _size_band(n: Column) -> Column:
    """Bands of sizes; sets that can be linked lie in one or in neighbours."""
    return F.floor(F.log(n) / math.log(100 / LINK_PERCENT)).cast("int")


def _candidates(entries: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Pairs of unconnected sets that meet in a shingle and can be linked,
    between ``entries`` and ``others`` or, without these, among ``entries``.

    A tile is a shingle and a size band: entries meet others of their own band
    and of its neighbours alone. At the first shingle they share, as many must
    be left in both as a link needs in common.
    """
    x = entries.withColumn("band", _size_band(F.col("n"))).alias("x")
    bands = [_size_band(F.col("n")) + i for i in (-1, 0, 1)]
    y = (entries if others is None else others).withColumn("band", F.explode(F.array(*bands))).alias("y")
    enough = (100 + LINK_PERCENT) * F.least("x.rest", "y.rest") >= LINK_PERCENT * (F.col("x.n") + F.col("y.n"))
    once = F.lit(True) if others is not None else F.col("x.set_id") < F.col("y.set_id")
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.band") == F.col("y.band")) & (F.col("x.c") != F.col("y.c")) & once & enough)
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """Group documents linked, directly or through others, by similar texts.

    ``docs`` has ``doc_id`` (any orderable type) and ``text``; other columns
    are ignored. Returns ``doc_id, text_key, n_shingles, component_id,
    group_key``, one row per input row; ``text_key`` is ``xxhash64(text)``
    and ``component_id`` the smallest ``doc_id`` in the group, itself
    included. Groups that share ids can have equal ``component_id``;
    ``group_key`` tells them apart, and is NULL for texts without words.

    NULL and wordless texts have no shingles and stand alone. Repeated rows
    are links of each other. NULL ids are grouped like others but never name
    a group unless all its ids are NULL. An empty table gives no rows.
    """
    described = materialize(_described_sets(docs, dict(docs.dtypes)["doc_id"]), "shingle-sets")
    # One row per distinct set; the text is any one that has it.
    sets = materialize(
        described.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
            F.min_by(F.struct("text_key", "bitmap", "prefix"), "text_key").alias("s")
        ).select("set_id", "n_shingles", "s.*"),
        "distinct-sets",
    )
    # `rest`: how many of the set's shingles stand at or after the key in the common order.
    entries = sets.select("set_id", F.col("n_shingles").cast("int").alias("n"), F.posexplode("prefix").alias("at", "key")).select(
        "key", "set_id", "n", (F.col("n") - F.col("at")).alias("rest"))
    # Most shingles stand in one set only. Counting keys alone finds the others with little to shuffle.
    repeated = entries.groupBy("key").count().where("count > 1").select("key")
    shared = materialize(entries.join(repeated, "key", "left_semi"), "shared-shingles")
    # The set with the smallest share of rarer shingles is the most typical of those that meet.
    typical = F.max(F.struct((F.col("rest") / F.col("n")).cast("float").alias("share"), "set_id"))["set_id"]
    met = shared.join(shared.groupBy("key").agg(typical.alias("pivot")), "key").where("pivot <> set_id")
    pairs = met.select(F.least("pivot", "set_id").alias("a"), F.greatest("pivot", "set_id").alias("b")).distinct()
    links = _linked(pairs, sets, docs)
    unsettled = shared
    for i in range(PIVOT_ROUNDS):
        found = materialize(connected_components(links), "components")
        unsettled = _unsettled(unsettled, found)
        drawn = F.xxhash64("set_id", F.lit(i))
        ends = [f(F.struct("set_id", "n", "rest", "c"), drawn) for f in (F.min_by, F.max_by)]
        pivots = unsettled.groupBy("key").agg(F.array(*ends).alias("p")).select("key", F.inline("p"))
        links = links.unionAll(_linked(_candidates(unsettled, pivots), sets, docs))
    # What pivots have not connected is compared in full.
    found = materialize(connected_components(links), "components")
    unsettled = _unsettled(unsettled, found)
    links = links.unionAll(_linked(_candidates(unsettled), sets, docs))
    found = connected_components(links)

    grouped = described.drop("prefix", "bitmap").join(found, described["set_id"] == found["node"], "left").withColumn(
        "c", F.coalesce("component", "set_id")
    )
    grouped = materialize(grouped.select("doc_id", "text_key", "n_shingles", "c"), "grouped")
    first = grouped.where("c is not null").groupBy("c").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "c", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.coalesce("first", "doc_id").alias("component_id"), F.col("c").alias("group_key")
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """Keep one document of every group of near copies: the one with the
    smallest id (of rows with equal ids, the one whose text hashes lowest;
    repeated rows become one). Documents without words stay, except that
    repeated rows become one. Columns are unchanged."""
    groups = materialize(near_copy_groups(docs.select("doc_id", "text")), "groups")
    worded = groups.where("n_shingles > 0").groupBy("group_key").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select("k.*")
    keep = worded.unionAll(groups.where("n_shingles = 0").select("doc_id", "text_key").distinct())
    keep = broadcast_if_small(materialize(keep.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "kept"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(keep, keyed["doc_id"].eqNullSafe(keep["_id"]) & (keyed["_text_key"] == keep["_key"]), "left_semi")
    repeated = materialize(
        kept.groupBy("doc_id", "_text_key").count().where("count > 1").select(F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key")), "repeated"
    )
    again = kept["doc_id"].eqNullSafe(repeated["_id"]) & (kept["_text_key"] == repeated["_key"])
    single = kept.join(repeated, again, "left_anti")
    return single.unionAll(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "_text_key"])).drop("_text_key")
