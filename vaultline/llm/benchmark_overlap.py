"""Benchmark passages inside documents, found by winnowed fingerprints.

Every run of ``window`` words of a benchmark item is a window; an item with
fewer words is one window by itself. Of the hashed word n-grams in a window
the smallest is its fingerprint. Documents keep the smallest n-gram of every
window of theirs too, which makes about one n-gram in four; a shared window
has the same smallest n-gram on both sides, so joining the fingerprints
misses none. Each hit is then extended to the whole window and compared word
by word. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.frames import broadcast_if_small
from vaultline.llm.words import let, words
from vaultline.sources.storage import materialize

#: Words in a window.
WINDOW = 13
#: Words in a fingerprinted n-gram.
GRAM = 6


def _hashes(of: Column) -> Column:
    return F.transform(of, lambda w: F.xxhash64(w))


def _grams(of: Column, k: int) -> Column:
    """Hash of the ``k`` word hashes from each place on; none if there are fewer."""
    return F.when(
        F.size(of) >= k, F.transform(F.sequence(F.lit(1), F.size(of) - (k - 1)), lambda i: F.xxhash64(F.slice(of, i, k)))
    ).otherwise(F.array().cast("array<long>"))


def _benchmark_windows(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Distinct windows of all items: ``window_id``, words, fingerprint,
    its offset in the window, and the n-gram length it was taken with."""
    texts = items.select(words(F.col("text")).alias("w")).where(F.size("w") > 0).distinct()
    n = F.size("w")
    long = texts.where(n >= window).select(F.explode(F.transform(F.sequence(F.lit(1), n - (window - 1)), lambda i: F.slice("w", i, window))).alias("w"))
    short = texts.where(n < window)
    hashed = long.distinct().select("w", _grams(_hashes(F.col("w")), gram).alias("h"), F.lit(gram).alias("k"))
    whole = short.select("w", F.array(F.xxhash64(_hashes(F.col("w")))).alias("h"), n.alias("k"))
    return hashed.unionAll(whole).select(
        F.xxhash64("w", F.lit(0)).alias("window_id"), "w", F.array_min("h").alias("print"),
        (F.array_position("h", F.array_min("h")) - 1).cast("int").alias("offset"), "k",
    )


def _document_prints(docs: DataFrame, window: int, gram: int, short: list[int]) -> DataFrame:
    """Fingerprints of documents with their places (from 0), and one row a
    document with ``k`` 0 whose place is its number of words."""
    span = window - gram + 1

    def winnowed(h: Column) -> Column:
        # Place of the first smallest n-gram of every window, as in the benchmark's windows.
        places = F.transform(F.sequence(F.lit(1), F.size(h) - (span - 1)), lambda i: let(
            F.slice(h, i, span), lambda near: (i + F.array_position(near, F.array_min(near)) - 2).cast("int")))
        return F.transform(F.array_distinct(places), lambda p: F.struct(
            F.get(h, p).alias("print"), p.alias("place"), F.lit(gram).alias("k")))

    def every(w: Column, k: int) -> Column:
        return F.transform(_grams(w, k), lambda x, i: F.struct(x.alias("print"), i.alias("place"), F.lit(k).alias("k")))

    none = F.array().cast("array<struct<print:bigint,place:int,k:int>>")

    def prints(h: Column) -> Column:
        size = F.array(F.struct(F.lit(None).cast("long").alias("print"), F.size(h).alias("place"), F.lit(0).alias("k")))
        long = F.when(F.size(h) >= window, let(_grams(h, gram), winnowed)).otherwise(none)
        return F.concat(size, long, *[every(h, k) for k in short])

    found = let(_hashes(words(F.col("text"))), prints)
    return docs.select("doc_id", "text_key", F.inline(found))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """How much of each document stands in benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. Returns one row per document: ``doc_id``,
    ``text_key`` (``xxhash64(text)``), ``n_words``, ``n_hit`` (words inside an
    occurrence of any window) and ``item_ids`` (sorted distinct items with
    such windows, as strings).

    NULL texts have no words, NULL item ids are left out of ``item_ids``, and
    items without words match nothing. Repeated rows each get their result.
    Either table may be empty.
    """
    items = items.select("item_id", "text")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    windows = materialize(_benchmark_windows(items, window, gram), "benchmark-windows")
    short = sorted(r.k for r in windows.where(F.size("w") < window).select("k").distinct().collect())  # below `window`
    small = broadcast_if_small(windows).select(F.col("print").alias("p"), F.col("k").alias("of_k"), "offset", "window_id")
    prints = _document_prints(keyed, window, gram, short)
    found = prints.join(small, (F.col("print") == F.col("p")) & (F.col("k") == F.col("of_k")), "left").where("k = 0 or of_k is not null")
    found = materialize(
        found.select("doc_id", "text_key", F.when(F.col("k") == 0, F.col("place")).alias("n_words"),
                     (F.col("place") - F.col("offset")).alias("start"), "window_id"),
        "benchmark-hits",
    )
    hits = (
        found.where("start >= 0")
        .join(broadcast_if_small(windows).select("window_id", "w"), "window_id")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "w", "window_id")).alias("hits"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "hits")
    )
    hits = materialize(hits, "document-hits")
    same = keyed["doc_id"].eqNullSafe(hits["_id"]) & (keyed["text_key"] == hits["_key"])
    ids = broadcast_if_small(hits.select("_id", "_key"))
    hit_texts = keyed.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text_key"])
    # Extend each hit to its window: all of its words must follow in the document.
    sure = let(words(F.col("text")), lambda w: F.filter("hits", lambda m: F.slice(w, m["start"] + 1, F.size(m["w"])) == m["w"]))

    def covered(hits: Column) -> Column:
        spans = F.transform(hits, lambda m: F.struct(m["start"].alias("from"), (m["start"] + F.size(m["w"])).alias("to")))
        return F.aggregate(
            F.array_sort(spans),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
            lambda s, x: F.struct((s["n"] + F.greatest(x["to"] - F.greatest(x["from"], s["to"]), F.lit(0))).alias("n"),
                                  F.greatest(s["to"], x["to"]).alias("to")),
        )["n"]

    counted = materialize(
        hit_texts.join(hits, same).select("doc_id", "text_key", let(sure, lambda m: F.struct(
            covered(m).cast("long").alias("n_hit"), F.array_distinct(F.transform(m, lambda x: x["window_id"])).alias("windows")
        )).alias("r")).select("doc_id", "text_key", "r.*").where("n_hit > 0"),
        "overlap-counts",
    )
    item_words = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("item_id is not null")
    n = F.size("w")
    own = F.when(n >= window, F.transform(F.sequence(F.lit(1), n - (window - 1)), lambda i: F.slice("w", i, window))).otherwise(F.array("w"))
    of_items = item_words.where(n > 0).select("item_id", F.explode(own).alias("w")).select(
        "item_id", F.xxhash64("w", F.lit(0)).alias("window_id")).distinct()
    of_items = broadcast_if_small(materialize(of_items, "item-windows"))
    named = (
        counted.select("doc_id", "text_key", "n_hit", F.explode("windows").alias("window_id"))
        .join(of_items, "window_id", "left")
        .groupBy("doc_id", "text_key", "n_hit")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_hit", "item_ids")
    )
    sizes = found.where("n_words is not null").select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"))
    return sizes.join(named, sizes["doc_id"].eqNullSafe(named["_id"]) & (sizes["text_key"] == named["_key"]), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
