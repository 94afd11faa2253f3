"""How differently the sources of a language use its words.

Terms are counted in pieces of a few megabytes of text, as occurrences and as
documents that have them, and added up by language, source and term. All that
concerns one term comes together in one task, which drops the term if too few
documents of its language have it. Two sources are then compared only on terms
that a source of theirs has; all other terms of the language add one and the
same value each, which is multiplied by their number.

Shares are whole numbers of billionths with one occurrence added to every
term; all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.sources.storage import materialize

#: Documents of a language in which a term must stand.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
BEST_TERMS = 200
#: A task compares so many sources with as many others, over about so many terms.
TILE_SOURCES = 128
TILE_TERMS = 4096
#: Bytes of text whose terms are counted at once.
PIECE_BYTES = 8_000_000

_BILLION = 1_000_000_000
#: ASCII letters in lower case, other ASCII characters as blanks, bytes of all others as they are.
_LETTERS = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``PIECE_BYTES`` bytes of text."""
    run = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64)) // PIECE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def _terms(text: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Runs of ASCII letters and non-ASCII characters, A-Z in lower case, and
    the row of each."""
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1]
    letters = data[ends[0] : ends[-1]].to_pybytes().translate(_LETTERS) if data else b""
    found = pc.split_pattern(pa.Array.from_buffers(text.type, len(text), [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(letters)]), " ")
    words, row = pc.list_flatten(found), pc.list_parent_indices(found)
    real = pc.not_equal(words, "")
    return words.filter(real).dictionary_encode(), row.filter(real).to_numpy().astype(np.int64)


def _counted(docs: DataFrame) -> DataFrame:
    """``lang, source, term`` with its occurrences ``n`` and the number of
    documents that have it, for each piece of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in _pieces(batch)):
            lang, source, text = piece.columns
            words, row = _terms(text)
            by_source = source.dictionary_encode()
            group = lang.dictionary_encode().indices.to_numpy().astype(np.int64) * len(by_source.dictionary) + by_source.indices.to_numpy()
            _, some_row, group = np.unique(group, return_index=True, return_inverse=True)
            # One number for group, word and document, so that one sort brings equal ones together.
            size = max(len(words.dictionary), 1)
            keys = np.sort((group[row] * size + words.indices.to_numpy()) * len(piece) + row)
            terms = keys // len(piece)
            first = np.flatnonzero(np.diff(terms, prepend=-1))
            documents = np.add.reduceat(np.diff(keys, prepend=-1) > 0, first, dtype=np.int64) if len(first) else first
            at = pa.array(some_row[terms[first] // size])
            yield pa.RecordBatch.from_arrays(
                [lang.take(at), source.take(at), words.dictionary.take(pa.array(terms[first] % size)),
                 pa.array(np.diff(first, append=len(keys))), pa.array(documents)],
                names=["lang", "source", "term", "n", "documents"])

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")


def _whole(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def _share(count: Column, total: Column, size: Column) -> Column:
    """Smoothed share in billionths of a term among ``size`` terms with
    ``total`` occurrences; at least 1."""
    return 1 + F.call_function("div", F.lit(_BILLION) * _whole(count + 1), _whole(total + size))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", _whole(p - q) * _whole(p - q), _whole(q))


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Occurrences ``n`` of every kept term in every source that has it, with
    the term's number ``at``, its occurrences in the language ``usual`` and
    ``is_first`` in one row of each term."""
    by_term = Window.partitionBy("lang", "term")
    sums = _counted(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    sums = sums.withColumn("row", F.monotonically_increasing_id()).select(
        "lang", "source", "term", "n", "row", F.min("row").over(by_term).alias("at"), F.sum("n").over(by_term).alias("usual"),
        F.sum("documents").over(by_term).alias("documents"))
    kept = sums.where(F.col("documents") >= least_documents)
    return materialize(kept.select("lang", "source", "term", "at", "n", "usual", (F.col("row") == F.col("at")).alias("is_first")), "source-terms")


def _tile_distances(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Summed distances between the sources of a tile (side 0) and others
    (side 1) over all terms that occur in it, and the number of those terms.
    A row with ``at`` -1 has a source's share of every term that it lacks."""
    columns = np.unique(rows["at"][rows["at"] >= 0])
    sides = []
    for side in (0, 1):
        own = rows[rows["side"] == side]
        lacking = own[own["at"] < 0].sort_values("number")
        share = np.repeat(lacking["p"].to_numpy(np.int64)[:, None], len(columns), 1)
        has = own[own["at"] >= 0]
        share[np.searchsorted(lacking["number"], has["number"]), np.searchsorted(columns, has["at"])] = has["p"]
        sides.append((lacking["number"].to_numpy(), share))
    (numbers, p), (others, q) = sides
    return pd.DataFrame({
        "lang": key[0], "number": np.repeat(numbers, len(others)), "other": np.tile(others, len(numbers)),
        "value": np.concatenate([((one - q) ** 2 // q).sum(1) for one in p]), "seen": len(columns),
    })


def _source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language.

    Terms and sources are dealt over tiles, so that a task holds a few million
    shares at most, however many there are.
    """
    blocks = F.ceil(F.col("size") / TILE_TERMS).cast("int")
    columns = ["lang", "number", "sources", "block", "at", "p"]
    lacking = groups.where("size > 0").withColumns({"block": F.explode(F.sequence(F.lit(0), blocks - 1)), "at": F.lit(-1).cast("long"), "p": F.col("lacking")})
    every = lacking.select(columns).unionAll(shares.withColumn("block", F.pmod(F.xxhash64("at"), blocks)).select(columns))
    every = every.withColumns({
        "own": F.floor(F.col("number") / TILE_SOURCES),
        "beside": F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("sources") - 1) / TILE_SOURCES))),
    })
    sides = [every.select("lang", "block", F.col(x).alias("x"), F.col(y).alias("y"), F.lit(i).alias("side"), "number", "at", "p")
             for i, (x, y) in enumerate([("own", "beside"), ("beside", "own")])]
    tiles = sides[0].unionAll(sides[1]).groupBy("lang", "block", "x", "y")
    sums = tiles.applyInPandas(_tile_distances, "lang string, number int, other int, value long, seen long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"), F.col("lacking").alias("q"))
    pairs = groups.join(others, "lang").where("number <> other").join(sums, ["lang", "number", "other"], "left")
    unseen = (F.col("size") - F.coalesce("seen", F.lit(0))) * _distance(F.col("lacking"), F.col("q"))
    return pairs.select("lang", "source", "item", (F.coalesce("value", F.lit(0)) + unseen).alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, best_terms: int = BEST_TERMS) -> DataFrame:
    """Compare the sources of every language with each other and with it.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are ignored.
    A term's share in a source (or language) is ``p = 1 + floor(10^9 (n + 1) /
    (N + V))`` with its count ``n`` there, that of all ``V`` kept terms ``N``;
    the distance of two shares is ``floor((p - q)^2 / q)``. Returns ``lang,
    source, part, item, value, rank``:

    * part ``pair``: every other source of the language, with the distances
      summed over all kept terms;
    * part ``term``: the ``best_terms`` terms that the source has and uses
      more than its language, with their distances.

    Ranks go by value, then by the item's bytes. NULL counts as empty in every
    column; sources without kept terms are compared too. Repeated rows count
    each time. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = term_counts(docs, least_documents)
    sizes = counts.groupBy("lang").agg(F.count_if("is_first").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = Window.partitionBy("lang")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("size", F.lit(0)).alias("size"),
        (F.row_number().over(by_lang.orderBy("source")) - 1).alias("number"), F.count("*").over(by_lang).alias("sources"),
        F.coalesce(F.sum("total").over(by_lang), F.lit(0)).alias("whole"))
    lacking = F.when(F.col("size") > 0, _share(F.lit(0), F.col("total"), F.col("size"))).otherwise(1)
    groups = materialize(groups.withColumn("lacking", lacking), "sources")

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("size")))
    pairs = _source_pairs(groups, shares)

    more = shares.withColumn("q", _share(F.col("usual"), F.col("whole"), F.col("size"))).where("p > q")
    more = more.select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked("pair", pairs).unionAll(ranked("term", more).where(F.col("rank") <= best_terms))
