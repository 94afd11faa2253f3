"""Token files: documents as ids of a tokenizer, with compressed boundaries.

A token file is a Parquet folder in which each row is one block of
consecutive documents:

* ``ids``: the ids of all its documents, one after the other, little-endian,
  two bytes each if the vocabulary allows it, else four (``id_bytes``);
* ``low`` and ``high``: the documents' end offsets in ``ids`` in Elias-Fano
  form. Of each offset the lowest ``low_bits`` bits stand in ``low``; the
  rest is coded in unary in ``high``: the i-th set bit at position p means
  p - i. That takes about 2 + log2(ids / documents) bits a document;
* ``marks``: position of every 64th set bit of ``high``, so that the end of
  any document is found by reading a few bytes;
* ``doc_ids``, ``part`` and ``place``: the documents' ids, and the block's
  place in the file's order.

Spark writes and commits the blocks, so a lost task is simply run again.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 20
#: Set bits of ``high`` between two marks.
MARK_EVERY = 64
#: Distinct words whose ids a task remembers before it starts afresh.
WORD_CACHE = 500_000

#: No token spans these places: before a space between two words, and between
#: a letter and a symbol. The pieces of a text cut there have its ids.
_CUT = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W\d_])(?=[!-/:-@\[-`{-~])")

#: White space at either end or in a row: such texts are cut by the pattern above.
_LOOSE = re.compile(r"\s\s|\A\s|\s\Z")

#: Pieces that the tokenizer's own splitting leaves whole.
_WHOLE = regex.compile(r" ?(?:\p{L}+|[!-&(-/:-@\[-`{-~]+)")


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if printable, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (chr(0x100 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word
    once. The ids are those of the tokenizer's ``encode`` for the whole text,
    in which the string of a special token stands for that token."""

    def __init__(self, tokenizer_path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.letters = dict(enumerate(_byte_letters()))
        self.known: dict[str, tuple[int, ...]] = {}
        self.after_space: dict[str, tuple[int, ...]] = {}

    def _piece(self, piece: str) -> tuple[int, ...]:
        if _WHOLE.fullmatch(piece):
            letters = piece.encode("utf-8").decode("latin-1").translate(self.letters)
            ids = tuple([t.id for t in self.tokenizer.model.tokenize(letters)])
        else:
            ids = tuple(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return ids

    def _new_piece(self, piece: str) -> tuple[int, ...]:
        ids = self.known[piece] = self._piece(piece)
        return ids

    def _pieces(self, text: str) -> tuple[int, ...]:
        known, new = self.known.get, self._new_piece
        return tuple(chain.from_iterable([known(p) or new(p) for p in _CUT.split(text)]))

    def _word(self, word: str) -> tuple[int, ...]:
        spaced = f" {word}"
        # A word of one piece is remembered here alone.
        ids = self.after_space[word] = self._pieces(spaced) if _CUT.search(spaced) else self._piece(spaced)
        return ids

    def forget(self) -> None:
        """Release the memory that the words take."""
        self.known.clear()
        self.after_space.clear()

    def encode(self, text: str) -> np.ndarray:
        if len(self.known) + len(self.after_space) > WORD_CACHE:
            self.forget()
        if not text:
            return np.empty(0, np.uint32)
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if _LOOSE.search(text):
            return np.array(self._pieces(text), np.uint32)
        first, *words = text.split(" ")
        known, new = self.after_space.get, self._word
        return np.fromiter(chain(self._pieces(first), chain.from_iterable([known(w) or new(w) for w in words])), np.uint32)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The process's encoder; a reused Python worker loads the file once."""
    return WordEncoder(tokenizer_path)


def elias_fano(ends: np.ndarray) -> tuple[int, bytes, bytes, list[int]]:
    """``(low_bits, low, high, marks)`` of non-decreasing offsets."""
    n = len(ends)
    top = int(ends[-1]) if n else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    values = ends.astype(np.uint64)
    lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    bits[places] = 1
    pack = lambda b: np.packbits(b.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return low_bits, pack(lows), pack(bits), places[::MARK_EVERY].tolist()


def select_end(i: int, low_bits: int, low: bytes, high: bytes, marks: list[int]) -> int:
    """End offset of document ``i`` (from 0), read from the nearest mark."""
    place, left = marks[i // MARK_EVERY], i % MARK_EVERY
    while left:
        place += 1
        left -= high[place >> 3] >> (place & 7) & 1
    first = i * low_bits
    word = int.from_bytes(low[first >> 3 : (first + low_bits + 7) >> 3], "little")
    return (place - i) << low_bits | (word >> (first & 7)) & ((1 << low_bits) - 1)


def all_ends(n: int, low_bits: int, low: bytes, high: bytes) -> np.ndarray:
    """End offsets of all ``n`` documents of a block."""
    bits = np.unpackbits(np.frombuffer(high, np.uint8), bitorder="little")
    upper = (np.flatnonzero(bits) - np.arange(n)) << low_bits
    lows = np.unpackbits(np.frombuffer(low, np.uint8), count=n * low_bits, bitorder="little").reshape(n, low_bits)
    return upper + (lows.astype(np.int64) << np.arange(low_bits)).sum(axis=1)


def write_token_blocks(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, order: list[str], block_ids: int = BLOCK_IDS
) -> None:
    """Encode ``docs`` (``doc_id`` and ``text``) into the token file ``path``.

    Documents follow each other by the columns ``order``, NULLs first; ties
    are ordered by their texts' hash. Each ends with ``end_id``. A NULL or
    empty text is that id alone; repeated rows are written repeatedly; an
    empty table makes a file without blocks. ``tokenizer_path`` must be
    readable on every worker.
    """
    from tokenizers import Tokenizer

    id_type = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        part, place = TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        doc_ids: list = []
        held = 0

        def block() -> pa.RecordBatch:
            low_bits, low, high, marks = elias_fano(np.cumsum([len(x) for x in ids]))
            values = [part, place, len(ids), held, np.dtype(id_type).itemsize, low_bits, low, high, marks, doc_ids]
            values.append(np.concatenate(ids).astype(id_type).tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(np.append(encoder.encode(text or ""), np.uint32(end_id)))
                doc_ids.append(doc_id)
                held += len(ids[-1])
                if held >= block_ids:
                    yield block()
                    ids, doc_ids, held, place = [], [], 0, place + 1
        encoder.forget()
        if ids:
            yield block()

    schema = StructType.fromDDL(
        "part int, place int, n_docs int, n_ids long, id_bytes int, low_bits int, low binary, high binary, "
        f"marks array<int>, doc_ids array<{dict(docs.dtypes)['doc_id']}>, ids binary"
    )
    arrow = to_arrow_schema(schema)
    sort = [F.col(c).asc_nulls_first() for c in order]
    keyed = docs.select("doc_id", "text", *[F.col(c).alias(f"_{i}") for i, c in enumerate(order)], F.xxhash64("text").alias("_hash"))
    sort = [F.col(f"_{i}").asc_nulls_first() for i in range(len(order))] + [F.col("_hash")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_docs = keyed.repartitionByRange(tasks, *sort).sortWithinPartitions(*sort).select("doc_id", "text")
    sorted_docs.mapInArrow(blocks, schema).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` (with the end id), ``ids_crc32`` (CRC-32 of the
    ids as little-endian 32-bit integers) and ``part``, ``place``, ``item``:
    its block and place there. Ids themselves are read per block."""
    files = spark.read.parquet(path)
    # One row per writing task, whatever the number of documents.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "place", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("in_part"))
    starts = starts.join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        F.col("part").alias("p"), F.col("place").alias("q"), (F.col("part_start") + F.col("in_part")).alias("block_start")
    )
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = all_ends(row["n_docs"], row["low_bits"], row["low"], row["high"])
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
                n = len(ends)
                doc_ids = batch.schema.field("doc_ids").type.value_type
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], doc_ids),
                        pa.array(starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array(sums, pa.int64()),
                        pa.array([row["part"]] * n, pa.int32()),
                        pa.array([row["place"]] * n, pa.int32()),
                        pa.array(range(n), pa.int32()),
                    ],
                    names=["doc_id", "in_block", "n_tokens", "ids_crc32", "part", "place", "item"],
                )

    schema = f"doc_id {id_type}, in_block long, n_tokens long, ids_crc32 long, part int, place int, item int"
    read = files.select("part", "place", "n_docs", "id_bytes", "low_bits", "low", "high", "doc_ids", "ids").mapInArrow(documents, schema)
    return read.join(starts, (F.col("part") == F.col("p")) & (F.col("place") == F.col("q"))).select(
        "doc_id", (F.col("block_start") + F.col("in_block")).alias("start"), "n_tokens", "ids_crc32", "part", "place", "item"
    )
