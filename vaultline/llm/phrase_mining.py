"""Word phrases that occur together more often than their parts suggest.

Phrases of two to five words are counted per language. Only phrases whose
parts are frequent can be frequent themselves, which narrows the search level
by level:

* words are counted exactly, and texts stored as word hashes with gaps where
  a word is rare;
* for each length, phrases are counted by their hashes, and hashes below the
  threshold are out, as are all longer phrases that hold them. A bitmap of a
  fixed size carries the frequent hashes to the tasks; it may let a rare
  phrase through, but never drops a frequent one;
* the remaining candidates go into double-array tries of bounded size. Each
  is broadcast; tasks move the states of all text positions at once, one word
  deeper a step, and count the states they reach. Sums over the tasks are the
  exact counts, and the tasks spell the phrases of these states. The driver
  holds one trie at a time.

A phrase's score compares its count with that of its two parts at its weakest
cut: 1000 means as often as chance.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vaultline.llm.hash_counts import frequent_hashes
from vaultline.sources.storage import materialize

#: Longest phrase, in words.
LONGEST = 5
#: Occurrences a phrase must have in its language.
LEAST_COUNT = 100
#: Phrases returned for each language.
BEST = 2000
#: Frequent hashes are looked up in a bitmap by so many of their bits (1 MB).
SLOT_BITS = 23
#: Phrases in one broadcast trie, some MB.
TRIE_PHRASES = 200_000
#: Places in a trie that are looked at together for the words after a state.
FITTED = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z and makes every separator of pieces a full stop.
_TO_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_WORDS = [f"w{i}" for i in range(LONGEST)]


def _pieces(text: bytes) -> list[bytes]:
    """Words of a text, with a full stop between its pieces."""
    return text.translate(_TO_PIECES).replace(b".", b" . ").split()


def _hashes(words: list[bytes], lang: str) -> np.ndarray:
    """One number for each word in its language."""
    found = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return (found ^ np.uint64(xxh3_64_intdigest(lang, 1))) * _ODD


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _held(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has the slots of the hashes."""
    slots = _slots(codes)
    return (table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)


def _map(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` with every Arrow batch replaced by the columns ``step`` yields."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in step(batch):
                yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, word, code, n`` over all of ``lang, text`` (binary)."""

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(_pieces(text))
        for lang, found in counts.items():
            found.pop(b".", None)
            words = list(found)
            yield {
                "lang": pa.array([lang] * len(words), pa.string()), "word": pa.array(words, pa.binary()).view(pa.string()),
                "code": pa.array(_hashes(words, lang).view(np.int64)), "n": pa.array(found.values(), pa.int64()),
            }

    counted = _map(texts, count, "lang string, word string, code long, n long")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _slot_table(slots: DataFrame) -> np.ndarray:
    """Bitmap of the given slots, of one fixed size."""
    table = np.zeros(1 << SLOT_BITS, bool)
    table[slots.distinct().toArrow()["slot"].to_numpy()] = True
    return np.packbits(table)


def _code_texts(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``codes`` of every text with neighbouring frequent words: their
    numbers in order, 0 for one or more others in between."""
    slot = F.shiftrightunsigned("code", 64 - SLOT_BITS).cast("int").alias("slot")
    frequent = texts.sparkSession.sparkContext.broadcast(_slot_table(words.select(slot)))

    def code(batch: pa.RecordBatch) -> Iterator[dict]:
        coded = []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            found = _pieces(text)
            codes = _hashes(found, lang)
            known = _held(frequent.value, codes) & (codes != _hashes([b"."], lang))
            beside = np.zeros(len(known) + 2, bool)
            beside[1:-1] = known
            codes[~(known & (beside[:-2] | beside[2:]))] = 0
            kept = codes != 0
            kept[1:] |= codes[:-1] != 0
            if codes.any():
                coded.append(codes[kept].tobytes())
        yield {"codes": pa.array(coded, pa.binary())}

    coded = materialize(_map(texts, code, "codes binary"), "coded-texts")
    frequent.destroy()
    return coded


def _joined(batch: pa.RecordBatch) -> np.ndarray:
    """The coded texts of a batch in one array, parted by zeros."""
    return np.frombuffer(bytes(8).join(batch.column(0).to_pylist()), np.uint64)


def _possible(codes: np.ndarray, tables: list[np.ndarray], upto: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2: the places where a phrase that may be frequent
    starts, and its hash. ``tables`` has the bitmaps by length."""
    whole, able = codes, codes != 0
    for size in range(2, upto + 1):
        whole = (whole[:-1] ^ (whole[:-1] >> np.uint64(31))) * _ODD + codes[size - 1 :]
        able = able[:-1] & able[1:]
        places = np.flatnonzero(able)
        mixed = whole[places] * _ODD
        if size - 2 < len(tables):
            held = _held(tables[size - 2], mixed)
            able[places[~held]] = False
            places, mixed = places[held], mixed[held]
        yield size, places, mixed


def _candidates(coded: DataFrame, least: int) -> DataFrame:
    """Every phrase, as word codes filled up with zeros, that the
    counts of hashes do not rule out."""
    context = coded.sparkSession.sparkContext
    tables: list[np.ndarray] = []
    for size in range(2, LONGEST + 1):
        held = context.broadcast(tables)

        def hashes(batch: pa.RecordBatch, size: int = size, held=held) -> np.ndarray:
            *_, (_, _, mixed) = _possible(_joined(batch), held.value, size)
            return mixed

        slots = frequent_hashes(coded, hashes, least, lambda found, _: {"slot": pa.array(np.unique(_slots(found)))}, "slot int")
        tables = [*tables, _slot_table(slots)]
        held.destroy()
    held = context.broadcast(tables)

    def spell(batch: pa.RecordBatch) -> Iterator[dict]:
        codes = np.append(_joined(batch), np.zeros(LONGEST, np.uint64))
        for size, places, mixed in _possible(codes, held.value, LONGEST):
            first = places[np.unique(mixed, return_index=True)[1]]
            yield {w: pa.array((codes[first + i] if i < size else np.zeros(len(first), np.uint64)).view(np.int64)) for i, w in enumerate(_WORDS)}

    found = materialize(_map(coded, spell, ", ".join(f"{w} long" for w in _WORDS)).distinct(), "phrase-candidates")
    held.destroy()
    return found


@dataclass(frozen=True)
class PhraseTrie:
    """Double-array trie over word codes. From state ``s``, the word numbered
    ``c`` leads to ``base[s] + c`` if ``owner`` there is ``s``."""

    words: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    #: State in which each phrase ends.
    ends: np.ndarray

    @classmethod
    def of(cls, phrases: np.ndarray) -> PhraseTrie:
        """Trie of the rows of ``phrases``: word codes filled up with zeros."""
        words = np.unique(phrases[phrases != 0])
        numbers = np.where(phrases != 0, np.searchsorted(words, phrases) + 1, 0)
        span = len(words) + 1
        owner = np.full(2 * span + 2 * phrases.size, -1)
        base = np.zeros(len(owner), np.int64)
        state = np.zeros(len(phrases), np.int64)
        owner[0] = 0
        for column in numbers.T:
            live = np.flatnonzero(column)
            edges, which = np.unique(state[live] * span + column[live], return_inverse=True)
            parents, starts, sizes = np.unique(edges // span, return_index=True, return_counts=True)
            steps = edges % span
            low = 1
            for i in np.argsort(-sizes, kind="stable"):
                if sizes[i] == 1:
                    break  # the rest have one child each and fit anywhere
                low, base[parents[i]] = _fit(owner, low, steps[starts[i] : starts[i] + sizes[i]])
                owner[base[parents[i]] + steps[starts[i] : starts[i] + sizes[i]]] = parents[i]
            single = sizes == 1
            room = span + np.flatnonzero(owner[span:] < 0)[: single.sum()]
            base[parents[single]] = room - steps[starts[single]]
            owner[room] = parents[single]
            state[live] = (base[edges // span] + steps)[which]
            grown = np.flatnonzero(owner >= 0)[-1] + 2 * span + 2 * phrases.size - len(owner)
            if grown > 0:
                owner, base = np.append(owner, np.full(grown, -1)), np.append(base, np.zeros(grown, np.int64))
        size = np.flatnonzero(owner >= 0)[-1] + span + 1
        return cls(words, base[:size].astype(np.int32), owner[:size].astype(np.int32), state)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """How often each state is reached from all places of a text."""
        number = np.searchsorted(self.words, codes)
        number[number == len(self.words)] = 0
        number = np.append(np.where(self.words[number] == codes, number + 1, 0), np.zeros(LONGEST, np.int64))
        reached = np.zeros(len(self.base), np.int64)
        places, state = np.flatnonzero(number), np.zeros(np.count_nonzero(number), np.int64)
        while len(places):
            following = self.base[state] + number[places]
            ahead = (self.owner[following] == state) & (number[places] > 0)
            places, state = places[ahead] + 1, following[ahead]
            reached += np.bincount(state, minlength=len(reached))
        return reached

    def spell(self, states: np.ndarray) -> np.ndarray:
        """Word codes, filled up with zeros, that lead to each state."""
        phrases = np.zeros((len(states), LONGEST), np.uint64)
        for _ in range(LONGEST):
            inner = np.flatnonzero(states)
            parents = self.owner[states[inner]]
            phrases[inner, 1:] = phrases[inner, :-1]
            phrases[inner, 0] = self.words[states[inner] - self.base[parents] - 1]
            states = states.copy()
            states[inner] = parents
        return phrases


def _fit(owner: np.ndarray, low: int, steps: np.ndarray) -> tuple[int, int]:
    """Lowest base, from about ``low``, at which all ``steps`` are free, and
    from where to look next time."""
    window, at = 4096, low
    while True:
        free = at + np.flatnonzero(owner[at : at + window] < 0)
        if at == low and len(free) < window // 20 and at + window < len(owner):
            low += window  # nearly full
        bases = free[free > steps[0]] - steps[0]
        inside = bases[bases + steps[-1] < len(owner)]
        at_once = max(1, FITTED // len(steps))
        for i in range(0, len(inside), at_once):
            fits = (owner[inside[i : i + at_once, None] + steps] < 0).all(1)
            if fits.any():
                return low, int(inside[i + fits.argmax()])
        at += window


def count_phrases(coded: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact count ``n`` in the coded texts of all phrases that occur, and of
    their beginnings from two words on. Phrases are dealt by these two words
    over as many tries as their number needs, one pass over the texts each."""
    context = coded.sparkSession.sparkContext
    tries = max(1, math.ceil(phrases.count() / TRIE_PHRASES))
    schema = ", ".join(f"{w} long" for w in _WORDS) + ", n long"
    counted = None
    for part in range(tries):
        own = phrases.where(F.pmod(F.xxhash64(*_WORDS[:2]), F.lit(tries)) == part).toArrow()
        if not own.num_rows:
            continue
        trie = PhraseTrie.of(np.stack([own[w].to_numpy() for w in _WORDS], 1).view(np.uint64))
        held = context.broadcast(replace(trie, ends=np.empty(0, np.int64)))
        del own, trie

        def count(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            reached = sum((held.value.count(_joined(b)) for b in batches), np.zeros(len(held.value.base), np.int64))
            some = np.flatnonzero(reached)
            yield pa.RecordBatch.from_pydict({"state": pa.array(some), "n": pa.array(reached[some])})

        def spell(batch: pa.RecordBatch, held=held) -> Iterator[dict]:
            codes = held.value.spell(batch.column(0).to_numpy()).view(np.int64)
            yield {w: pa.array(codes[:, i]) for i, w in enumerate(_WORDS)} | {"n": batch.column(1)}

        sums = coded.mapInArrow(count, "state long, n long").groupBy("state").agg(F.sum("n").alias("n"))
        found = materialize(_map(sums, spell, schema).where("w1 <> 0"), "phrase-counts")
        held.destroy()
        counted = found if counted is None else counted.unionAll(found)
    return phrases.withColumn("n", F.lit(0).cast("long")).limit(0) if counted is None else counted


def _spelled(counted: DataFrame, words: DataFrame) -> DataFrame:
    """``lang, phrase`` (an array of words) and ``n``."""
    codes = F.filter(F.array(*_WORDS), lambda w: w != 0)
    each = counted.select(codes.alias("codes"), "n").select("codes", "n", F.posexplode("codes").alias("at", "code"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "word")))  # at most LONGEST
    return each.join(words.select("code", "lang", "word"), "code").groupBy("codes", "n").agg(
        F.first("lang").alias("lang"), F.transform(in_order, lambda w: w["word"]).alias("phrase")
    ).select("lang", "phrase", "n")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. Returns
    ``lang, rank, phrase, a, l, r, n, score``: ``a`` is the phrase's count,
    ``l`` and ``r`` those of its two parts at its lowest-scoring cut (of equal
    ones the first), ``n`` that of all words, and ``score`` is
    ``floor(1000 a n / (l r))``. Phrases inside a longer one that occurs as
    often are left out. Equal scores go by count, then by the phrase's bytes.

    NULL and empty texts have no words; a NULL language is ``und``. Repeated
    rows count each time. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    every = materialize(count_words(texts), "word-counts")
    totals = every.groupBy("lang").agg(F.sum("n").alias("all"))
    words = materialize(every.where(F.col("n") >= least), "frequent-words")
    coded = _code_texts(texts, words)
    counted = count_phrases(coded, _candidates(coded, least)).where(F.col("n") >= least)
    phrases = materialize(_spelled(counted, words), "frequent-phrases")

    known = phrases.select("lang", _text("phrase").alias("part"), "n").unionAll(words.select("lang", "word", "n"))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    cut = cut.withColumns({"left": _text(F.slice("phrase", F.lit(1), F.col("cut"))), "right": _text(F.slice("phrase", F.col("cut") + 1, F.size("phrase")))})
    sides = cut.join(known.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"]).join(totals, "lang")
    sides = sides.withColumns({"above": 1000 * _exact("a") * _exact("all"), "below": _exact("l") * _exact("r")})
    scored = sides.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("phrase") - 1),
        lambda k: F.transform(F.sequence(F.lit(1), F.size("phrase") - k + 1), lambda i: _text(F.slice("phrase", i, k)))))
    longer = phrases.where(F.size("phrase") > 2).select("lang", "n", F.explode(inner).alias("part")).groupBy("lang", "part").agg(F.max("n").alias("within"))
    scored = scored.withColumn("part", _text("phrase")).join(longer, ["lang", "part"], "left").where("within is null or within < a")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", F.col("part").alias("phrase"), "a", "weakest.l", "weakest.r", "n", "weakest.score")
    return ranked.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
