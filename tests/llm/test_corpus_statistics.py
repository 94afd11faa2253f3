"""Phrases, word use of sources and license notices against brute force.

All texts are made up for the tests.
"""

import random
import re
import string
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vaultline.llm import phrase_mining
from vaultline.llm.license_notices import NAMES, find_notices, labels_text, license_notices
from vaultline.llm.phrase_mining import PhraseTrie, mine_phrases
from vaultline.llm.source_divergence import _pieces, source_divergence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS = "doc_id long, text string, lang string, source string, n long, word string, phrase string"


def _docs(spark, rows):
    """Rows of text, language and source, with further columns of names that the operators use."""
    return spark.createDataFrame([(i, *row, 1, "x", "y") for i, row in enumerate(rows)], DOCS)


def _random_rows():
    rnd = random.Random(5)
    words = ["the", "The", "mill", "old", "éa", "en", "a1", "x-y", "river", "b" * 40, " "]
    rows = [
        (rnd.choice([" ", ", ", "  ", "\t", "\n"]).join(rnd.choices(words, range(len(words), 0, -1), k=rnd.randint(0, 30))),
         rnd.choice(["en", "de", None, "und"]), rnd.choice(["s1", "s2", "é", None, ""]))
        for _ in range(120)
    ]
    rows += [rows[0]] * 5 + [(None, "en", "s1"), ("", None, None), ("old mill " * 3000, "en", "long"), ("12 34", "zz", "only"), ("", "zz", "none")]
    return rows


def _best_phrases(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if c[p[i : i + k]] <= a}
        ranked = []
        for p in phrases.keys() - inside:
            score, cut = min((1000 * c[p] * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -c[p], " ".join(p).encode(), c[p[:cut]], c[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases", [phrase_mining.TRIE_PHRASES, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrase_mining, "TRIE_PHRASES", trie_phrases)
    rows = _random_rows()
    got = sorted(map(tuple, mine_phrases(_docs(spark, rows), least=6, best=50).collect()))
    assert got == _best_phrases(rows, 6, 50) and len(got) > 50


def test_no_phrases_without_rows(spark):
    assert mine_phrases(_docs(spark, [(None, None, None)])).count() == 0
    assert mine_phrases(_docs(spark, [])).count() == 0


def test_trie_counts_phrases_of_all_texts():
    rng = np.random.default_rng(0)
    phrases = np.zeros((3000, 5), np.uint64)
    for row in phrases:
        size = rng.integers(2, 6)
        row[:size] = rng.integers(1, 300 if size == 2 else 30, size)
    phrases = np.unique(phrases, axis=0)
    text = rng.integers(0, 30, 5000).astype(np.uint64)
    trie = PhraseTrie.of(phrases)
    counts = Counter(tuple(text[i : i + k].tolist()) for k in range(2, 6) for i in range(len(text) - k + 1))
    assert trie.count(text)[trie.ends].tolist() == [counts[tuple(w for w in p if w)] for p in phrases.tolist()]
    assert trie.spell(trie.ends).tolist() == phrases.tolist()


def test_trie_with_very_many_first_words_is_built_in_little_memory():
    phrases = np.zeros((20_000, 5), np.uint64)
    phrases[:, 0], phrases[:, 1] = np.arange(1, 20_001), 7
    tracemalloc.start()
    trie = PhraseTrie.of(phrases)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6 and trie.spell(trie.ends).tolist() == phrases.tolist()


def test_phrase_counts_stay_off_the_driver(spark, monkeypatch):
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    codes = np.tile(np.arange(1, 6, dtype=np.uint64), 50)
    coded = spark.range(4).select(F.lit(codes.tobytes()).alias("codes"))
    phrases = spark.range(1).select(*[F.lit(i + 1).cast("long").alias(f"w{i}") for i in range(5)])
    counted = phrase_mining.count_phrases(coded, phrases).collect()
    assert sorted(tuple(r) for r in counted) == [(1, 2, *[w if w <= k else 0 for w in (3, 4, 5)], 200) for k in (2, 3, 4, 5)]


def _divergence(rows, least, best):
    documents, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        w = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents[lang or ""].update(set(w))
        groups[lang or ""][source or ""].update(w)
    distance = lambda p, q: (p - q) ** 2 // q
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        usual = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, c in sources.items():
            pairs = [(-sum(distance(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-distance(own[s][t], usual[t]), t.encode()) for t in kept if c[t] and own[s][t] > usual[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:best])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [None, 2])
def test_divergence_equals_brute_force(spark, monkeypatch, tile):
    if tile:  # many small tiles
        monkeypatch.setattr("vaultline.llm.source_divergence.TILE_SOURCES", tile)
        monkeypatch.setattr("vaultline.llm.source_divergence.TILE_TERMS", tile)
    rows = _random_rows()
    assert sorted(map(tuple, source_divergence(_docs(spark, rows), 3, 4).collect())) == _divergence(rows, 3, 4)


def test_terms_are_counted_in_pieces_of_bounded_text(monkeypatch):
    monkeypatch.setattr("vaultline.llm.source_divergence.PIECE_BYTES", 100)
    texts = ["a" * n for n in (30, 60, 0, 20, 250, 5, 1, 0)]
    batch = pa.RecordBatch.from_pydict({"text": texts}).slice(1)
    pieces = [piece.column("text").to_pylist() for piece in _pieces(batch)]
    assert [t for piece in pieces for t in piece] == texts[1:]
    assert len(pieces) > 1 and all(sum(map(len, piece[1:])) <= 100 for piece in pieces)


def test_divergence_of_an_empty_table(spark):
    assert source_divergence(_docs(spark, [])).count() == 0


def test_license_names_stand_where_their_words_do():
    rnd = random.Random(2)
    words = ["MIT", "license", "cc", "by", "apache", "gnu", "General", "public", "é"]
    for _ in range(200):
        text = "".join(rnd.choice(words) + rnd.choice([" ", "-", "\n\n", "_", ""]) for _ in range(rnd.randint(0, 40)))
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(LOWER))
        want = sorted((i, label) for name, label in NAMES.items() for i in range(len(w)) if w[i : i + len(name.split())] == name.split())
        n, found = find_notices(text)
        assert n == len(w) and sorted((x["first_word"], x["label"]) for x in found if x["is_name"]) == want


def test_misspelt_notices_are_found_with_their_spans(spark):
    texts = [
        "See the Mozila Public Licence, v2.",
        "é! Permission is herby granted, free of charge, to any persons obtaining a copy of this software and asociated documentation files.",
        "https://creativecommons.org/licenses/by-nd/4.0/",
        "The general public likes a license to fish, and cookies. By the way: permission is granted to nobody.",
        None, "", "mit license " * 20000,
    ]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    found = license_notices(docs)
    assert found.columns == ["doc_id", "label", "n_words", "notices"]
    labels = {r["doc_id"]: r["labels"] for r in found.select("doc_id", labels_text(found["notices"]).alias("labels")).collect()}
    assert labels == {0: "mpl", 1: "mit", 2: "cc-by,cc-by-nd", 3: "", 4: "", 5: "", 6: "mit"}
    spans = {r["doc_id"]: [texts[r["doc_id"]][x["start"] : x["end"]] for x in r["notices"]] for r in found.where("doc_id < 2").collect()}
    assert spans == {0: ["Mozila Public Licence"], 1: [texts[1][3:-1]]}
    assert found.where("doc_id = 6").first()["notices"][-1]["last_word"] == 39999
    assert license_notices(docs.limit(0)).count() == 0
