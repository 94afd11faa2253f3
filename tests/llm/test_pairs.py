"""Near copies, benchmark overlap and components against brute force.

All texts are made up for the tests.
"""

import random
import re
import string

from vaultline.llm import near_copies
from vaultline.llm.benchmark_overlap import benchmark_overlap
from vaultline.llm.components import connected_components
from vaultline.llm.near_copies import near_copy_groups, one_per_group

DOCS = "doc_id long, text string, source string, component_id string, n_words int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], DOCS)


def _random_texts():
    rnd = random.Random(3)
    word = lambda: rnd.choice("abcdefgh") * rnd.randint(1, 4)
    common = [word() + "q" for _ in range(40)]
    texts = []
    for _ in range(12):
        base = [word() + word() for _ in range(rnd.randint(20, 90))]
        texts.append(base)
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = word()
            texts.append(copy)
        texts.append(base[:15] + common)
    return [" ".join(t) for t in texts]


def _groups(texts):
    """Smallest id reachable by links, comparing all pairs of shingle sets."""
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    of = {i: i for i in sets}
    for _ in sets:
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    of[i] = of[j] = min(of[i], of[j])
    return {i: (len(sets[i]), of[i]) for i in sets}


def test_near_copies_equal_brute_force(spark):
    odd = [None, "", "  \n", "One two", "one TWO", "É a b c d", "é a b c d", "word " * 3000, "word " * 2000]
    texts = list(enumerate(_random_texts() + odd, start=1))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_groups(_docs(spark, texts)).collect()}
    assert got == _groups(texts)


def test_one_of_each_group_stays_with_its_columns(spark):
    text = " ".join(string.ascii_letters)
    rows = [(3, text), (2, text), (2, text), (5, None), (6, "other"), (None, "alone here"), (5, None)]
    kept = one_per_group(_docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "component_id", "n_words"]
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.select("doc_id", "text").collect()) == sorted(
        [("2", text), ("5", None), ("6", "other"), ("None", "alone here")], key=lambda r: (r[0], r[1] or ""))
    assert one_per_group(_docs(spark, [])).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(1, "one text"), (1, "another text"), (None, "a third text"), (None, "a fourth text"), (None, "a Fourth text")]
    kept = [(r["doc_id"], r["text"].lower()) for r in one_per_group(_docs(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([(i, t.lower()) for i, t in rows[:4]], key=str)


def test_bitmap_difference_never_exceeds_the_sets(spark):
    a = near_copies.shingle_set(" ".join(map(str, range(400))))
    b = near_copies.shingle_set(" ".join(map(str, range(90, 460))))
    df = spark.createDataFrame([(near_copies._bitmap(a).tolist(), near_copies._bitmap(b).tolist())], "x array<long>, y array<long>")
    bits = df.select(near_copies._differing_bits(df["x"], df["y"])).first()[0]
    assert 0 < bits <= len(set(a.tolist()) ^ set(b.tolist()))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, x) for x in range(101, 140)] + [(7, 7), (200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {x: 100 for x in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_benchmark_overlap_equals_brute_force(spark):
    rnd = random.Random(5)
    words = [rnd.choice("abcdé") + rnd.choice("xyz") for _ in range(4000)]
    items = [(1, " ".join(words[:40])), (2, " ".join(words[30:50])), (3, " ".join(words[60:65])), (4, None), (5, "?!"), (None, " ".join(words[:14])), (1, "Ax")]
    texts = [
        " ".join(words[100:160] + words[5:30] + words[200:230]), " ".join(words[:40]).upper().replace("É", "é"), " ".join(words[31:43]),
        " ".join(words[58:70]), None, "", "ax, ax! by", ", ".join(words), " ".join(words[:13] * 3),
    ]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    windows = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = split(text), set(), set()
        for window, own in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= own
        want[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_overlap(_docs(spark, enumerate(texts)), table)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got.collect()} == want
    assert benchmark_overlap(_docs(spark, [(1, "a"), (1, "a")]), table.limit(0)).count() == 2
    assert benchmark_overlap(_docs(spark, []), table).count() == 0
