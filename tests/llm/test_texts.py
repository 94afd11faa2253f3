"""Operators that look at one text at a time.

All texts, pages and credentials are made up for the tests.
"""

import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vaultline.llm import corpus_likeness as likeness
from vaultline.llm import quality_discriminant as quality
from vaultline.llm.page_text import extract_main_text, main_text
from vaultline.llm.quote_links import link_quotes
from vaultline.llm.secret_spans import KINDS, secret_spans, spans_text

PROSE = "The river rose in the night and the people of the town went up to the old mill. "


def _good(i):
    words = PROSE.split() * 5
    random.Random(i).shuffle(words)
    return " ".join(words)


def _junk(i):
    return " ".join(w + "$#&%"[i % 4] * 3 for w in _good(i).upper().split())


def test_discriminant_separates_held_out_texts(spark):
    rows = [(i, _good(i), 1) for i in range(60)] + [(i, _junk(i), 0) for i in range(60, 120)] + [(200, None, None), (201, "", None)]
    described = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    model = quality.fit_discriminant(described.where("doc_id % 2 = 0"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(described, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[200] == scores[201]
    assert all((scores[i] > 0.7) == (i < 60) for i in range(1, 120, 2))
    empty = quality.fit_discriminant(described.limit(0))
    assert {r["score"] for r in quality.score_quality(described, empty).collect()} == {0.5}


def test_whitened_distance_is_the_mahalanobis_distance(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, len(quality.STATISTICS)))
    rows = [(v.tolist(), int(i % 3 == 0)) for i, v in enumerate(x)]
    model = quality.fit_discriminant(spark.createDataFrame(rows, "statistics array<double>, label int"), pooled=0, ridge=0)
    own = x[np.arange(300) % 3 == 0]
    d = x[0] - own.mean(0)
    z = model.whiteners[1] @ (x[0] - model.centres[1])
    assert np.isclose(z @ z, d @ np.linalg.solve(np.cov(own.T, bias=True), d))


def test_counts_equal_plain_counting():
    rnd = random.Random(1)
    for _ in range(50):
        text = "".join(rnd.choice(["a", "b ", "c ", " ", "\n", "#", "é", " ", "a b c "]) for _ in range(rnd.randint(0, 120)))
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        inside = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip(" ")]
        want = (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(inside))
        assert likeness.text_counts(text) == want


def test_rules_keep_trusted_looking_texts(spark):
    rows = [(i, _good(i), i % 2 == 0, "own") for i in range(40)] + [(i, _junk(i), None, "own") for i in range(40, 60)]
    rows += [(100, None, None, "own"), (101, "too short", True, "own"), (102, "same words again " * 40, None, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted boolean, kept string")
    judged = likeness.apply_quality_rules(docs, likeness.fit_likeness(docs))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(40))
    assert {r["doc_id"] for r in judged.where("base_failed").collect()} == {100, 101, 102}
    assert not likeness.fit_likeness(docs.limit(0)).any()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies on this site.</div>
<nav><a href="/">Home</a></nav><main><article><header><h1>Title &amp; more</h1></header><p>A long paragraph of text
 with plenty   of words in it, so that it counts as dense.<p>Short.</p><form>Name <input></form><script>var x = "</p>";</script>
<p>Another long paragraph, with many more words that go on and on.</p></article><section id="comments"><p>Great post! I read all of
it and loved every one of its many, many words.</p></section></main><aside>More</aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_keeps_the_article_alone(spark):
    text = "\n".join([
        "Title & more", "A long paragraph of text with plenty of words in it, so that it counts as dense.", "Short.",
        "Another long paragraph, with many more words that go on and on.",
    ])
    assert main_text(PAGE) == text
    assert main_text("<p>a &lt; b<br>c") == "a < b\nc" and main_text("<div><div>" * 50) == ""
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "", "old")], "page_id int, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, text, len(text)), (2, "", 0), (3, "", 0)]


BODY = "<p>A long paragraph of text with plenty of words in it, so that it counts as dense.</p>" * 8
TEXT = "\n".join([BODY[3:].split("</p>")[0]] * 8)


def test_marked_wrappers_and_headings_stay():
    comments = "".join(f'<div class="comment"><p>Comment {i} says that all of this was good to read.</p></div>' for i in range(30))
    for tag in ("article", "div"):
        page = f'<div class="wrapper has-sidebar"><{tag}>{BODY}</{tag}><div class="sidebar">More</div><div id="comments">{comments}</div></div>'
        assert main_text(page) == TEXT
    inside = '<h2 id="related-work">Related work</h2><p id="social">Short.</p><section id="social-effects"><h2>Social effects</h2><p>Few.</p></section>'
    assert main_text(f"<article>{BODY}{inside}</article>") == TEXT + "\nRelated work\nShort.\nSocial effects\nFew."


def test_text_and_headings_beside_the_body_stay():
    lead = "This lead says in one line what follows."
    assert main_text(f"<div><div>{lead}</div><div>{BODY}</div><div>{lead}</div></div>") == f"{lead}\n{TEXT}\n{lead}"
    assert main_text(f"<body><div><h1>Title</h1></div><div>{BODY}</div><nav>Menu</nav></body>") == f"Title\n{TEXT}"


def test_known_and_random_secrets(spark):
    random_key = "q7Zp2VbX9mKd4RtY8wLc3NfH6sJg1TuA5eQx"
    text = f"é Api_Key = 'abc123' and AKIA{'B2' * 8}, {'0f' * 12} then {random_key} but not chapter-one-page-2024-of-the-book-1 token=ab"
    rows = [(1, text), (2, None), (3, "")] + [(i, "item-" + "z" * 26 + "1") for i in range(4, 30)]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r["spans"] for r in found.collect()}
    assert [(KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in got[1]] == [
        ("assign", "Api_Key = 'abc123"), ("access", "AKIA" + "B2" * 8), ("hex", "0f" * 12), ("random", random_key)]
    assert not any(got[i] for i in range(2, 30))
    assert found.where("doc_id = 1").select(spans_text(found["spans"])).first()[0].startswith("assign:2:19,access:25:45,")


def test_a_random_key_in_a_hyphenated_path_is_found(spark):
    key = "q7Zp2VbX9mKd4RtY8wLc3NfH6sJg1TuA5eQxW0iB"  # made up for the test
    text = f"Go to https://host.example/reset-password/{key} or https://host.example/chapter-one/of-the-book"
    rows = [(1, text)] + [(i, "item-" + "z" * 26 + "1") for i in range(4, 30)]
    found = secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").first()["spans"]
    assert [(KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found] == [("random", key)]


def test_known_secrets_beside_a_very_long_random_token(spark):
    blob = "".join(random.Random(1).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=5000))
    text = f"{blob}== token: abc123"  # made up for the test
    found = secret_spans(spark.createDataFrame([(text,)], "text string")).first()["spans"]
    assert [(KINDS[s["kind"]], s["start"], s["end"]) for s in found] == [("random", 0, 5002), ("assign", 5003, 5016)]


def test_quotes_become_reply_order(spark):
    rows = [
        (1, 0, "Shall we meet? Monday is fine.", "a"),
        (1, 1, "> Shall we\n> meet?\nYes, at noon.", "b"),
        (1, 2, "On Monday, B wrote:\n> > Shall we meet?\n> Yes, at noon.\n\nGood.", "a"),
        (1, 3, "Something else.", "c"),
        (1, 4, "> never said\nWhat?", "c"),
        (2, 1, "> Shall we meet?\nAnother talk.", "d"),
        (None, 1, "> x\ny", "d"), (2, None, None, "e"),
    ]
    got = link_quotes(spark.createDataFrame(rows, "conv_id long, turn long, text string, role string"))
    found = {(r["conv_id"], r["turn"]): (r["text"], r["reply_to"], r["thread"], r["depth"], r["n_quotes"], r["n_linked"]) for r in got.collect()}
    assert found == {
        (1, 0): ("Shall we meet? Monday is fine.", None, 0, 0, 0, 0),
        (1, 1): ("Yes, at noon.", 0, 0, 1, 1, 1),
        (1, 2): ("Good.", 1, 0, 2, 2, 2),
        (1, 3): ("Something else.", None, 3, 0, 0, 0),
        (1, 4): ("What?", None, 4, 0, 1, 0),
        (2, 1): ("Another talk.", None, 1, 0, 1, 0),
        (None, 1): ("y", None, 1, 0, 1, 0),
        (2, None): ("", None, None, 0, 0, 0),
    }
    assert link_quotes(spark.createDataFrame([], "conv_id long, turn long, text string")).count() == 0


def test_odd_markup_does_not_stop_a_page():
    assert main_text("<p>a<![foo[b]]></p><p>c</p>") == "a\nc"
    assert main_text(f"<form action='/'><div>{BODY}</div><div>Name <input></div></form>") == f"{TEXT}\nName"
    assert main_text("<form><label>User</label> name <input></form>") == ""
    assert main_text(f"<body><header><h1>Title</h1><nav>Menu</nav>Site</header><main>{BODY}</main></body>") == f"Title\n{TEXT}"
    assert main_text(f"<body><header><h1>Site</h1></header><main><h2>Title</h2>{BODY}</main></body>") == f"Title\n{TEXT}"


def test_deep_nesting_takes_linear_time():
    started = time.process_time()
    text = main_text("".join(f'<div class="{"ad" if i % 2 else "part"}">line {i} of this page' for i in range(10_000)))
    assert text.startswith("line 0 of") and time.process_time() - started < 1


def test_ordinary_names_and_paths_are_no_secrets(spark):
    names = ["urlsafe_b64decode", "/usr/local/lib/python3", "TestFrozenUtf8_1", "getElementsByTagNameNS2", "com/example/issues/135487"]
    keys = ["".join(random.Random(i).choices("".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])), k=48)) for i in range(40)]
    text = "\n".join(f"{names[i % 5]} {k}" for i, k in enumerate(keys * 5))  # made-up keys among ordinary names
    found = secret_spans(spark.createDataFrame([(text, "kept")], "text string, known string")).first()
    reported = Counter(text[s["start"] : s["end"]] for s in found["spans"] if s["kind"] == KINDS.index("random"))
    assert found["known"] == "kept" and set(reported) <= set(keys) and len(reported) > 30


def test_columns_with_the_names_of_results(spark):
    rows = [(1, 0, "One talk.", 7, "a", 1.5), (1, 1, "> One talk.\nYes.", 7, "b", 2.5)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string, reply_to int, parts string, Depth double")
    got = link_quotes(messages).orderBy("turn")
    assert got.columns == ["conv_id", "turn", "parts", "text", "reply_to", "thread", "depth", "n_quotes", "n_linked"]
    assert [(r["parts"], r["reply_to"], r["depth"]) for r in got.collect()] == [("a", None, 0), ("b", 0, 1)]
    described = quality.with_statistics(spark.createDataFrame([("x", 3)], "text string, Score int"))
    assert quality.score_quality(described, quality.fit_discriminant(described.withColumn("label", F.lit(1)))).columns == ["score"]
