"""Token files, shards, source mix and the whole pipeline.

All texts are made up for the tests.
"""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultline.llm import jobs
from vaultline.llm.linked_shards import linked_shards
from vaultline.llm.source_mix import block_slots, exact_weights, interleave_sources
from vaultline.llm.token_blocks import all_ends, elias_fano, read_token_blocks, select_end, write_token_blocks


@pytest.mark.parametrize("lengths", [[1], [0, 0, 0], [5, 0, 1000000, 3], list(range(300)), [1] * 200])
def test_boundaries_round_trip(lengths):
    ends = np.cumsum(lengths)
    low_bits, low, high, marks = elias_fano(ends)
    assert all_ends(len(ends), low_bits, low, high).tolist() == ends.tolist()
    assert [select_end(i, low_bits, low, high, marks) for i in range(len(ends))] == ends.tolist()


def test_token_file_equals_the_tokenizer(spark, scratch):
    from tokenizers import Tokenizer

    texts = ["b a", None, "", "It's  3 o'clock!\n\n  <|endoftext|> x y z", "a " * 5000, "²½ a²b, é́ ٣٤", "b a", "tab\t\there \r\n end "]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/t", jobs.default_tokenizer(), 0, ["doc_id"], block_ids=50)
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    start, want = 0, []
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = read_token_blocks(spark, f"{scratch}/t").select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(tuple(r) for r in got.collect()) == want


def test_shards_are_even_and_keep_groups(spark):
    texts = ["big"] * 100 + [f"pair {i // 2}" for i in range(60)] + [f"one {i}" for i in range(300)] + [None, None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "one 0")], "doc_id long, text string")
    rows = linked_shards(docs, F.when(F.col("text").isNotNull(), F.xxhash64("text")), 8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) + 1 and max(sizes.values()) - min(sizes[s] for s in range(8)) <= 1
    for s in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sizes[s]))
    spread = {}
    for r in rows:
        spread.setdefault(r["key"], set()).add(r["shard"])
    group = {r["doc_id"]: r["key"] for r in rows}
    assert len(spread[group[0]]) <= 3  # of 58 rows each
    assert sum(len(spread[group[i]]) > 1 for i in range(100, 160, 2)) <= 3
    assert linked_shards(docs.limit(0), F.lit(1), 8).count() == 0


@pytest.mark.parametrize("copies, alone", [(2, 0), (5, 20)])
def test_copies_meet_without_unlinked_rows(spark, copies, alone):
    texts = [f"text {i % 480}" for i in range(480 * copies)] + [f"one {i}" for i in range(alone)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = linked_shards(docs, F.xxhash64("text"), 24).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    parted = len({(r["key"], r["shard"]) for r in rows}) - len(set(texts))
    assert parted <= 23  # one group at each edge between shards


def test_mix_stays_within_a_block_of_its_target(spark):
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    rows = [(i, "x" * 9, s) for s, n in (("a", 500), ("b", 300), (None, 200)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = spark.createDataFrame(list(weights.items()), "source string, weight double")
    mixed = interleave_sources(docs, target, block_size=10).orderBy("slot", "offset").collect()
    assert len(mixed) == 1000 and len({r["slot"] for r in mixed}) == 1000
    given = Counter()
    for at, r in enumerate(mixed, start=1):
        given[r["source"]] += 1
        assert all(abs(given[s] - at * w) < 1 for s, w in weights.items())
    assert interleave_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("weights", [[0.9, 0.1], [0.5] + [0.01] * 50, [2**0.5, 3.0, 0.7, 1e-3], [1.0 + i % 7 for i in range(1500)]])
def test_any_weights_keep_within_a_block(weights):
    share = np.array(weights) / sum(weights)
    blocks = [int(w * 20_000) + 1 for w in share]
    given = np.zeros(len(weights))
    for at, (source, block, slot) in enumerate(block_slots(exact_weights(weights), blocks)):
        assert block == given[source] and slot >= at
        given[source] += 1
        if at < 18_000:  # no source has run out
            assert slot == at and abs(given - (at + 1) * share).max() < 1 + 1e-9
    assert given.tolist() == blocks


def test_sources_without_a_weight_stay():
    assert exact_weights([0.5, None, 0.25, 0.0, float("nan")]) == [2, 1, 1, 1, 1] and exact_weights([None, -1.0]) == [1, 1]


def test_pipeline_stages_take_odd_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("kept", F.lit("own"))
    odd = docs.limit(3).select("doc_id", *[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes[1:]])
    for name, rows in (("odd", docs.unionByName(odd).unionByName(docs.limit(5))), ("none", docs.limit(0))):
        rows.write.parquet(f"{scratch}/{name}0")
        now = spark.read.parquet(f"{scratch}/{name}0")
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
            out = stage(spark, now, root)
            if i < len(corpus_pipeline.STAGES):
                assert out.dtypes == docs.dtypes
            out.write.parquet(f"{scratch}/{name}{i}")
            before, now = now, spark.read.parquet(f"{scratch}/{name}{i}")
        assert now.count() == before.count() and (now.count() > 50) == (name == "odd")
        # The token file follows the mixed order of the rows.
        placed = before.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index")
        assert [r[0] for r in placed.collect()] == [r[0] for r in now.orderBy("start").select("doc_id").collect()]
