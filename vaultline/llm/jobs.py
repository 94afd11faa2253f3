"""Jobs over the tables of a text collection.

Each takes the session and a folder of Parquet tables named
``<name>.parquet``: ``documents`` (``doc_id, text, lang, source``),
``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) and
``pages`` (``page_id, url, html``).
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (
    benchmark_overlap,
    corpus_likeness,
    license_notices,
    linked_shards,
    near_copies,
    page_text,
    phrase_mining,
    quality_discriminant,
    secret_spans,
    source_divergence,
    source_mix,
    token_blocks,
)
from vaultline.llm.frames import broadcast_if_small
from vaultline.sources.storage import materialize, new_run_dir
from vaultline.sources.tables import TableSource

SHARDS = 24
#: Score from which a document counts as good.
GOOD_SCORE = 0.7
#: Tokenizer file in the folder that ``TOKENIZER_DIR`` names, and the id after each document.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a discriminant fitted to labelled ones.

    A quarter of the documents, by a checksum of their id, is held out of
    the fit so that the scores can be judged on it.
    """
    tables = TableSource(spark, root)
    described = materialize(quality_discriminant.with_statistics(tables.table("documents").select("doc_id", "text")), "statistics")
    described = described.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    labels = tables.table("labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_discriminant.fit_discriminant(described.where("not held_out").join(labels, "doc_id"))
    scored = quality_discriminant.score_quality(described, model)
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words it shares with benchmark items;
    contaminated if they are at least a twentieth of it."""
    tables = TableSource(spark, root)
    found = benchmark_overlap.benchmark_overlap(tables.table("documents"), tables.table("benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
    )


def is_contaminated():
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token file in order of their ids, and list
    the documents read back from it."""
    path = new_run_dir(spark, "token-blocks")
    docs = TableSource(spark, root).table("documents")
    token_blocks.write_token_blocks(docs, path, default_tokenizer(), END_ID, ["doc_id"])
    return token_blocks.read_token_blocks(spark, path).drop("part", "place", "item")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_main_text(TableSource(spark, root).table("pages").select("page_id", "url", "html"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together."""
    docs = TableSource(spark, root).table("documents")
    same_text = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    placed = linked_shards.linked_shards(docs, same_text, SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mixed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a stream that mixes all sources. Each weighs
    as the square root of its bytes, so that small ones are not drowned."""
    docs = TableSource(spark, root).table("documents")
    weights = docs.groupBy("source").agg(F.sqrt(F.sum(F.octet_length("text"))).alias("weight"))
    return source_mix.interleave_sources(docs, weights).drop("text_key")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document."""
    docs = TableSource(spark, root).table("documents")
    return near_copies.near_copy_groups(docs).select("doc_id", "n_shingles", "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with counts and a digest of the known forms."""
    docs = TableSource(spark, root).table("documents").select("doc_id", "text")
    found = secret_spans.secret_spans(docs)
    known = F.filter("spans", lambda s: s["kind"] < secret_spans.KINDS.index("random"))
    counts = [
        F.size(F.filter("spans", lambda s, k=k: s["kind"] == k)).cast("long").alias(f"n_{name}")
        for k, name in enumerate(secret_spans.KINDS[:3])
    ]
    return found.select(
        "doc_id", *counts, F.sha2(secret_spans.spans_text(known).cast("binary"), 256).alias("base_sha256"),
        secret_spans.spans_text(F.col("spans")).alias("spans"),
    )


def fitted_likeness(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Ratios for ``apply_quality_rules``; documents labelled good and not
    toxic are the trusted ones."""
    good = materialize(labels.where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("trusted")).distinct(), "trusted")
    return corpus_likeness.fit_likeness(docs.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    tables = TableSource(spark, root)
    docs = tables.table("documents").select("doc_id", "text")
    return corpus_likeness.apply_quality_rules(docs, fitted_likeness(docs, tables.table("labels")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Word phrases of each language that stand together more than by chance."""
    return phrase_mining.mine_phrases(TableSource(spark, root).table("documents"))


def source_word_use(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergence(TableSource(spark, root).table("documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    found = license_notices.license_notices(TableSource(spark, root).table("documents").select("doc_id", "text"))
    names = F.filter("notices", lambda x: x["is_name"])
    starts = F.transform(names, lambda x: x["first_word"].cast("long"))
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), license_notices.labels_text(names).alias("base_labels"),
        license_notices.labels_text(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["likeness"])), F.lit(0.0)).alias("score"),
    )
