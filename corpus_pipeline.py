"""Prepare a document collection for training, from raw texts to token files.

``STAGES`` lists the steps. Each takes the session, the documents so far and
the folder of tables, and returns the documents it keeps with their columns;
the last returns the documents of the token file. ``run`` applies them in
turn, storing each result below the shared checkpoint folder.

Every stage takes NULLs in any column, empty texts, repeated rows, further
columns and empty tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import benchmark_overlap, corpus_likeness, jobs, near_copies, source_mix, token_blocks
from vaultline.llm.frames import broadcast_if_small
from vaultline.sources.storage import materialize, new_run_dir
from vaultline.sources.tables import TableSource


def _by_text(docs: DataFrame, results: DataFrame):
    """Join condition of documents with per-document results keyed by id and text."""
    return docs["doc_id"].eqNullSafe(results["_id"]) & (F.xxhash64(docs["text"]) == results["_key"])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Empty texts fail."""
    ratios = jobs.fitted_likeness(docs, TableSource(spark, sf_dir).table("labels"))
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), "text")
    failed = corpus_likeness.apply_quality_rules(texts, ratios).where("not kept").select("_id", "_key")
    failed = broadcast_if_small(materialize(failed, "failed-rules"))
    return docs.join(failed, _by_text(docs, failed), "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return near_copies.one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    found = benchmark_overlap.benchmark_overlap(docs, TableSource(spark, sf_dir).table("benchmark"))
    bad = materialize(found.where(jobs.is_contaminated()).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "contaminated")
    bad = broadcast_if_small(bad)
    return docs.join(bad, _by_text(docs, bad), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order that mixes their sources equally.

    The order is that of the rows in the written files. Repeated rows follow
    each other.
    """
    placed = source_mix.interleave_sources(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.min(F.struct("slot", "offset")).alias("_place"))
    return docs.join(placed, _by_text(docs, placed)).orderBy("_place").select(*[docs[c] for c in docs.columns])


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token file in the documents' stored order, and list the
    documents read back from it. Documents that do not come from files are
    taken in order of their ids."""
    try:
        part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
        ordered = docs.select("doc_id", "text", part.alias("_part"), F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        order = ["_part", "_file", "_row"]
    except AnalysisException:
        ordered, order = docs, ["doc_id"]
    path = new_run_dir(spark, "token-blocks")
    token_blocks.write_token_blocks(ordered, path, jobs.default_tokenizer(), jobs.END_ID, order)
    return token_blocks.read_token_blocks(spark, path)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token file", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = TableSource(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
