"""Incremental loading of landed CSV files with Structured Streaming.

A file stream over ``<landing>/*/*`` tracks in its checkpoint which files
were already loaded, so each file loads exactly once across restarts and
reruns; a rerun with no new file adds nothing. ``ingest_lines`` keeps its own
record of loaded files, so a micro-batch replayed after a failure, or a file
also loaded by another job, adds nothing either.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.landing import ingest_lines, number_lines, pieces_of_text


def ingest_new_files(
    spark: SparkSession,
    landing_root: str,
    raw_root: str,
    quarantine_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every landed file not loaded before, then stop.

    Runs an available-now stream (all new files, possibly in several
    micro-batches of ``max_files_per_trigger`` files) and waits for it.
    """
    root_name = os.path.basename(landing_root.rstrip("/"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = pieces_of_text(reader, f"{landing_root.rstrip('/')}/*/*")

    def load_batch(batch: DataFrame, _: int) -> None:
        ingest_lines(spark, number_lines(batch), raw_root, quarantine_root, root_name)

    query = (
        files.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
