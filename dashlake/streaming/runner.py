"""Running file streams to completion with restartable progress.

Every stream here reads files with Structured Streaming and handles each
micro-batch with `foreachBatch`.  A batch handler either keeps the batch's rows
under the batch's number or appends rows by their id, so a
batch replayed after a failure replaces or repeats only its own work and never
touches rows of other batches.  Progress lives in the stream's checkpoint
folder: a restarted run skips files it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dashlake.sources.sinks import overwrite_partitions
from dashlake.sources.tables import read_table_stream


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under `source` (folder or glob) read as a stream."""
    return read_table_stream(spark, source, schema, files_per_batch)


def run_until_caught_up(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], progress_dir: str
) -> None:
    """Process every file available now in micro-batches, then stop.

    Run it again with the same `progress_dir` to pick up files that arrived
    since; a run that was killed resumes from the last committed batch.
    """
    query = _writer(stream, on_batch, progress_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


def start_stream(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], progress_dir: str, every: str = "1 minute"
) -> StreamingQuery:
    """Keep processing new files every `every` until the returned query is stopped.

    The same handler and progress folder as `run_until_caught_up`, so a feed can
    be caught up once and then kept running, or stopped and resumed.
    """
    return _writer(stream, on_batch, progress_dir).trigger(processingTime=every).start()


def _writer(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], progress_dir: str):
    return stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", progress_dir)


def refresh_derived(merged: DataFrame, build: Callable[[DataFrame], DataFrame], path: str,
                    partition_col: str) -> None:
    """Recompute a derived table for the partitions a merge touched.

    `merged` holds the complete current rows of every touched partition, so
    the derived rows of those partitions can be rebuilt from it alone.
    """
    overwrite_partitions(build(merged), path, [partition_col])
