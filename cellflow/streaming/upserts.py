"""Structured Streaming sinks that keep keyed Parquet tables current.

Every micro-batch is stored by :func:`cellflow.sources.tables.upsert` as files of its own, labelled with the
stream and the batch number. A batch that ``foreachBatch`` delivers again after a failure is already there
and is not written again, and no batch rewrites an older one's files. The checkpoint records which input
files were consumed, so a restart resumes where the last completed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellflow.sources.tables import Partitioning, upsert

BatchFunction = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    on_batch: BatchFunction,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``on_batch`` applied to each micro-batch.

    ``available_now`` processes everything present and stops; otherwise the
    query runs with a ``processing_time`` trigger (e.g. '1 minute') until stopped.
    """
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, on_batch: BatchFunction, checkpoint: str, output_mode: str = "append") -> None:
    """Process all input available now, batch by batch, and wait until done."""
    query = start(stream, on_batch, checkpoint, available_now=True, output_mode=output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def batch_label(batch: DataFrame, batch_id: int) -> str | None:
    """A name for one micro-batch that stays the same when it is delivered again.

    It holds the stream's id from its checkpoint, so streams that share a table, or a stream begun anew,
    never take each other's batches for their own. None outside a streaming query.
    """
    stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return stream_id and f"{stream_id}-{batch_id}"


def upsert_batches(
    path: str,
    keys: Sequence[str],
    partition_by: Partitioning,
    order: Sequence[str] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchFunction:
    """A ``foreachBatch`` function upserting each (prepared) batch into the table at ``path``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        upsert(rows, path, keys=keys, partition_by=partition_by, order=order, label=batch_label(batch, batch_id))

    return on_batch
