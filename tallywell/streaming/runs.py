"""Run a streaming query over all currently available files."""

from collections.abc import Callable

from pyspark.sql import DataFrame


def drain(
    stream: DataFrame, merge_batch: Callable[[DataFrame], None], output_dir: str
) -> None:
    """Call ``merge_batch`` on each micro-batch until all available files are processed.

    The query resumes from the checkpoint at ``<output_dir>/progress``. An interrupted batch is
    replayed, so ``merge_batch`` must be idempotent.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _batch_id: merge_batch(batch))
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
