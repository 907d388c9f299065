"""Run a streaming query over all currently available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelrank.sources.commits import AppendTable
from reelrank.sources.storage import new_scratch_dir, temporary_tables


def process_available_batches(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    log: AppendTable | None = None,
) -> None:
    """Call ``batch_handler`` with each new micro-batch of ``stream`` and its 1-based version.

    Progress and state are checkpointed in ``folder/progress``. After a failure the last batch is
    replayed with the same rows and version, so ``batch_handler`` must commit its tables under that
    version. Batches are persisted to ``log``, if provided. Scratch tables created for a batch are
    dropped when it finishes, so data shared across batches must be persisted beforehand.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with temporary_tables(spark):
            batch_log = log or AppendTable(
                spark, new_scratch_dir(spark), stream.schema.toDDL()
            )
            if batch_log.has(version):
                # A replayed batch must still be executed, or the stream's state would not advance.
                batch_df.write.format("noop").mode("overwrite").save()
            # Writing the batch runs its stateful operators once. Reading it back through the outer
            # session restores adaptive query execution, which Spark disables in a stateful stream.
            batch_handler(batch_log.commit(version, batch_df), version)

    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
