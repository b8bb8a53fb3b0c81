"""A runner that writes a stream to stored tables with exactly-once semantics."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillsight.sinks.stored import Batch, StoredTable


def run_available_now(
    stream: DataFrame,
    output_dir: str,
    apply_batch: Callable[[DataFrame, Batch], None],
    target_table: StoredTable,
    output_mode: str = "append",
) -> DataFrame:
    """Process all available input with ``apply_batch`` and return the contents of ``target_table``.

    ``apply_batch`` must write ``target_table`` as its last step. Spark replays an interrupted batch from the
    checkpoint in ``output_dir``, and the stored tables skip any writes that were already committed.
    """
    spark = stream.sparkSession
    empty_df = spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in stream.schema)
    )
    # A new checkpoint resets the batch ids and also gets a new query id, so use the query id as the feed name.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(query_id.result(), batch_id)
        if target_table.has_applied(batch):
            # Consume the batch anyway: Spark commits aggregation state only when the rows are read.
            batch_df.write.format("noop").mode("append").save()
        else:
            # The union rebinds the batch to the job's Spark session; the stream's session may have AQE disabled.
            apply_batch(empty_df.union(batch_df), batch)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = writer.foreachBatch(process_batch).trigger(availableNow=True).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        apply_batch(empty_df, Batch("nothing arrived"))
    return target_table.read()
