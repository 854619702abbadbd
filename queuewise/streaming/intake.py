"""Continuous ticket intake: arriving files into the clean and quarantine tables, exactly once per ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuewise.plans.tickets import ingest
from queuewise.session import new_output_dir
from queuewise.streaming.common import TICKET_SCHEMA, file_stream, run_until_caught_up, table_pattern


def start_intake(spark: SparkSession, landing: str, clean_path: str, quarantine_path: str, checkpoint: str):
    """Start the intake stream over ticket files arriving at `landing`.

    Each micro-batch is de-duplicated and anti-joined against both tables, so
    a batch replayed after a restart adds nothing; progress is kept in
    `checkpoint`.
    """
    stream = file_stream(spark, landing, TICKET_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest(batch.sparkSession, batch, clean_path, quarantine_path)

    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_ticket_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "intake")
    run_until_caught_up(start_intake(spark, table_pattern(data_dir, "tickets"), f"{out}/clean",
                                     f"{out}/quarantine", f"{out}/_progress"))
    return spark.read.parquet(f"{out}/clean")
