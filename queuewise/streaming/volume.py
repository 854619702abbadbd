"""Hourly intake per queue from the ticket stream, in event time, with late rows up to 31 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import is_missing
from queuewise.session import new_output_dir
from queuewise.streaming.common import TICKET_SCHEMA, latest_per_key, run_until_caught_up, table_stream

LATENESS = "31 days"


def hourly_volume(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """(window_start, queue, n) of distinct tickets per tumbling UTC hour; copies count once."""
    once = (stream.withWatermark("created_at", lateness)
            .dropDuplicates(["ticket_id", "created_at"]))
    label = F.when(is_missing("queue"), F.lit("unassigned")).otherwise(F.col("queue"))
    return (once.groupBy(F.window("created_at", "1 hour").alias("w"), label.alias("queue"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "queue", "n"))


def stream_queue_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly counts over the ticket stream and write the table of hours that it ends with.

    On the way every update is appended with its batch id, so a repeated batch changes nothing.
    """
    out = new_output_dir(spark, "hourly")
    counts = hourly_volume(table_stream(spark, data_dir, "tickets", TICKET_SCHEMA))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/changes")

    q = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out}/_progress").trigger(availableNow=True).start())
    run_until_caught_up(q)
    latest = latest_per_key(spark.read.parquet(f"{out}/changes"), ["window_start", "queue"])
    latest.select("window_start", "queue", F.col("n").cast("long").alias("n")).write.parquet(f"{out}/hours")
    return spark.read.parquet(f"{out}/hours")
