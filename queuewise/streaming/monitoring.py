"""Routing quality from the evaluation log as a stream: accuracy per method, seed and scoring hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.session import new_output_dir
from queuewise.streaming.common import PREDICTION_SCHEMA, latest_per_key, run_until_caught_up, table_stream

LATENESS = "3 hours"


def hourly_accuracy(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """(method, seed, window_start, n, accuracy); retried records (same prediction_id) count once."""
    once = stream.withWatermark("scored_at", lateness).dropDuplicates(["prediction_id", "scored_at"])
    hit = (F.col("predicted_queue") == F.col("true_queue")).cast("double")
    return (once.groupBy("method", "seed", F.window("scored_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
            .select("method", "seed", F.col("w.start").alias("window_start"), "n", "accuracy"))


def stream_rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "accuracy")
    agg = hourly_accuracy(table_stream(spark, data_dir, "predictions", PREDICTION_SCHEMA))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{out}/changes")

    q = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{out}/_progress").trigger(availableNow=True).start())
    run_until_caught_up(q)
    return latest_per_key(spark.read.parquet(f"{out}/changes"), ["method", "seed", "window_start"]).select(
        "method", "seed", "window_start", F.col("n").cast("long").alias("n"), "accuracy")
