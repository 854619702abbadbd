"""Whether the moves that people make agree with the router, reported as predictions and moves arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.session import new_output_dir
from queuewise.streaming.common import MOVE_SCHEMA, PREDICTION_SCHEMA, run_until_caught_up, table_stream

DAYS = 30


def _once(records: DataFrame, key: str, time: str, lateness: str | None) -> DataFrame:
    """Each record once. Without a bound on lateness, all ids are remembered."""
    if lateness is None:
        return records.dropDuplicates([key])
    return records.withWatermark(time, lateness).dropDuplicates([key, time])


def match_moves(predictions: DataFrame, moves: DataFrame, days: int = DAYS, lateness: str | None = None) -> DataFrame:
    """Pairs of a prediction and a move of the same ticket at most `days` days of 24 hours apart; both may be streams.

    As long as `lateness` is None, every record finds its partners whenever it arrives, and the stream's state holds all records;
    keep it in RocksDB (`spark.sql.streaming.stateStore.providerClass`) when they exceed the executors' memory. With a
    lateness such as '40 days', records later than that are dropped and the state stays bounded.
    """
    routed = _once(predictions, "prediction_id", "scored_at", lateness).select(
        "prediction_id", "method", "seed", "scored_at", "predicted_queue", F.col("ticket_id").alias("routed_ticket"))
    moved = _once(moves, "move_id", "moved_at", lateness).select("move_id", "ticket_id", "moved_at", "to_queue")
    apart = F.abs(F.unix_micros("moved_at") - F.unix_micros("scored_at"))
    # The interval, a day wider, only tells the stream which state it may drop: calendar days can differ from 24 hours.
    near = F.expr(f"moved_at BETWEEN scored_at - INTERVAL {days + 1} DAYS AND scored_at + INTERVAL {days + 1} DAYS")
    pairs = routed.join(moved, (F.col("routed_ticket") == F.col("ticket_id")) & near & (apart <= F.lit(days * 86_400_000_000)))
    return pairs.select("prediction_id", "move_id", "method", "seed", "moved_at", "predicted_queue", "to_queue",
                        (F.col("predicted_queue") == F.col("to_queue")).alias("agrees"))


def stream_reroute_monitor(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append matched pairs to a table in `out` (a new folder if not given). With the same `out`, work goes on where it stopped."""
    out = out or new_output_dir(spark, "reroutes")
    pairs = match_moves(table_stream(spark, data_dir, "predictions", PREDICTION_SCHEMA), table_stream(spark, data_dir, "queue_moves", MOVE_SCHEMA))
    run_until_caught_up(pairs.writeStream.format("parquet").option("path", f"{out}/pairs").option("checkpointLocation", f"{out}/_progress")
                        .trigger(availableNow=True).start())
    return spark.read.schema(pairs.schema).parquet(f"{out}/pairs")


# The same pairs from the whole tables (DuckDB dialect), as a test.
REROUTE_MONITOR_SQL = """
SELECT DISTINCT prediction_id, move_id, method, seed, moved_at, predicted_queue, to_queue, predicted_queue = to_queue AS agrees
FROM predictions p JOIN queue_moves m ON m.ticket_id = p.ticket_id
WHERE abs(epoch_us(moved_at) - epoch_us(scored_at)) <= 30 * 86400000000
"""
