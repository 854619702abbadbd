"""Alerts for tickets that arrived without a queue and that nobody moved to one in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import MISSING_TOKENS, is_missing
from queuewise.session import new_output_dir
from queuewise.sources.files import has_rows_written, write_parquet
from queuewise.streaming.common import MOVE_SCHEMA, TICKET_SCHEMA, latest_per_key, run_until_caught_up, table_stream

HOURS = 72


def waiting_tickets(tickets: DataFrame, moves: DataFrame) -> DataFrame:
    """(ticket_id, created_at, first_move, newest) per ticket without a queue and per moved ticket; both inputs may be streams.

    Tickets that arrived with a queue only tell the time. They share one row, whose ticket_id is null.
    """
    unassigned = is_missing("queue")
    arrivals = tickets.select(F.when(unassigned, F.col("ticket_id")).alias("ticket_id"), F.when(unassigned, F.col("created_at")).alias("created_at"),
                              F.lit(None).cast("timestamp").alias("moved_at"), F.col("created_at").alias("time"))
    changes = moves.select("ticket_id", F.lit(None).cast("timestamp").alias("created_at"), "moved_at", F.col("moved_at").alias("time"))
    return arrivals.unionByName(changes).groupBy("ticket_id").agg(
        F.min("created_at").alias("created_at"), F.min("moved_at").alias("first_move"), F.max("time").alias("newest"))


def overdue(waiting: DataFrame, hours: int = HOURS) -> DataFrame:
    """(ticket_id, created_at, due_at) of the tickets whose time was up, without a move, when the newest record was made."""
    due = F.timestamp_micros(F.unix_micros("created_at") + F.lit(hours * 3_600_000_000))
    now = F.broadcast(waiting.agg(F.max("newest").alias("now")))
    late = waiting.where("ticket_id is not null and created_at is not null").withColumn("due_at", due).join(now, F.col("due_at") <= F.col("now"))
    return late.where(F.col("first_move").isNull() | (F.col("first_move") > F.col("due_at"))).select("ticket_id", "created_at", "due_at")


def stream_overdue_tickets(spark: SparkSession, data_dir: str, hours: int = HOURS, out: str | None = None) -> DataFrame:
    """Read what has arrived, then append the alerts that are due and not yet raised to a table in `out`.

    Alerts wait until all arrived records are read, so the order of records does not matter: a move that was made in time but is
    read later still counts. With the same `out`, the next call goes on where this one stopped, and no alert is repeated.
    """
    out = out or new_output_dir(spark, "overdue")
    waiting = waiting_tickets(table_stream(spark, data_dir, "tickets", TICKET_SCHEMA), table_stream(spark, data_dir, "queue_moves", MOVE_SCHEMA))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.withColumn("batch_id", F.lit(batch_id)), f"{out}/changes", mode="append")

    run_until_caught_up(waiting.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", f"{out}/_progress")
                        .trigger(availableNow=True).start())
    alerts = overdue(latest_per_key(spark.read.parquet(f"{out}/changes"), ["ticket_id"]), hours)
    if has_rows_written(spark, f"{out}/alerts"):
        alerts = alerts.join(spark.read.parquet(f"{out}/alerts").select("ticket_id"), "ticket_id", "left_anti")
    write_parquet(alerts, f"{out}/alerts", mode="append")
    return spark.read.parquet(f"{out}/alerts")


# The same alerts from the whole tables (DuckDB dialect), as a test.
OVERDUE_TICKETS_SQL = """
WITH now AS (SELECT greatest((SELECT max(created_at) FROM tickets), (SELECT max(moved_at) FROM queue_moves)) AS t)
SELECT DISTINCT ticket_id, created_at, created_at + INTERVAL 72 HOUR AS due_at FROM tickets, now
WHERE (queue IS NULL OR queue IN (""" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + """)) AND created_at + INTERVAL 72 HOUR <= t
  AND NOT EXISTS (FROM queue_moves m WHERE m.ticket_id = tickets.ticket_id AND moved_at <= created_at + INTERVAL 72 HOUR)
"""
