"""The streams that watch moves and routes: whole tables, any order of arrival, and restarts."""

import shutil

import pytest
from queuewise.sources.tickets import load_table
from queuewise.streaming.overdue import stream_overdue_tickets
from queuewise.streaming.reroutes import stream_reroute_monitor

@pytest.fixture
def arriving(spark, tiny_dir, tmp_path):
    """A function that lays one half of each table, in no order, into the folder as new files."""
    def arrive(half):
        for name in ("tickets", "predictions", "queue_moves"):
            parts = load_table(spark, tiny_dir, name)
            parts = parts.where(f"pmod(hash({parts.columns[0]}), 2) = {half}")
            # Copies of a record come in both halves.
            again = load_table(spark, tiny_dir, name).where(f"pmod(hash({parts.columns[0]}), 20) = 1")
            parts.union(again).repartition(2).write.mode("append").parquet(f"{tmp_path}/data/{name}.parquet")
    return arrive


@pytest.mark.parametrize("job", [stream_reroute_monitor, stream_overdue_tickets])
def test_same_rows_in_any_order_and_after_a_restart(spark, tiny_dir, tmp_path, arriving, job):
    want = sorted(map(str, job(spark, tiny_dir).collect()))
    assert want
    arriving(0)
    if job is stream_reroute_monitor:  # an alert raised early is not taken back, so only the pairs may arrive in halves
        job(spark, f"{tmp_path}/data", out=f"{tmp_path}/out")
    arriving(1)
    for _ in range(2):
        assert sorted(map(str, job(spark, f"{tmp_path}/data", out=f"{tmp_path}/out").collect())) == want
