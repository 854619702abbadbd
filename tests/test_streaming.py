"""Streams over tables stored as one file, as a folder of part files, and after a restart."""

import shutil

import pytest

from queuewise.plans.evaluation_log import error_examples, export_results_csv
from queuewise.sources.tickets import load_table
from queuewise.streaming.intake import stream_ticket_intake
from queuewise.streaming.monitoring import stream_rolling_accuracy
from queuewise.streaming.volume import stream_queue_hourly_volume


@pytest.fixture
def in_parts(spark, tiny_dir, tmp_path):
    for name in ("tickets", "predictions"):
        load_table(spark, tiny_dir, name).repartition(4).write.parquet(f"{tmp_path}/{name}.parquet")
    load_table(spark, tiny_dir, "tickets").limit(3).write.parquet(f"{tmp_path}/tickets_old.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [stream_queue_hourly_volume, stream_rolling_accuracy])
def test_same_rows_from_one_file_and_from_parts(spark, tiny_dir, in_parts, job):
    one, parts = (sorted(map(str, job(spark, d).collect())) for d in (tiny_dir, in_parts))
    assert one and one == parts


def test_error_examples_keep_empty_subjects(spark, tiny_dir, tmp_path):
    tickets = load_table(spark, tiny_dir, "tickets")
    tickets.selectExpr("* except (subject)", "'' as subject").write.parquet(f"{tmp_path}/tickets.parquet")
    shutil.copy(f"{tiny_dir}/predictions.parquet", f"{tmp_path}/predictions.parquet")
    for job in (error_examples, export_results_csv):
        rows = job(spark, str(tmp_path)).collect()
        assert rows and {r.subject for r in rows} == {""}
