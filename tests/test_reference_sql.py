"""Evaluation-log and ticket jobs against their plain SQL statements, run in DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from queuewise.plans import evaluation_log as ev
from queuewise.plans import router_quality as rq
from queuewise.plans import tickets as tk
from queuewise.streaming import overdue, reroutes

TABLES = ["predictions", "queue_scores", "queue_moves", "tickets", "grid_configs"]

CASES = {
    "run_accuracy": (ev.run_accuracy, ev.RUN_ACCURACY_SQL),
    "run_macro_f1": (ev.run_macro_f1, ev.RUN_MACRO_F1_SQL),
    "run_weighted_f1": (ev.run_weighted_f1, ev.RUN_WEIGHTED_F1_SQL),
    "run_scores": (ev.run_scores, ev.RUN_SCORES_SQL),
    "confusion_matrix": (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    "top_confusions": (ev.top_confusions, ev.TOP_CONFUSIONS_SQL),
    "misclassified": (ev.misclassified, ev.MISCLASSIFIED_SQL),
    "one_vs_rest": (ev.one_vs_rest, ev.ONE_VS_REST_SQL),
    "pr_curve": (ev.pr_curve, ev.PR_CURVE_SQL),
    "average_precision": (ev.average_precision, ev.AVERAGE_PRECISION_SQL),
    "per_class_average_precision": (ev.per_class_average_precision, ev.PER_CLASS_AVERAGE_PRECISION_SQL),
    "binned_pr_curve": (ev.binned_pr_curve, ev.BINNED_PR_CURVE_SQL),
    "probability_calibration": (rq.probability_calibration, rq.PROBABILITY_CALIBRATION_SQL),
    "per_queue_f1_intervals": (rq.per_queue_f1_intervals, rq.PER_QUEUE_F1_INTERVALS_SQL),
    "rerouted_errors": (rq.rerouted_errors, rq.REROUTED_ERRORS_SQL),
    "segment_scores": (rq.segment_scores, rq.SEGMENT_SCORES_SQL),
    "stream_reroute_monitor": (reroutes.stream_reroute_monitor, reroutes.REROUTE_MONITOR_SQL),
    "stream_overdue_tickets": (overdue.stream_overdue_tickets, overdue.OVERDUE_TICKETS_SQL),
    "filter_language": (tk.filter_language, tk.FILTER_LANGUAGE_SQL),
    "drop_unlabelled": (tk.drop_unlabelled, tk.DROP_UNLABELLED_SQL),
    "dataset_profile": (tk.dataset_profile, tk.DATASET_PROFILE_SQL),
    "class_distribution": (tk.class_distribution, tk.CLASS_DISTRIBUTION_SQL),
    "account_ticket_load": (tk.account_ticket_load, tk.ACCOUNT_TICKET_LOAD_SQL),
    "queue_volume_by_week": (tk.queue_volume_by_week, tk.QUEUE_VOLUME_BY_WEEK_SQL),
    "tag_frequency": (tk.tag_frequency, tk.TAG_FREQUENCY_SQL),
}


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _sql_rows(folder, sql, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    df = con.execute(sql).fetch_df()
    return [tuple(_plain(r[c]) for c in columns) for _, r in df.iterrows()]


def _plain(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return datetime.datetime(v.year, v.month, v.day, v.hour, v.minute, v.second, v.microsecond)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 9) if isinstance(x, float) else x)) for x in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        got_df = job(spark, folder)
        columns = got_df.columns
        got = sorted((tuple(_plain(x) for x in r) for r in got_df.collect()), key=_key)
        want = sorted(_sql_rows(folder, sql, columns), key=_key)
        assert len(got) == len(want), (name, folder, len(got), len(want))
        for g, w in zip(got, want):
            assert all(_same(x, y) for x, y in zip(g, w)), (name, folder, g, w)
