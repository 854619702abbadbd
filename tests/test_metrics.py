import pytest

from queuewise.operators import metrics


def preds(spark):
    return spark.createDataFrame([("a", "a"), ("a", "a"), ("a", "c"), ("b", "b")], "label string, prediction string")


def test_run_metrics(spark):
    r = metrics.run_metrics(preds(spark)).first()
    assert (r["n"], r["accuracy"]) == (4, 0.75)
    assert r["macro_f1"] == pytest.approx(0.6)
    assert r["weighted_f1"] == pytest.approx(0.85)


def test_confusion_is_identity_over_true_labels(spark):
    rows = {(r["label"], r["prediction"]): r["rate"] for r in metrics.confusion_matrix(preds(spark)).collect()}
    assert rows == {("a", "a"): 1.0, ("a", "b"): 0.0, ("b", "a"): 0.0, ("b", "b"): 1.0}


def test_classification_report_rows(spark):
    rows = {r["label"]: r for r in metrics.classification_report(preds(spark)).collect()}
    assert set(rows) == {"a", "b", "c", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"]["support"] == 0.75
    assert rows["macro avg"]["support"] == 4.0
    assert rows["c"]["f1_score"] == 0.0
