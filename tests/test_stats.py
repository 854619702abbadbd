import pytest
from pyspark.sql import functions as F

from queuewise.functions.stats import fixed3, t975, t_test_p
from queuewise.operators import runstats
from queuewise.plans.study import summarize

SUBJECT_ONLY = [0.2922282721892463, 0.3060002422947949, 0.31165505178484, 0.3029777857427276, 0.2666181983311123]
DUMMY = 0.0449715370018975


def test_t_distribution(spark):
    known = {1: 12.706204736175, 2: 4.302652729749, 3: 3.182446305284, 4: 2.776445105198, 9: 2.262157162799,
             30: 2.042272456301}
    dof = spark.createDataFrame([(v,) for v in [0, *known]], "v int")
    rows = dof.select("v", t975(F.col("v")).alias("q")).withColumn("p", t_test_p(F.col("q"), F.col("v"))).collect()
    assert rows[0]["q"] is None and rows[0]["p"] is None
    for r in rows[1:]:
        assert r["q"] == pytest.approx(known[r["v"]], rel=1e-11) and r["p"] == pytest.approx(0.05, rel=1e-11)


def test_three_decimals_round_from_binary_value(spark):
    df = spark.createDataFrame([(0.4745,), (0.2965,), (1234.5,), (-0.0001,)], "x double")
    assert [r[0] for r in df.select(fixed3(F.col("x"))).collect()] == [
        f"{0.4745:.3f}", f"{0.2965:.3f}", f"{1234.5:.3f}", f"{-0.0001:.3f}"]


def runs(spark):
    rows = [("Dummy most frequent", 42 + i, 0.29, DUMMY, 0.13) for i in range(5)]
    rows += [("Subject only", 42 + i, 0.35, v, 0.35) for i, v in enumerate(SUBJECT_ONLY)]
    return spark.createDataFrame(rows, "method string, seed int, accuracy double, macro_f1 double, weighted_f1 double")


def test_published_summary_row(spark):
    grid = spark.createDataFrame([("Dummy most frequent", 1), ("Subject only", 2)], "name string, position int")
    rows = {r["method"]: r for r in summarize(runs(spark), grid).collect()}
    s = rows["Subject only"]
    assert s["macro_f1_mean_ci"] == "0.296 [0.274; 0.318]"
    assert s["macro_f1_delta_vs_dummy"] == pytest.approx(0.2509243730666467, rel=1e-12)
    assert s["p_value_vs_dummy"] == pytest.approx(6.073733530588043e-06, rel=1e-9)
    d = rows["Dummy most frequent"]
    assert d["macro_f1_mean_ci"] == "0.045 [0.045; 0.045]" and d["p_value_vs_dummy"] is None
    assert d["macro_f1_delta_vs_dummy"] == 0.0


def test_box_statistics_example(spark):
    r = runstats.box_statistics(runs(spark).filter("method = 'Subject only'"), [], "macro_f1").first()
    assert (r["q1"], r["median"], r["q3"]) == pytest.approx((0.292228, 0.302978, 0.306000), abs=1e-6)
    assert r["n_outliers"] == 1
    assert r["whisker_low"] == pytest.approx(0.2922282721892463)


def test_band_of_published_learning_curve(spark):
    curve = [(42, 0.25, 0.378), (43, 0.25, 0.380), (44, 0.25, 0.376)]
    df = spark.createDataFrame(curve, "seed int, fraction double, macro_f1 double")
    r = runstats.band(df, ["fraction"], "macro_f1").first()
    assert r["n"] == 3 and r["mean"] == pytest.approx(0.378)
    assert r["ci"] == pytest.approx(4.302652729749 * r["std"] / 3 ** 0.5)
    one = runstats.band(df.filter("seed = 42"), ["fraction"], "macro_f1").first()
    assert one["std"] is None and one["ci"] is None


def test_paired_test_edge_cases(spark):
    rows = [("Dummy most frequent", s, 0.1) for s in (1, 2, 3)] + [("same", s, 0.1) for s in (1, 2, 3)]
    rows += [("shift", s, 0.3) for s in (1, 2, 3)] + [("lonely", 1, 0.5)]
    df = spark.createDataFrame(rows, "method string, seed int, macro_f1 double")
    got = {r["method"]: r["p_value"] for r in runstats.paired_test(df, [], "macro_f1").collect()}
    assert got == {"same": None, "shift": 0.0, "lonely": None}


def test_merge_keeps_latest_record(spark):
    rows = [(1, 7, "m", 42, "grid", 1.0, 0.5, 10), (1, 7, "m", 42, "grid", 1.0, 0.5, 10),
            (2, 7, "m", 42, "grid", 1.0, None, 20), (3, 7, "m", 43, "grid", 1.0, 0.4, 5)]
    df = spark.createDataFrame(rows, "trial_id long, study_id long, method string, seed int, kind string, "
                                     "fraction double, macro_f1 double, logged_at long")
    merged = runstats.merge_runs(df)
    got = {r["seed"]: (r["trial_id"], r["macro_f1"]) for r in merged.collect()}
    assert got == {42: (2, None), 43: (3, 0.4)}
    assert sorted(runstats.merge_runs(merged.unionByName(df)).collect()) == sorted(merged.collect())
