from pyspark.sql import functions as F

from queuewise.operators.sampling import SplitError, split_quotas, stratified_sample, stratified_split


def labelled(spark, counts):
    rows, i = [], 0
    for label, n in counts.items():
        for _ in range(n):
            rows.append((i, label))
            i += 7
    return spark.createDataFrame(rows, "ticket_id long, queue string")


def test_hundred_rows_floating_point_ceiling(spark):
    q = split_quotas(labelled(spark, {"a": 100})).first()
    assert (q["n_train"], q["n_val"], q["n_test"]) == (69, 16, 15)


def test_published_class_counts_give_published_sizes(spark):
    counts = {"Billing and Payments": 1595, "Customer Service": 2410, "General Inquiry": 236,
              "Human Resources": 348, "IT Support": 1942, "Product Support": 3073,
              "Returns and Exchanges": 820, "Sales and Pre-Sales": 513,
              "Service Outages and Maintenance": 664, "Technical Support": 4737}
    test = {"Billing and Payments": 239, "Customer Service": 362, "General Inquiry": 35, "Human Resources": 52,
            "IT Support": 291, "Product Support": 461, "Returns and Exchanges": 123, "Sales and Pre-Sales": 77,
            "Service Outages and Maintenance": 100, "Technical Support": 711}
    rows = {r["queue"]: r for r in split_quotas(labelled(spark, counts)).collect()}
    assert sum(r["n_train"] for r in rows.values()) == 11436
    assert sum(r["n_val"] for r in rows.values()) == 2451
    assert {q: r["n_test"] for q, r in rows.items()} == test
    assert rows["General Inquiry"]["n_train"] == 165 and rows["General Inquiry"]["n_val"] == 36


def test_split_is_exact_disjoint_and_independent_of_partitioning(spark):
    lab = labelled(spark, {"x": 331, "y": 57, "z": 12})
    a = stratified_split(lab, [42, 43])
    b = stratified_split(lab.repartition(7).orderBy(F.rand(3)), [42, 43])
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.groupBy("seed", "ticket_id").count().filter("count > 1").count() == 0
    assert a.count() == 2 * 400
    got = {(r["seed"], r["queue"], r["split"]): r["count"] for r in a.groupBy("seed", "queue", "split").count().collect()}
    quotas = {r["queue"]: r for r in split_quotas(lab).collect()}
    for (seed, q, split), n in got.items():
        assert n == quotas[q][f"n_{split}"]


def test_other_classes_do_not_move_a_ticket(spark):
    # 60 rows alone and 60 of 72 get the same quotas, so only the hash decides membership
    alone = labelled(spark, {"x": 60})
    more = alone.unionByName(
        spark.createDataFrame([(10_000 + i, "w") for i in range(12)], "ticket_id long, queue string"))
    q1 = split_quotas(alone).filter("queue = 'x'").select("n_train", "n_val", "n_test").first()
    q2 = split_quotas(more).filter("queue = 'x'").select("n_train", "n_val", "n_test").first()
    assert q1 == q2
    base = stratified_split(alone, [42]).select("ticket_id", "split")
    again = stratified_split(more, [42]).filter("queue = 'x'").select("ticket_id", "split")
    assert sorted(base.collect()) == sorted(again.collect())


def test_single_row_class_is_an_error(spark):
    lab = labelled(spark, {"x": 20, "solo": 1})
    try:
        stratified_split(lab, [42]).count()
    except SplitError as exc:
        assert "solo" in str(exc)
    else:
        raise AssertionError("expected an error")
    assert stratified_split(lab, [42], strict=False).count() == 21


def test_stratified_sample_sizes(spark):
    split = stratified_split(labelled(spark, {"x": 300, "y": 100}), [42])
    train = split.filter("split = 'train'")
    t = train.count()
    kept = stratified_sample(train, [0.25, 1.0])
    sizes = {r["fraction"]: r["count"] for r in kept.groupBy("fraction").count().collect()}
    assert sizes == {0.25: int(0.25 * t), 1.0: t}
    assert kept.join(train, ["seed", "ticket_id"], "left_anti").count() == 0
