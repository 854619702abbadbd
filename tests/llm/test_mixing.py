"""Mixing by fair queueing, against a plain version that merges the queues one document at a time."""

import pytest

from queuewise.llm.mixing import in_training_order, mix_sources

SCHEMA = "doc_id long, text string, source string, queue string, size int, part int"


def table(spark, rows):
    """Documents of the given sizes, with columns whose names the operator uses for itself."""
    return spark.createDataFrame([(k, None if n is None else "word " * n, s, "x", 1, 2) for k, (s, n) in enumerate(rows)], SCHEMA)


def plain_targets(sizes, budget):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    targets, full = {}, set()
    while True:
        left = budget - sum(2 * sizes[s] for s in full)
        free = sum(weights[s] for s in names if s not in full)
        targets = {s: 2 * sizes[s] if s in full else left * weights[s] / free for s in names}
        over = {s for s in names if s not in full and targets[s] >= 2 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_sources_come_near_their_targets(spark):
    # One source holds half of all documents; another is small and must be taken whole, twice.
    rows = [("big", 5 + k % 40) for k in range(600)] + [("a", 3 + k % 7) for k in range(30)] + [
        (None, 10 + k % 30) for k in range(300)] + [("c", 200)] + [("zé", 1 + k % 90) for k in range(300)]
    mixed = mix_sources(table(spark, rows))
    got = {r.doc_id: r for r in mixed.collect()}
    sizes = {}
    for source, n in rows:
        sizes[source] = sizes.get(source, 0) + n
    targets = plain_targets(sizes, 1.5 * sum(sizes.values()))
    taken = dict.fromkeys(sizes, 0)
    for k, (source, n) in enumerate(rows):
        assert (got[k]["size"], got[k].source_size) == (n, sizes[source])
        assert got[k].target == pytest.approx(targets[source])
        assert got[k].taken in (0, n, 2 * n)
        taken[source] += got[k].taken
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= max(n for s, n in rows if s == source)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values())
    # In any stretch of the mix a source's share is that of its target.
    order = [r.doc_id for r in in_training_order(mixed).collect()]
    half = sum(rows[k][1] for k in order[:len(order) // 2] if rows[k][0] == "big")
    total = sum(rows[k][1] for k in order[:len(order) // 2])
    assert half / total == pytest.approx(targets["big"] / sum(targets.values()), abs=0.05)


def test_order_and_partitions_change_nothing(spark):
    docs = table(spark, [("s" + str(k % 5), k % 23) for k in range(500)])
    one, other = ({r.doc_id: r.taken for r in mix_sources(d).collect()} for d in (docs, docs.orderBy("size", "text").repartition(7)))
    assert one == other


def test_odd_rows(spark, odd_docs):
    got = mix_sources(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r["size"] for r in got if r.doc_id in (0, 1, 2)} == {0} and max(r["size"] for r in got) == 3000
    assert all(r.taken <= 2 * r["size"] for r in got)
    assert mix_sources(odd_docs.limit(0)).collect() == []
    wordless = mix_sources(table(spark, [("a", 0), (None, None)])).collect()
    assert [(r.target, r.taken) for r in wordless] == [(0.0, 0), (0.0, 0)]
