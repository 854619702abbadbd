"""The pipeline on documents made up for this test: what goes, what stays, and what is packed."""

import random

import pytest

from corpus_pipeline import STAGES, run


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(6)

    def prose(words):
        return " ".join("".join(rng.choices(["ta", "re", "on", "il", "me"], k=rng.randint(1, 4))) for _ in range(words))

    texts = [prose(120) for _ in range(60)] + [prose(60) + " #$% &*|" * 40 for _ in range(30)]
    benchmark, shared = prose(40), prose(50)
    texts += [texts[0], texts[0], f"{prose(30)} {benchmark} {prose(30)}", f"{prose(80)} {shared}", f"{shared} {prose(80)}"]
    rows = [(k, t, "en", "made-up", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 60)) for k in range(90)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, benchmark)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_decisions_take_effect(spark, folder):
    packed = run(spark, folder).select("doc_id").distinct().collect()
    found = {r.doc_id for r in packed}
    assert found - {0, 90, 91} == set(range(1, 60)) | {93, 94} and len(found & {0, 90, 91}) == 1


def test_stages_take_odd_and_empty_tables(spark, folder, odd_docs):
    docs = odd_docs.select("n", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        assert stage(spark, docs, folder).count() >= 1, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
