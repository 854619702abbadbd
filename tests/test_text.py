from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS, clean, ngram_range_terms, remove_stop_words, tokenize
from queuewise.operators.cleaning import filter_language, mode_text


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_collapses_every_whitespace_kind(spark):
    raw = "  a\u00a0b\u001cc\u0085d\u2003e\u000bf\r\ng\u200bh\t "
    assert one(spark, clean, raw) == "a b c d e f g\u200bh"


def test_clean_nulls_and_missing_tokens(spark):
    assert one(spark, clean, None) == ""
    assert one(spark, clean, "NA") == ""
    assert one(spark, clean, " NA ") == "NA"


def test_tokenize_unicode_words(spark):
    toks = one(spark, tokenize, "größe été a_b x 3.2.1 don't m²")
    assert toks == ["größe", "été", "a_b", "don", "m²"]


def test_stop_words_and_ngrams(spark):
    df = spark.createDataFrame([("Refund the invoice invoice",), ("solo",), ("",)], "t string")
    out = df.select(ngram_range_terms(remove_stop_words(tokenize("t"), STOP_WORDS), 1, 2).alias("g")).collect()
    assert out[0]["g"] == ["refund", "invoice", "invoice", "refund invoice", "invoice invoice"]
    assert out[1]["g"] == ["solo"]
    assert out[2]["g"] == []


def test_compose_keeps_leading_space(spark):
    df = spark.createDataFrame([(None, "x")], "subject string, body string")
    assert df.select(mode_text("subject_body").alias("t")).first()["t"] == " x"


def test_unknown_mode_raises():
    try:
        mode_text("title")
    except ValueError as exc:
        assert "title" in str(exc)
    else:
        raise AssertionError("expected an error")


def test_filter_language(spark):
    df = spark.createDataFrame([("EN",), ("en",), ("de",), (None,), (" en",)], "language string")
    assert sorted(r[0] for r in filter_language(df, "En").collect()) == ["EN", "en"]
    assert filter_language(df, "ALL").count() == 5
    en = {r[0] for r in filter_language(df, "en").collect()}
    de = {r[0] for r in filter_language(df, "de").collect()}
    assert not en & de
