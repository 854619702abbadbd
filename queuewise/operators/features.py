"""Text features: tokens, n-gram counts, vocabulary, IDF and TF-IDF vectors.

Every operator accepts `by`, a list of run-key columns, so one plan can fit
many vocabularies (one per run) at once; `by=[]` is a single fit.

Documents are kept in long form, one row per (document, term). Counting terms
per document happens right after the ticket de-duplication, which already
hash-partitions by ticket_id, so it needs no shuffle of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS, ngram_range_terms, remove_stop_words, tokenize
from queuewise.operators.ordering import exact_rank, prefix_bucket
from queuewise.session import materialize


def tokens_of(text: str | Column, stop_words: Iterable[str] | None = None) -> Column:
    """Lower-cased tokens of a text, optionally without stop words."""
    toks = tokenize(text)
    return toks if stop_words is None else remove_stop_words(toks, stop_words)


def term_counts(docs: DataFrame, text: str | Column, ngram_range=(1, 2),
                stop_words: Iterable[str] = STOP_WORDS, keys: Sequence[str] = ("ticket_id",)) -> DataFrame:
    """(keys..., term, tf): every n-gram of each document after stop-word removal, counted."""
    terms = ngram_range_terms(tokens_of(text, stop_words), *ngram_range)
    exploded = docs.select(*keys, F.explode(terms).alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf"))


def _tag_with(fs_id: int):
    """Element function pairing a term with its feature set; one parameter, so no index is passed."""
    return lambda t: F.struct(F.lit(fs_id).alias("fs_id"), t.alias("term"))


def multi_term_counts(docs: DataFrame, feature_sets: Sequence[tuple[int, Column, tuple[int, int]]],
                      key: str = "ticket_id") -> DataFrame:
    """(fs_id, ticket_id, term, tf) for several feature sets in one scan and one explode.

    Each feature set is (fs_id, token array column, n-gram range); the token
    arrays are already lower-cased and free of stop words.
    """
    tagged = [F.transform(ngram_range_terms(tokens, *rng), _tag_with(fs_id)) for fs_id, tokens, rng in feature_sets]
    allterms = tagged[0] if len(tagged) == 1 else F.concat(*tagged)
    exploded = docs.select(key, F.explode(allterms).alias("__t")).select(
        F.col("__t.fs_id").alias("fs_id"), key, F.col("__t.term").alias("term"))
    return exploded.groupBy("fs_id", key, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequencies(doc_terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., term, df, cf): documents containing each term and its total occurrences."""
    return doc_terms.groupBy(*by, "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").cast("long").alias("cf"))


def top_terms_by_count(stats: DataFrame, by: Sequence[str], cap: Column) -> DataFrame:
    """Keep, per `by` group, the `cap` terms with the largest cf, ties to the smaller term.

    A null cap keeps every term. The cut is found from a histogram of cf per
    group (a small table); only the terms that share the cut value are ranked,
    by term, with a bucketed exact rank.
    """
    g = list(by)
    # The candidates feed both the histogram and the cut, so they are computed once.
    capped = materialize(stats.withColumn("__cap", cap), durable=False)
    hist = capped.groupBy(*g, "cf", "__cap").agg(F.count(F.lit(1)).alias("__n_cf"))
    above = Window.partitionBy(*g).orderBy(F.desc("cf")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("__above", F.coalesce(F.sum("__n_cf").over(above), F.lit(0)))
    hist = hist.filter(F.col("__cap").isNull() | (F.col("__above") < F.col("__cap"))).withColumn(
        "__take",
        F.when(F.col("__cap").isNull() | (F.col("__above") + F.col("__n_cf") <= F.col("__cap")), F.col("__n_cf"))
        .otherwise(F.col("__cap") - F.col("__above")),
    )
    kept = capped.drop("__cap").join(hist.select(*g, "cf", "__n_cf", "__take"), [*g, "cf"])
    whole = kept.filter(F.col("__take") == F.col("__n_cf")).drop("__n_cf", "__take")
    tied = kept.filter(F.col("__take") < F.col("__n_cf"))
    ranked = exact_rank(tied, g, prefix_bucket(F.col("term")), [F.col("term")], "__r")
    cut = ranked.filter(F.col("__r") <= F.col("__take")).drop("__n_cf", "__take", "__r")
    return whole.unionByName(cut)


def build_vocabulary(stats: DataFrame, max_features: int | None = 20000, by: Sequence[str] = (),
                     min_df: int = 2, with_ids: bool = True) -> DataFrame:
    """(by..., term, [term_id,] df, cf): terms with df >= min_df, then the top max_features by cf.

    term_id numbers the kept terms 0, 1, ... in ascending term order.
    """
    cand = stats.filter(F.col("df") >= min_df)
    cap = F.lit(max_features).cast("long") if max_features is not None else F.lit(None).cast("long")
    vocab = top_terms_by_count(cand, by, cap)
    if not with_ids:
        return vocab
    vocab = materialize(vocab, durable=False)
    ranked = exact_rank(vocab, list(by), prefix_bucket(F.col("term")), [F.col("term")], "__id")
    return ranked.select(*by, "term", (F.col("__id") - 1).cast("int").alias("term_id"), "df", "cf")


def idf_column(n_docs: str | Column = "n_docs", df: str | Column = "df") -> Column:
    """Smoothed inverse document frequency ln((1 + n) / (1 + df)) + 1."""
    n = F.col(n_docs) if isinstance(n_docs, str) else n_docs
    d = F.col(df) if isinstance(df, str) else df
    return F.log((F.lit(1.0) + n.cast("double")) / (F.lit(1.0) + d.cast("double"))) + F.lit(1.0)


def fit_idf(vocab: DataFrame, n_docs: DataFrame | int, by: Sequence[str] = ()) -> DataFrame:
    """(by..., term, idf). `n_docs` is a count or a table (by..., n_docs)."""
    if isinstance(n_docs, int):
        with_n = vocab.withColumn("n_docs", F.lit(n_docs).cast("long"))
    elif by:
        with_n = vocab.join(F.broadcast(n_docs), list(by))
    else:
        one = F.broadcast(n_docs.select(F.lit(1).alias("__one"), "n_docs"))
        with_n = vocab.withColumn("__one", F.lit(1)).join(one, "__one")
    return with_n.select(*by, "term", idf_column("n_docs", "df").alias("idf"))


def tfidf(doc_terms: DataFrame, idf: DataFrame, by: Sequence[str] = (), key: str = "ticket_id",
          broadcast_idf: bool = False) -> DataFrame:
    """(by..., key, term, weight): sublinear tf times idf, L2-normalised per document.

    Terms outside the fitted vocabulary are ignored; a document with no
    vocabulary term has no rows.
    """
    table = F.broadcast(idf) if broadcast_idf else idf
    u = doc_terms.join(table, [*by, "term"]).withColumn(
        "__u", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    per_doc = Window.partitionBy(*by, key)
    return u.select(
        *by, key, "term",
        (F.col("__u") / F.sqrt(F.sum(F.col("__u") * F.col("__u")).over(per_doc))).alias("weight"),
        *[c for c in doc_terms.columns if c not in (*by, key, "term", "tf")],
    )
