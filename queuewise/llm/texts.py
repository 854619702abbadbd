"""Helpers shared by the corpus operators: reading texts as bytes, words, samples and durable intermediates.

Operators take a table with an id column and a text column and use no other column, so extra columns, whatever
their names, never matter. A null text counts as an empty one. Words are maximal runs of characters other than
ASCII white space, which is what `bytes.split()` finds in UTF-8.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.session import materialize, new_output_dir

ROWS_AT_ONCE = 1000
BROADCAST_ROWS = 100_000  # rows of a few short columns that every task may hold; more are joined by a shuffle
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **more: Column) -> DataFrame:
    """Columns `doc_id` and `text` (UTF-8 bytes, null as empty), and `more`."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), *[c.alias(n) for n, c in more.items()])


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A key of the row's id and text: repeated ids with different texts stay apart, equal rows share their result."""
    return F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")))


def bucket_of(id_column: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo `modulus`: a stable way to hold documents out."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % modulus


def slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most `rows` rows, so that Python objects of few texts exist at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def index_words(documents: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words, the place of every word in that list, and where each document's words start (and end)."""
    ids: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    places = np.fromiter(map(ids.__getitem__, chain.from_iterable(documents)), np.int64, int(sizes.sum()))
    return list(ids), places, np.concatenate([[0], np.cumsum(sizes)])


def sum_by(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `values` (along axis 0) between consecutive bounds; empty ranges give 0."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[bounds[1:]] - totals[bounds[:-1]]


def few_rows(df: DataFrame) -> DataFrame:
    """`df`, computed once, as the small side of a join: a table of texts joined with it stays where it is.

    Beyond `BROADCAST_ROWS` rows it is joined like any other table.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def bounded_sample(rows: DataFrame, stratum: str, key: str, limit: int) -> DataFrame:
    """About `limit` rows of each stratum at most, chosen by a hash of `key`, the same at every run."""
    sizes = few_rows(rows.groupBy(F.col(stratum).alias("__stratum")).agg(F.count("*").alias("__n")))
    share = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    near = rows.join(sizes, F.col(stratum).eqNullSafe(F.col("__stratum")))
    return near.where(share * F.col("__n") < limit).drop("__stratum", "__n")


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder: read by several steps, computed once."""
    return materialize(df)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a Parquet table in the shared checkpoint folder: smaller than a checkpoint, and columns can be pruned."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, limit: int,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text as bytes, label) of at most about `limit` documents of each label, 0 or 1.

    `learn_from` says of which ids labels may be used. Ids with contradicting labels are left out.
    """
    known = labels.where(learn_from & F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("__id")).agg(
        F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("__most"))
    chosen = few_rows(bounded_sample(known.where("label = __most"), "label", "__id", limit).select("__id", "label"))
    texts = as_bytes(docs, id_column, text_column)
    return texts.join(chosen, texts["doc_id"] == chosen["__id"]).select("doc_id", "text", "label")
