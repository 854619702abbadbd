"""Terms of many documents at once: counts, training sums and scores over Arrow batches inside Spark tasks.

A document is one row with all its tokens in a string, so no row is made for each of its terms. Tasks number words and n-grams
batch by batch and send on only sums: statistics per term, weights per class and term, scores per document. Spark adds them up.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from queuewise.functions.text import STOP_WORDS
from queuewise.operators.cleaning import field_texts, mode_fields
from queuewise.operators.features import tokens_of

FIELDS = ("subject", "body", "tags")
TEXTS_AT_ONCE = 4000
# The tokens of `functions.text.TOKEN_PATTERN`: Python's word characters are the letters, numbers and the underscore.
TOKEN = re.compile(r"\w{2,}")
# Sums that a task keeps before it sends them on.
PENDING = 16_000_000


class FeatureSet(NamedTuple):
    """The n-grams of `n_min` to `n_max` words of one text mode."""

    mode: str
    n_min: int
    n_max: int


class Terms(NamedTuple):
    """The terms of a batch: one entry in `doc`, `term` and each array of `counts` for every document and term in it."""

    names: pa.Array
    doc: np.ndarray
    term: np.ndarray
    counts: list[np.ndarray]


def lower_texts(docs: DataFrame, modes: Iterable[str]) -> DataFrame:
    """(ticket_id, texts): the lower-cased text of each field; null for the fields that `modes` do not need."""
    texts = field_texts(modes)
    return docs.select("ticket_id", F.array(*[F.lower(texts[f]) if f in texts else F.lit(None).cast("string") for f in FIELDS]).alias("texts"))


def split_texts(texts: pa.Array, stop_words: frozenset[str]) -> tuple[pa.Array, pa.Array]:
    """The tokens of each document, a space apart, and how many each field has.

    Texts are cut at plain whitespace first, so that each distinct piece is searched for tokens only once.
    """
    pieces = pc.ascii_split_whitespace(texts.flatten().fill_null(""))
    piece, distinct = _numbered(pieces.flatten())
    found = [[t for t in TOKEN.findall(text) if t not in stop_words] for text in distinct.to_pylist()]
    before = np.concatenate([[0], np.cumsum(np.array([len(tokens) for tokens in found], np.int64)[piece])])
    ends = before[pieces.offsets.to_numpy()].astype(np.int32)
    tokens = pa.array(found, pa.list_(pa.string())).take(pa.array(piece)).flatten()
    of_document = pa.ListArray.from_arrays(pa.array(ends[::len(FIELDS)]), tokens)
    return pc.binary_join(of_document, " "), _lists(np.diff(ends).reshape(-1, len(FIELDS)))


def with_tokens(docs: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """`docs` with `tokens` and `sizes`, as from `split_texts`, in place of the `texts` of `lower_texts`."""
    others = [c for c in docs.columns if c != "texts"]
    schema = StructType([*[docs.schema[c] for c in others], StructField("tokens", StringType()), StructField("sizes", ArrayType(IntegerType()))])
    without = frozenset(stop_words)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], *split_texts(batch.column("texts"), without)], schema.names)

    return docs.mapInArrow(tokenised, schema)


def token_texts(docs: DataFrame, modes: Iterable[str], stop_words: Iterable[str], cases: DataFrame | None = None) -> DataFrame:
    """(ticket_id, tokens, sizes): the tokens of the fields that `modes` need, a space apart, and how many each field has.

    With `cases` there is a row for each of them instead, with its own columns as well. They meet the texts by the tickets'
    partitioning, before tasks make tokens of these.
    """
    texts = lower_texts(docs, modes)
    if cases is not None:
        none = F.array(*[F.lit(None).cast("string") for _ in FIELDS])
        texts = cases.join(texts, "ticket_id", "left").withColumn("texts", F.coalesce("texts", none))
    return with_tokens(texts, stop_words)


def _numbered(keys: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of each key among the distinct ones, and those."""
    coded = (keys if isinstance(keys, pa.Array) else pa.array(keys)).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


class Grams(NamedTuple):
    """Every n-gram of a batch: its document, its place in `names` and, as the bits of a number, the feature sets that count it."""

    names: pa.Array
    doc: np.ndarray
    term: np.ndarray
    used_by: np.ndarray


def _counting_sets(sets: Sequence[FeatureSet], n: int) -> np.ndarray:
    """The feature sets that count an n-gram of `n` words, as bits, by the fields of its first and its last word."""
    fields = [[FIELDS.index(f) for f in mode_fields(s.mode)] for s in sets]
    return np.array([sum(1 << k for k, (s, own) in enumerate(zip(sets, fields)) if s.n_min <= n <= s.n_max and own[0] <= first and last <= own[-1])
                     for first in range(len(FIELDS)) for last in range(len(FIELDS))], np.int64)


class Words(NamedTuple):
    """The words of a batch in order: place in `names`, document and field of each. `doc` ends with -1s, so no n-gram runs over the end."""

    names: pa.Array
    word: np.ndarray
    doc: np.ndarray
    field: np.ndarray


def _batch_words(tokens: pa.Array, sizes: pa.Array, longest: int) -> Words:
    """Take n-grams of up to `longest` words apart. A document without tokens, or with null ones, has no words."""
    lengths = np.zeros((len(tokens), len(FIELDS)), np.int64)
    known = np.flatnonzero(pc.is_valid(sizes).to_numpy(zero_copy_only=False))
    lengths[known] = sizes.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FIELDS))
    n_words = lengths.sum(axis=1)
    words, names = _numbered(pc.split_pattern(tokens.filter(pa.array(n_words > 0)), " ").flatten())
    doc = np.concatenate([np.repeat(np.arange(len(tokens)), n_words), np.full(longest, -1)])
    return Words(names, words, doc, np.repeat(np.tile(np.arange(len(FIELDS)), len(tokens)), lengths.ravel()))


def _batch_grams(tokens: pa.Array, sizes: pa.Array, sets: Sequence[FeatureSet]) -> Grams:
    """Find the n-grams of each text."""
    longest = max(s.n_max for s in sets)
    names, words, doc, field = _batch_words(tokens, sizes, longest)
    grams, gram_names = words, names
    found, all_names, numbered = [], [], 0
    for n in range(1, longest + 1):
        starts = max(len(words) - n + 1, 0)
        if n > 1:
            # An n-gram is the (n - 1)-gram at the same place and one word more. Those that run into the next text are not counted.
            grams, pairs = _numbered(grams[:starts] * len(names) + words[n - 1:])
            pairs = pairs.to_numpy(zero_copy_only=False).astype(np.int64)
            gram_names = pc.binary_join_element_wise(
                gram_names.take(pa.array(pairs // max(len(names), 1))), names.take(pa.array(pairs % max(len(names), 1))), " ")
        used_by = _used_by(sets, n, doc, field)
        if used_by.any():
            used = np.flatnonzero(used_by)
            found.append((doc[used], grams[used] + numbered, used_by[used]))
            all_names.append(gram_names)
            numbered += len(gram_names)
    if not found:
        return Grams(pa.array([], pa.string()), *(np.zeros(0, np.int64) for _ in range(3)))
    return Grams(pa.concat_arrays(all_names), *(np.concatenate(part) for part in zip(*found)))


def _used_by(sets: Sequence[FeatureSet], n: int, doc: np.ndarray, field: np.ndarray) -> np.ndarray:
    """The feature sets that count the n-gram at each word, as bits; none where it runs into the next text."""
    starts = max(len(field) - n + 1, 0)
    used_by = _counting_sets(sets, n)[field[:starts] * len(FIELDS) + field[n - 1:]]
    return used_by if n == 1 else used_by * (doc[:starts] == doc[n - 1:n - 1 + starts])


def _counted(major: np.ndarray, minor: np.ndarray, n_minor: int, used_by: np.ndarray, n_sets: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct pairs of `major` and `minor`, in order, and how often each feature set counts them."""
    bits = int(n_minor).bit_length()
    keys = np.sort((major << bits | minor) << n_sets | used_by)
    pairs = keys >> n_sets
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = [np.add.reduceat(keys >> k & 1, first) if len(first) else first for k in range(n_sets)]
    pairs = pairs[first]
    return pairs >> bits, pairs & (1 << bits) - 1, counts


def batch_terms(tokens: pa.Array, sizes: pa.Array, sets: Sequence[FeatureSet]) -> Terms:
    """Count the terms of each feature set in each text, in the order of the terms."""
    grams = _batch_grams(tokens, sizes, sets)
    term, doc, counts = _counted(grams.term, grams.doc, len(tokens), grams.used_by, len(sets))
    return Terms(grams.names, doc, term, counts)


def _sum_rows(names: list[pa.Array], sums: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """One row of sums for each distinct name."""
    at, distinct = _numbered(pa.concat_arrays(names))
    total = np.zeros((len(distinct), sums[0].shape[1]), sums[0].dtype)
    start = 0
    for rows in sums:
        # Within one part the names are distinct.
        total[at[start:start + len(rows)]] += rows
        start += len(rows)
    return distinct, total


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def _places(column: pa.Array, width: int) -> np.ndarray:
    """An array column with `width` numbers a row as a matrix; nulls become -2."""
    return column.flatten().fill_null(-2).to_numpy(zero_copy_only=False).reshape(-1, width)


def term_statistics(cases: DataFrame, sets: Sequence[FeatureSet], wanted: Sequence[tuple[int, int]], n_samples: int) -> DataFrame:
    """(place, term, df, cf): document and collection frequency of each term over the training documents.

    `place` points into `wanted`, pairs of a sample and a feature set. `cases` has tokens, sizes and `trains`, an array
    with a class for every sample that the document trains in.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sums, cells = [], [], 0
        for batch in _slices(batches):
            terms = batch_terms(batch.column("tokens"), batch.column("sizes"), sets)
            trains = (_places(batch.column("trains"), n_samples) > -2).T.astype(np.int64)
            first = np.flatnonzero(np.diff(terms.term, prepend=-1))
            rows = np.zeros((len(terms.names), 2 * len(wanted)), np.int64)
            for sample in range(n_samples if len(first) else 0):
                trained = trains[sample][terms.doc]
                for k, fs in [(k, fs) for k, (of, fs) in enumerate(wanted) if of == sample]:
                    counts = terms.counts[fs] * trained
                    rows[terms.term[first], 2 * k] = np.add.reduceat((counts > 0).astype(np.int64), first)
                    rows[terms.term[first], 2 * k + 1] = np.add.reduceat(counts, first)
            kept = rows.any(axis=1)
            names.append(terms.names.filter(pa.array(kept)))
            sums.append(rows[kept])
            cells += sums[-1].size
            if cells > PENDING:
                distinct, total = _sum_rows(names, sums)
                names, sums, cells = [distinct], [total], total.size
                if cells > PENDING // 2:
                    yield pa.RecordBatch.from_arrays([distinct, _lists(total)], ["term", "sums"])
                    names, sums, cells = [], [], 0
        if names:
            distinct, total = _sum_rows(names, sums)
            yield pa.RecordBatch.from_arrays([distinct, _lists(total)], ["term", "sums"])

    parts = _few_tasks(_members(cases, "trains").select("tokens", "sizes", "trains")).mapInArrow(counted, "term string, sums array<long>")
    sums = parts.groupBy("term").agg(*[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(2 * len(wanted))])
    each = F.array(*[F.struct(F.lit(k).alias("place"), F.col(f"s{2 * k}").alias("df"), F.col(f"s{2 * k + 1}").alias("cf"))
                     for k in range(len(wanted))])
    return sums.select("term", F.explode(each).alias("s")).select("s.place", "term", "s.df", "s.cf").where("df > 0")


def text_statistics(texts: DataFrame, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """(term, df, cf) of the words and word pairs in a column `text`, where each row is a document."""
    words = tokens_of("text", stop_words)
    cases = texts.select(F.array_join(words, " ").alias("tokens"), F.array(F.size(words), F.lit(0), F.lit(0)).alias("sizes"),
                         F.array(F.lit(0)).alias("trains"))
    return term_statistics(cases, [FeatureSet("subject", 1, 2)], [(0, 0)], 1).select("term", "df", "cf")


def _members(cases: DataFrame, side: str) -> DataFrame:
    """The documents that some sample has on a side, `trains` or `tests`; the others need not reach Python."""
    return cases.where(F.exists(side, lambda place: place.isNotNull()))


def _few_tasks(df: DataFrame) -> DataFrame:
    """Each task sends its own sums, so there are no more tasks than can run at once, a few times over."""
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


class TextRun(NamedTuple):
    """A run as tasks see it: its sample and feature set, which of the shared terms it has, in order, their IDF (then a 0) and the way back (-1 for others)."""

    run_id: int
    sample: int
    feature_set: int
    terms: np.ndarray
    idf: np.ndarray
    slot: np.ndarray


class Beginnings(NamedTuple):
    """The first n words of terms: each as the number of its first n - 1 words and its last word, and the term that ends there or -1."""

    keys: pa.Array
    term: np.ndarray


class Vocabulary(NamedTuple):
    """The terms of all runs, which their caps bound, and the runs; `words` and `beginnings` (by length) find the terms in texts."""

    terms: pa.Array
    runs: list[TextRun]
    words: pa.Array
    beginnings: list[Beginnings]


def _beginnings(terms: pa.Array) -> tuple[pa.Array, list[Beginnings]]:
    """The words of the terms, and the terms' beginnings of one word, two words and so on."""
    parts = pc.split_pattern(terms, " ")
    first, lengths = parts.offsets.to_numpy()[:-1], np.diff(parts.offsets.to_numpy())
    word, words = _numbered(parts.flatten())
    number, found = np.zeros(len(terms), np.int64), []
    for n in range(1, lengths.max(initial=0) + 1):
        of = np.flatnonzero(lengths >= n)
        number[of], keys = _numbered(number[of] * len(words) + word[first[of] + n - 1])
        whole, term = of[lengths[of] == n], np.full(len(keys), -1)
        term[number[whole]] = whole
        found.append(Beginnings(keys, term))
    return words, found


def shared_vocabulary(vocab: DataFrame, runs: Sequence[tuple[int, int, int]]) -> Vocabulary:
    """Bring a vocabulary (run_id, term, idf) into the form for tasks; `runs` lists (run_id, sample, feature set)."""
    table = vocab.select("run_id", "term", "idf").toArrow().combine_chunks()
    at, terms = _numbered(_column(table, "term", pa.string()))
    of, idf = table.column("run_id").to_numpy(), table.column("idf").to_numpy()
    rows = []
    for run in runs:
        own = np.flatnonzero(of == run[0])
        slot = np.full(len(terms), -1, np.int32)
        slot[at[own]] = np.arange(len(own))
        rows.append(TextRun(*run, at[own], np.append(idf[own], 0.0), slot))
    return Vocabulary(terms, rows, *_beginnings(terms))


def _column(table: pa.Table, name: str, kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([part.cast(kind) for part in table.column(name).chunks] or [pa.array([], kind)])


def _places_in(values: pa.Array, of: pa.Array) -> np.ndarray:
    """The place of each value in `of`, or -1."""
    return pc.index_in(values, value_set=of).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _known_grams(tokens: pa.Array, sizes: pa.Array, sets: Sequence[FeatureSet], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, vocabulary place and counting feature sets of the n-grams that are terms; others are given up at their first unknown word."""
    longest = max(s.n_max for s in sets)
    names, words, doc, field = _batch_words(tokens, sizes, longest)
    known = _places_in(names, vocabulary.words)
    word, found = known[words], [(np.zeros(0, np.int64),) * 3]
    for n, beginnings in enumerate(vocabulary.beginnings[:longest], 1):
        if n == 1:
            # Each distinct word is looked up once.
            at, number = np.arange(len(words)), np.where(known < 0, -1, _places_in(pa.array(known), beginnings.keys))[words]
        else:
            going = np.flatnonzero(at < len(words) - n + 1)
            at, number = at[going], number[going]
            last = word[at + n - 1]
            going = np.flatnonzero(last >= 0)
            at, number = at[going], _places_in(pa.array(number[going] * len(vocabulary.words) + last[going]), beginnings.keys)
        going = np.flatnonzero(number >= 0)
        at, number = at[going], number[going]
        term, used_by = beginnings.term[number], _used_by(sets, n, doc, field)[at]
        used = np.flatnonzero((term >= 0) & (used_by > 0))
        found.append((doc[at[used]], term[used], used_by[used]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _weighted(batch: pa.RecordBatch, vocabulary: Vocabulary, sets: Sequence[FeatureSet]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature set: document, vocabulary place and 1 + ln(tf) of its terms in the vocabulary, by document."""
    doc, term, used_by = _known_grams(batch.column("tokens"), batch.column("sizes"), sets, vocabulary)
    doc, at, counts = _counted(doc, term, len(vocabulary.terms), used_by, len(sets))
    used = [np.flatnonzero(c) for c in counts]
    return [(doc[u], at[u], 1.0 + np.log(c[u])) for u, c in zip(used, counts)]


def _run_weights(run: TextRun, terms: tuple[np.ndarray, np.ndarray, np.ndarray], n_documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run's slot (or -1) and TF-IDF weight of each term, and what L2-normalises each document's weights."""
    doc, at, tf = terms
    slot = run.slot[at]
    weight = tf * run.idf[slot]
    squares = np.bincount(doc, weight * weight, n_documents)
    return slot, weight, np.divide(1.0, np.sqrt(squares), out=np.zeros(n_documents), where=squares > 0)


def document_weights(tokens: DataFrame, features: FeatureSet, vocab: DataFrame) -> DataFrame:
    """(ticket_id, places, weights): each document's L2-normalised TF-IDF weights, by the places of `vocab`'s terms in term order.

    `vocab` is (term, idf); its size is bounded, since every task holds it. `tokens` are the documents' `token_texts`.
    """
    ordered = vocab.select(F.lit(0).alias("run_id"), "term", "idf").orderBy("term")
    shared = tokens.sparkSession.sparkContext.broadcast(shared_vocabulary(ordered, [(0, 0, 0)]))
    schema = StructType([tokens.schema["ticket_id"], StructField("places", ArrayType(IntegerType())),
                         StructField("weights", ArrayType(DoubleType()))])

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in _slices(batches):
            terms = _weighted(batch, vocabulary, [features])
            doc = terms[0][0]
            place, weight, scale = _run_weights(vocabulary.runs[0], terms[0], batch.num_rows)
            weight = weight * scale[doc]
            order = np.lexsort((place, doc))
            ends = pa.array(np.searchsorted(doc[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("ticket_id"), pa.ListArray.from_arrays(ends, pa.array(place[order].astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(weight[order]))], schema.names)

    return tokens.select("ticket_id", "tokens", "sizes").mapInArrow(weighted, schema)


def class_sums(cases: DataFrame, sets: Sequence[FeatureSet], vocabulary: Vocabulary, labels: Sequence[str], n_samples: int) -> DataFrame:
    """(run_id, label, term, weight): each term's L2-normalised TF-IDF weights summed over a class's training documents."""
    shared = cases.sparkSession.sparkContext.broadcast(vocabulary)
    n_labels = len(labels)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        # The first row takes the terms that a run does not have.
        sums = [np.zeros((len(run.terms) + 1) * n_labels) for run in vocabulary.runs]
        for batch in _slices(batches):
            terms = _weighted(batch, vocabulary, sets)
            trains = _places(batch.column("trains"), n_samples)
            for run, total in zip(vocabulary.runs, sums):
                label = trains[:, run.sample]
                doc = terms[run.feature_set][0]
                slot, weight, scale = _run_weights(run, terms[run.feature_set], len(label))
                scale[label < 0] = 0
                total += np.bincount((slot + 1) * n_labels + np.maximum(label, 0)[doc], weight * scale[doc], len(total))
        for run, total in zip(vocabulary.runs, sums):
            rows = total.reshape(-1, n_labels)[1:]
            kept = np.flatnonzero(rows.any(axis=1))
            if len(kept):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(kept), run.run_id, np.int32)), pa.array(run.terms[kept].astype(np.int32)),
                                                  _lists(rows[kept])], ["run_id", "place", "sums"])

    parts = _few_tasks(_members(cases, "trains").select("tokens", "sizes", "trains")).mapInArrow(summed, "run_id int, place int, sums array<double>")
    total = parts.groupBy("run_id", "place").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(n_labels)]).alias("sums"))
    names = cases.sparkSession.createDataFrame(pa.table({"place": pa.array(range(len(vocabulary.terms)), pa.int32()), "term": vocabulary.terms}))
    each = F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("label"), F.col("sums").alias("weight"))).alias("s")
    return total.join(F.broadcast(names), "place").select("run_id", "term", each).where("s.weight > 0").select(
        "run_id", "s.label", "term", "s.weight")


def document_scores(cases: DataFrame, sets: Sequence[FeatureSet], vocabulary: Vocabulary, weights: DataFrame, n_samples: int) -> DataFrame:
    """(run_id, ticket_id, label_place, sums): for each run that scores a document, the sum of weights of each class.

    `weights` is (run_id, term, w) with an array of class weights a term. `cases` has `tests`, an array with a label's place
    (-1 without a label) for every sample that the document is scored in. A document without a known term has null sums.
    """
    spark = cases.sparkSession
    table = weights.select("run_id", "term", "w").toArrow()
    models = []
    for run in vocabulary.runs:
        own = table.filter(pc.equal(table.column("run_id"), run.run_id))
        w = _column(own, "w", pa.list_(pa.float64())).flatten().to_numpy()
        model = np.zeros((len(run.terms) + 1, len(w) // max(own.num_rows, 1)))  # the last row is for terms that the run does not have
        at = pc.index_in(_column(own, "term", pa.string()), value_set=vocabulary.terms).to_numpy()
        model[run.slot[at]] = w.reshape(own.num_rows, model.shape[1])
        models.append(model)
    shared = spark.sparkContext.broadcast((vocabulary, models))
    schema = StructType([StructField("run_id", IntegerType()), cases.schema["ticket_id"], StructField("label_place", IntegerType()),
                         StructField("sums", ArrayType(DoubleType()))])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, models = shared.value
        for batch in _slices(batches):
            tests = _places(batch.column("tests"), n_samples)
            terms = _weighted(batch, vocabulary, sets)
            for run, model in zip(vocabulary.runs, models):
                label = tests[:, run.sample]
                chosen = np.flatnonzero((label > -2)[terms[run.feature_set][0]])
                own = tuple(column[chosen] for column in terms[run.feature_set])
                slot, weight, scale = _run_weights(run, own, len(label))
                first = np.flatnonzero(np.diff(own[0], prepend=-1))
                sums = np.zeros((len(label), model.shape[1]))
                if len(first):
                    sums[own[0][first]] = np.add.reduceat(weight[:, None] * model[slot], first)
                sums *= scale[:, None]
                rows = np.flatnonzero(label > -2)
                place = pa.array(label[rows].astype(np.int32), mask=label[rows] < 0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), run.run_id, np.int32)), batch.column("ticket_id").take(pa.array(rows)),
                                                  place, _lists(sums[rows])], schema.names)

    return _members(cases, "tests").select("ticket_id", "tokens", "sizes", "tests").mapInArrow(scored, schema)
