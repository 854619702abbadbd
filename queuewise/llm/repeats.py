"""Substring deduplication: removes passages of `WINDOW` words or more that also occur elsewhere.

The passages are the deep internal nodes of a suffix tree over the words of all documents: nodes at least `WINDOW` words
deep that two or more suffixes pass through. The tree is built in parts, by variable-length prefixes:

1. A suffix's prefix ends with the `PREFIX`-word sequence of smallest hash among its first `WINDOW` words, its anchor.
   Suffixes that share `WINDOW` words thus share their prefix, and neighbouring suffixes mostly share their anchor, so
   their text is sent once for all of them.
2. Count the anchors of all documents. One that occurs once leads to no repeat; its suffixes go no further.
3. Pack the subtrees of the other anchors into groups that fit a task's memory. Each task sorts its suffixes, takes the
   internal nodes from the lengths that neighbours in this order share, and returns the longest repeat at every place.
4. Where an anchor is too frequent for any group, prefixes grow to the whole window: they are then nodes themselves,
   whose leaves are counted by a shuffle that combines equal ones first.

Subtrees compare the words themselves; hashes only choose their group, and stand for windows in step 4. Windows are judged
on the input, so both copies of a passage go. Null and empty texts have no words. Repeated rows repeat each other. Texts
may have any length: a subtree ends twice the window deep, and longer repeats come out as overlapping ones. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, index_words, read_table, row_key, slices, written

WINDOW = 35
PREFIX = 8
GROUP_PLACES = 30_000  # places of anchors in one group of subtrees; each brings a run of up to `WINDOW` suffixes or so
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text so far needed."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < size:
            length = 1 << size.bit_length()
            cls.up, cls.down = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(length - 1, base, np.uint64)]),
                                           dtype=np.uint64) for base in (_BASE, _INVERSE))
        return cls.up[:size], cls.down[:size]


def sequence_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive codes."""
    up, down = _Powers.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * down[:len(codes) - size + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` consecutive values."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:]) if size > reach else values


def _word_codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _prefixes(codes: np.ndarray, window: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all prefix-length sequences, and the one that each window belongs to."""
    hashes = sequence_hashes(codes, prefix)
    return hashes, sliding_minimum(hashes, window - prefix + 1)


def _prefix_counts(texts: DataFrame, window: int, prefix: int) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, often, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                sizes.append(0)
                if len(words) >= window:
                    hashes, own = _prefixes(_word_codes(words), window, prefix)
                    own = np.unique(own[np.concatenate([[True], own[1:] != own[:-1]])])
                    hashes.sort()
                    found.append(own)
                    often.append(np.searchsorted(hashes, own, "right") - np.searchsorted(hashes, own))
                    sizes[-1] = len(own)
            keys = np.repeat(batch.column("key").to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(keys),
                                              pa.array(np.concatenate(often).astype(np.int32))], ["prefix", "key", "n"])

    return texts.select("key", "text").mapInArrow(counted, "prefix long, key long, n int")


def _runs(change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs, where `change` marks the first element of each."""
    starts = np.flatnonzero(change)
    return starts, np.append(starts[1:], len(change))[:len(starts)]


_RUNS = pa.schema([("group", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("words", pa.binary())])
_NODES = pa.schema([("key", pa.int64()), ("first", pa.int32()), ("node", pa.int64())])


def _runs_with(batch: pa.RecordBatch, window: int, prefix: int) -> Iterator[tuple]:
    """(key, words, codes, anchors, starts, ends) of each text: its runs of suffixes with one of the wanted anchors."""
    for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "anchors")), strict=True):
        words = text.split()
        codes = _word_codes(words)
        _, own = _prefixes(codes, window, prefix)
        starts, ends = _runs(np.concatenate([[True], own[1:] != own[:-1]]))
        there = np.isin(own[starts], np.array(wanted, np.int64).view(np.uint64))
        yield key, words, codes, own[starts[there]], starts[there], ends[there]


def _suffix_runs(texts: DataFrame, window: int, prefix: int, groups: int) -> DataFrame:
    """Runs of neighbouring suffixes with one anchor: their group, place, and words up to the end of the last window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            group, keys, places, texts = [], [], [], []
            for key, words, _, anchors, starts, ends in _runs_with(batch, window, prefix):
                group.append(anchors % np.uint64(groups))
                keys += [key] * len(starts)
                places.append(starts)
                texts += [b" ".join(words[s:e]) for s, e in zip(starts.tolist(), (ends + window - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(group).astype(np.int64)), pa.array(keys, pa.int64()),
                                              pa.array(np.concatenate(places).astype(np.int32)), pa.array(texts, pa.binary())],
                                             schema=_RUNS)

    return texts.mapInArrow(cut, "group long, key long, start int, words binary")


def _whole_windows(texts: DataFrame, window: int, prefix: int) -> DataFrame:
    """The place and node of each suffix with one of the wanted anchors, where prefixes have grown to the whole window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            parts = []
            for key, _, codes, _, starts, ends in _runs_with(batch, window, prefix):
                inside = np.zeros(len(codes) + 1, np.int64)
                np.add.at(inside, starts, 1)
                np.add.at(inside, ends, -1)
                first = np.flatnonzero(np.cumsum(inside))
                parts.append((np.full(len(first), key), first.astype(np.int32),
                              sequence_hashes(codes, window)[first].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], schema=_NODES)

    return texts.mapInArrow(cut, "key long, first int, node long")


def longest_repeats(text: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of `text` the depth of its deepest internal node in the suffix tree of all of them.

    Suffixes are sorted by their first 1, 2, 4 ... words until `depth` is reached; nodes may lie up to twice as deep. The
    last number of `text` must occur nowhere else in it.
    """
    ranks, order = [text], np.argsort(text)
    while (size := 1 << (len(ranks) - 1)) < depth:
        pairs = ranks[-1] * (int(ranks[-1].max()) + 1)
        pairs[:-size] += ranks[-1][size:]
        order = np.argsort(pairs)
        pairs = pairs[order]
        rank = np.zeros(len(text), np.int64)
        rank[order[1:]] = np.cumsum(pairs[1:] != pairs[:-1])
        ranks.append(rank)
    one, other = order[:-1], order[1:]
    shared = np.zeros(len(one), np.int64)
    for level in reversed(range(len(ranks))):
        shared += (ranks[level][one + shared] == ranks[level][other + shared]).astype(np.int64) << level
    deepest = np.zeros(len(text), np.int64)
    deepest[one] = shared
    deepest[other] = np.maximum(deepest[other], shared)
    return deepest


def _subtree_repeats(runs: pa.Table, window: int) -> pa.Table:
    """(key, first, end): the words of a group's runs that lie in repeats of `window` words or more."""
    runs = runs.combine_chunks()
    _, places, bounds = index_words([text.split() for text in runs.column("words").to_pylist()])
    count = len(bounds) - 1
    # Every run ends with a number of its own, so no repeat reaches past it.
    text = np.insert(places + count, bounds[1:], np.arange(count))
    deepest = longest_repeats(text, window)
    first = np.flatnonzero(deepest >= window)
    end = np.maximum.accumulate(first + deepest[first])
    starts, ends = _runs(np.concatenate([[True], first[1:] > end[:-1]])[:len(first)])
    first, end = first[starts], end[ends - 1]
    offsets = bounds[:-1] + np.arange(count)
    run = np.searchsorted(offsets, first, "right") - 1
    shift = runs.column("start").to_numpy()[run] - offsets[run]
    return pa.table({"key": runs.column("key").to_numpy()[run], "first": (first + shift).astype(np.int32),
                     "end": (end + shift).astype(np.int32)})


def repeated_spans(texts: DataFrame, window: int = WINDOW, prefix: int = PREFIX,
                   group_places: int = GROUP_PLACES) -> DataFrame:
    """(key, first, end): spans of words that repeated windows cover, for texts with `key` and `text` as bytes."""
    places = written(_prefix_counts(texts, window, prefix), "prefixes")
    shared = places.groupBy("prefix").agg(F.sum("n").alias("n"), F.count("*").alias("keys")).where("n > 1")
    sizes = shared.agg(F.sum("n"), F.max("n")).first()
    groups = max(1, -(-(sizes[0] or 0) // group_places))

    def with_anchors(chosen: DataFrame) -> DataFrame:
        wanted = places.join(chosen.select("prefix"), "prefix").groupBy("key").agg(F.collect_list("prefix").alias("anchors"))
        return texts.join(wanted, "key").select("key", "text", "anchors")

    def in_groups(chosen: DataFrame) -> DataFrame:
        return _suffix_runs(with_anchors(chosen), window, prefix, groups).groupBy("group").applyInArrow(
            lambda runs: _subtree_repeats(runs, window), "key long, first int, end int")

    if (sizes[1] or 0) <= group_places:
        return in_groups(shared)
    nodes = _whole_windows(with_anchors(shared.where(F.col("n") > group_places)), window, prefix)
    repeated = nodes.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    grown = nodes.join(repeated, "node").select("key", "first", (F.col("first") + window).alias("end"))
    return in_groups(shared.where(F.col("n") <= group_places)).unionByName(grown)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW,
                   carry: Sequence[str] = (), keep_layout: bool = False, group_places: int = GROUP_PLACES) -> DataFrame:
    """Every document without its repeated passages: `n_words`, `n_removed` and the kept `text`.

    Kept words are joined by one space; with `keep_layout` a text that loses nothing stays as it is. `carry` names
    other columns to return.
    """
    carried: dict[str, Column] = {f"carried_{k}": F.col(c) for k, c in enumerate(carry)}
    texts = as_bytes(docs, id_column, text_column, key=row_key(id_column, text_column), **carried).repartition("key")
    spans = repeated_spans(texts, window, group_places=group_places)
    by_key = spans.groupBy("key").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))

    others = list(carried)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, firsts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "firsts", "ends")), strict=True):
                words = text.split()
                counts.append(len(words))
                gone = 0
                if firsts:
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, firsts, 1)
                    np.add.at(cover, ends, -1)
                    left = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                    gone = len(words) - len(left)
                    words = [words[k] for k in left]
                removed.append(gone)
                kept.append(text if keep_layout and not gone else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), *[batch.column(c) for c in others]],
                ["doc_id", "n_words", "n_removed", "text", *others])

    joined = texts.join(by_key, "key", "left")
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
    result = joined.select("doc_id", "text", "firsts", "ends", *carried).mapInArrow(
        cut, ", ".join([f"doc_id {kinds['doc_id']}", "n_words long", "n_removed long", "text string",
                        *[f"{c} {kinds[c]}" for c in carried]]))
    return result.select("doc_id", "n_words", "n_removed", "text",
                         *[F.col(c).alias(name) for c, name in zip(carried, carry, strict=True)])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What substring deduplication removes from the whole documents table, and a digest of what it keeps."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
