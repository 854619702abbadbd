"""Near-duplicate documents by SimHash, searched with a hierarchical index in Gray order.

A fingerprint has a bit set where more than half of the document's shingle hashes have it. Different fingerprints
are sorted by their rank in the Gray code, where neighbours share most bits, and cut into leaves. A leaf, and every
group of neighbours within it, is described by the bits that all its members share (a mask and a pattern). Going
down from the top, a search adds up the bits in which the query differs from what each group shares beyond the group
above it, and drops the whole group once that exceeds the radius. The top of the index has one entry for each leaf and
routes fingerprints to leaves; below it, each leaf is searched in a task of its own.

Only different fingerprints are compared. Within radius 2 a fingerprint has at most 2080 others, so links grow with
the number of fingerprints even where a third of all documents are near copies.

Null and empty texts have fingerprint zero and link like any other. Repeated rows share their component. A null id
never names a component unless the component has no other id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.components import connected_components
from queuewise.llm.texts import as_bytes, read_table, slices, stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
LEAF_SIZE = 100_000
MOST_LEAVES = 20_000  # so that the top of the index always fits every task; beyond it leaves grow
FANOUT = 16
QUERIES_AT_ONCE = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the XXH64 hashes of all shingles, repeats included; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    # How often each byte value occurs at each of the eight places gives the number of set bits at every place.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    often = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    most = (2 * (often @ bits) > len(hashes)).ravel()
    return int.from_bytes(np.packbits(most, bitorder="little").tobytes(), "little")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _shared_bits(patterns: np.ndarray, masks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Mask and pattern of the bits that all entries of each run of `size` share."""
    starts = np.arange(0, len(patterns), size)
    both, some = np.bitwise_and.reduceat(patterns, starts), np.bitwise_or.reduceat(patterns, starts)
    mask = np.bitwise_and.reduceat(masks, starts) & ~(both ^ some)
    return both & mask, mask


class GrayIndex:
    """Levels of (pattern, mask) over entries in Gray order; an entry may itself stand for a group."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None) -> None:
        full = np.full(len(patterns), ~np.uint64(0)) if masks is None else masks
        self.levels = [(patterns, full)]
        while len(self.levels[-1][0]) > FANOUT:
            self.levels.append(_shared_bits(*self.levels[-1], FANOUT))
        self.levels.reverse()

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (place of the query, place of the entry) that differ in at most `radius` shared bits."""
        for first in range(0, len(queries), QUERIES_AT_ONCE):
            part = queries[first:first + QUERIES_AT_ONCE]
            top = len(self.levels[0][0])
            query, node = np.repeat(np.arange(len(part)), top), np.tile(np.arange(top), len(part))
            differing, above = np.zeros(len(query), np.uint8), np.zeros(len(query), np.uint64)
            for depth, (patterns, masks) in enumerate(self.levels):
                if depth:
                    query, differing, above = (np.repeat(x, FANOUT) for x in (query, differing, above))
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    if (node[-FANOUT:] >= len(patterns)).any() or (node >= len(patterns)).any():
                        real = node < len(patterns)
                        query, node, differing, above = query[real], node[real], differing[real], above[real]
                mask = masks[node]
                differing = differing + np.bitwise_count((part[query] ^ patterns[node]) & mask & ~above)
                near = differing <= radius
                query, node, differing, above = query[near], node[near], differing[near], mask[near]
            yield query + first, node


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair in a forest where every entry points to a smaller one or itself."""
    while True:
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_fingerprints(codes: DataFrame, radius: int = RADIUS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links (a, b) that connect all of the different `code`s (64 bits as long) within `radius` bits of each other.

    Of the links found within a leaf only as many are returned as keep its fingerprints connected.
    """
    number = codes.count()
    leaves = max(1, min(MOST_LEAVES, -(-number // leaf_size)))
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        codes = codes.withColumn("rank", rank)
        rank = F.col("rank")
    unsigned = F.col("rank").bitwiseXOR(F.lit(-(1 << 63)))
    dealt = stored(codes.select("code", unsigned.alias("rank")).repartitionByRange(leaves, "rank")
                   .select("code", F.spark_partition_id().alias("part")))
    top = dealt.groupBy("part").agg(F.expr("bit_and(code)").alias("every"), F.expr("bit_or(code)").alias("some"),
                                    F.count("*").alias("size")).toPandas()
    if top.empty:
        return dealt.select(F.col("code").alias("a"), F.col("code").alias("b"))
    # Neighbouring parts make a leaf together, so that leaves have their size however finely Spark deals out the rows.
    top = top.sort_values("part")
    before = (top["size"].cumsum() - top["size"]) // -(-number // leaves)
    starts = np.flatnonzero(before.diff().fillna(1))
    leaf_of = np.zeros(int(top["part"].max()) + 1, np.int32)
    leaf_of[top["part"]] = np.searchsorted(starts, np.arange(len(top)), "right") - 1
    every = np.bitwise_and.reduceat(top["every"].to_numpy(np.int64).view(np.uint64), starts)
    some = np.bitwise_or.reduceat(top["some"].to_numpy(np.int64).view(np.uint64), starts)
    mask = ~(every ^ some)
    upper = GrayIndex(every & mask, mask)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch.column("code").to_numpy(zero_copy_only=False)
            home = leaf_of[batch.column("part").to_numpy(zero_copy_only=False)]
            for query, node in upper.search(code.view(np.uint64), radius):
                later = node >= home[query]  # of two leaves, the later one compares
                query, node = query[later], node[later]
                yield pa.RecordBatch.from_arrays([pa.array(code[query]), pa.array(node.astype(np.int32)),
                                                  pa.array(node == home[query])], ["code", "leaf", "member"])

    def compared(part: pd.DataFrame) -> pd.DataFrame:
        codes = part["code"].to_numpy(np.int64).view(np.uint64)
        own = part["member"].to_numpy(bool)
        codes = np.concatenate([codes[own][np.argsort(gray_rank(codes[own]))], codes[~own]])
        parent = np.arange(len(codes))
        for query, node in GrayIndex(codes[:own.sum()]).search(codes, radius):
            _merge(parent, query, node)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        linked = parent != np.arange(len(codes))
        return pd.DataFrame({"a": codes[linked].view(np.int64), "b": codes[parent[linked]].view(np.int64)})

    probes = dealt.mapInArrow(routed, "code long, leaf int, member boolean")
    return probes.groupBy("leaf").applyInPandas(compared, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document; a component is named by its smallest document id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    texts = as_bytes(docs, id_column, text_column)
    prints = stored(texts.mapInArrow(hashed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, code long"))
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("least")))
    groups = connected_components(link_fingerprints(codes.select("code"), radius))
    placed = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    members = placed.join(named, "component").select("code", "component_id")
    return prints.join(members, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
