"""Packs tokenized documents into sequences of a fixed length, as few as it can.

Documents are tokenized and cut in parallel. Which pieces share a sequence depends on their lengths alone, so the plan
is made from the number of pieces of each length (at most `SEQUENCE_TOKENS` numbers, whatever the corpus) by bin
completion, and pieces then look up their place by their rank among pieces of equal length.

Bin completion takes the longest piece left, enumerates the fillings of the rest of its sequence that no other filling
dominates, and branches on them, least waste first. A filling is used as often as the lengths allow at once. A branch
ends when its waste proves it no better than the best plan so far; the first plan comes from best fit.

Null and empty texts consist of the end token. Repeated rows are packed as often as they occur. An empty table
gives an empty result.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, read_table, slices, stored
from queuewise.operators.ordering import exact_rank, hash_bucket

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 300_000
MOST_BRANCHES = 3_000
MOST_FILLINGS = 4
MOST_STEPS = 300  # in the search for one sequence's fillings
# How byte-level BPE with this vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space and the word after it: merges never reach beyond. U+001C to U+001F are white space to Python only.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens as bytes with their ids, and special tokens as text, from the JSON file of a byte-level BPE tokenizer."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    # The file writes each byte as a character: printable Latin-1 ones as themselves, the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): number for token, number in vocabulary.items()
            if token not in special and all(c in byte_of for c in token)}, special


class WordTokens(dict):
    """Token ids of words as little-endian 32-bit numbers; frequent words are kept, others encoded when met.

    Special tokens written out in a text count as the tokens they name, and the text on each side is encoded on its own.
    """

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int]) -> None:
        super().__init__()
        self.special = {token: struct.pack("<I", number) for token, number in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if special else lambda text: [text]
        self.encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=vocabulary,
                                        special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_WORDS:
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        # Texts and special tokens take turns.
        return b"".join(self.special[part] if k % 2 else b"".join(map(self.__getitem__, _CHUNK.findall(part)))
                        for k, part in enumerate(self.parts(text)))


_ENCODERS: dict[int, WordTokens] = {}  # one for each vocabulary, kept between the tasks of a worker


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most `sequence_tokens` tokens; only a first piece may be shorter than that."""
    vocabulary, special = byte_vocabulary(tokenizer)
    name = zlib.crc32(repr((len(vocabulary), special)).encode() + b"".join(vocabulary))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS[name] = WordTokens(shared.value, special)
        tokens = _ENCODERS[name]
        for batch in slices(batches):
            rows, sizes = [], []
            for text in batch.column("text").to_pylist():
                ids = tokens.of(text.decode()) + struct.pack("<I", END_TOKEN)
                total = len(ids) // 4
                ends = range((total - 1) % sequence_tokens + 1, total + 1, sequence_tokens)
                start = 0
                for piece, end in enumerate(ends):
                    own = ids[4 * start:4 * end]
                    rows.append((piece, start, end - start, zlib.crc32(own), own if keep_ids else None))
                    start = end
                sizes.append(len(ends))
            at = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at),
                 *[pa.array(c, t) for c, t in zip(columns, [pa.int32()] + [pa.int64()] * 3 + [pa.binary()], strict=True)]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    texts = as_bytes(docs, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    pieces = texts.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


Plan = list[tuple[tuple[int, ...], int]]  # lengths that share a sequence, and how many sequences are filled so


def best_fit(left: np.ndarray, room: int) -> Plan:
    """Longest pieces first, each into the fullest open sequences that take it."""
    open_by_room: dict[int, dict[tuple[int, ...], int]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        number = int(left[length])
        while number:
            fitting = [r for r in open_by_room if r >= length]
            if not fitting:
                each = min(room // length, number)
                for size, times in ((each, number // each), (number % each, 1)):
                    if size:
                        group = open_by_room.setdefault(room - size * length, {})
                        group[(length,) * size] = group.get((length,) * size, 0) + times
                break
            tightest = min(fitting)
            filling, times = open_by_room[tightest].popitem()
            if not open_by_room[tightest]:
                del open_by_room[tightest]
            used = min(times, number)
            if times > used:
                open_by_room.setdefault(tightest, {})[filling] = times - used
            group = open_by_room.setdefault(tightest - length, {})
            group[(*filling, length)] = group.get((*filling, length), 0) + used
            number -= used
    return [(filling, times) for group in open_by_room.values() for filling, times in group.items()]


def _fits_into(items: tuple[int, ...], places: tuple[int, ...]) -> bool:
    """Whether the items can be dealt out to the places, each place holding a sum up to its size."""
    if not items:
        return True
    return any(items[0] <= size and _fits_into(items[1:], (*places[:k], size - items[0], *places[k + 1:]))
               for k, size in enumerate(places))


def fillings(left: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill `room` from the lengths left, least waste first.

    One filling dominates another if the other's pieces fit into its pieces' places: any plan with the dominated one
    turns into one with the other, no longer, by an exchange.
    """
    found: list[tuple[int, ...]] = []
    lengths = np.flatnonzero(left[:room + 1])[::-1].tolist()
    steps = 0

    def extend(chosen: tuple[int, ...], first: int, space: int) -> None:
        nonlocal steps
        steps += 1
        grown = False
        for k in range(first, len(lengths)):
            length = lengths[k]
            if steps > MOST_STEPS and found or sum(map(sum, found)) == MOST_FILLINGS * room:
                return
            if length <= space and chosen.count(length) < left[length]:
                grown = True
                extend((*chosen, length), k, space - length)
        if not grown:
            found.append(chosen)
            if len(found) > MOST_FILLINGS:
                found.sort(key=lambda f: (-sum(f), len(f)))
                found.pop()

    if room in lengths[:1]:
        return [(room,)]
    extend((), 0, room)
    found.sort(key=lambda f: (-sum(f), len(f)))
    return [f for k, f in enumerate(found) if not any(len(f) < 8 and _fits_into(f, g) for g in found[:k])]


def plan_sequences(numbers: np.ndarray, room: int = SEQUENCE_TOKENS) -> Plan:
    """How to pack `numbers[k]` pieces of each length k into as few sequences of `room` tokens as the search finds."""
    size = np.arange(len(numbers))
    tokens = int((numbers * size).sum())
    least = max(-(-tokens // room), int(numbers[size > room // 2].sum()))
    best = best_fit(numbers, room)
    fewest = sum(times for _, times in best)
    spare = fewest * room - tokens  # a plan with this waste or more is no better
    stack: list[tuple[np.ndarray, int, tuple]] = [(numbers, 0, ())]  # pieces left, waste so far, fillings so far
    branches = 0
    while stack and fewest > least and branches < MOST_BRANCHES:
        left, waste, path = stack.pop()
        branches += 1
        if waste > spare - room:
            continue
        there = np.flatnonzero(left)
        if not len(there):
            plan = []
            while path:
                path, filling, times = path
                plan.append((filling, times))
            best, fewest = plan, sum(times for _, times in plan)
            spare = fewest * room - tokens
            continue
        longest = int(there[-1])
        rest = left.copy()
        rest[longest] -= 1
        for filling in reversed(fillings(rest, room - longest)):
            whole = (longest, *filling)
            lengths, often = np.unique(whole, return_counts=True)
            times = int((left[lengths] // often).min())
            after = left.copy()
            after[lengths] -= times * often
            stack.append((after, waste + times * (room - sum(whole)), (path, whole, times)))
    return best


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` (1 to `room`)."""
    numbers = np.zeros(room + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        numbers[length] = number
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequences = np.zeros(room + 1, np.int64), 0
    for filling, times in plan_sequences(numbers, room):
        offset = 0
        for length in filling:
            slots.setdefault(length, []).append((int(taken[length]), sequences, offset))
            taken[length] += times
            offset += length
        sequences += times
    table = np.array([(length << 40 | rank, rank, first, offset) for length in sorted(slots)
                      for rank, first, offset in slots[length]], np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, rank, first, offset = shared.value.T
            own = batch.column("__rank").to_numpy() - 1
            at = np.searchsorted(key, (batch.column("length").to_numpy() << 40) | own, "right") - 1
            columns = [c for c in batch.schema.names if c != "__rank"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], pa.array(first[at] + own - rank[at]),
                                              pa.array(offset[at])], [*columns, "sequence_id", "offset"])

    order = F.xxhash64("doc_id", "piece")
    ranked = exact_rank(pieces, ["length"], hash_bucket(order), [order], "__rank")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(placed, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence, and with its token ids if `keep_ids`.

    `tokenizer` is the JSON file of a byte-level BPE tokenizer; by default `TOKENIZER_FILE` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(stored(token_pieces(docs, tokenizer, id_column, text_column, sequence_tokens, keep_ids)), sequence_tokens)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
