"""Packing: token ids, sequences without gaps or losses, and plans against the best possible."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from queuewise.llm.packing import TOKENIZER_FILE, best_fit, pack_documents, plan_sequences


def histogram(lengths, room):
    return np.bincount(lengths, minlength=room + 1)


def test_plan_uses_every_piece_once_and_never_more_than_best_fit():
    rng = random.Random(8)
    for _ in range(40):
        room = rng.choice([10, 30, 100])
        numbers = histogram([rng.randint(1, room) for _ in range(rng.randint(1, 300))], room)
        plan = plan_sequences(numbers, room)
        used = np.zeros(room + 1, int)
        for filling, times in plan:
            assert sum(filling) <= room
            np.add.at(used, list(filling), times)
        assert (used == numbers).all()
        assert sum(t for _, t in plan) <= sum(t for _, t in best_fit(numbers, room))


def test_bin_completion_beats_best_fit():
    numbers = histogram([6, 5, 5, 4, 3, 3, 2, 2] * 3 + [7, 3], 10)
    assert sum(t for _, t in plan_sequences(numbers, 10)) == -(-int((numbers * np.arange(11)).sum()) // 10)


def test_documents_come_back_from_their_sequences(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(9)
    marks = ["a", "Über", "can't", "  ", "\n", " ", "\x1c", "!?", "12", "　", "日本", "'s", "\t", "🙂", " ", "<|endoftext|>"]
    texts = ["".join(rng.choices(marks, k=rng.randint(0, 60))) for _ in range(150)] + ["long text! " * 900, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, path, keep_ids=True).collect()
    for number, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == number), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert all(r.length == 1024 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(odd_docs, path).select("doc_id").distinct().count() == 8
    assert pack_documents(odd_docs.limit(0), path).count() == 0
