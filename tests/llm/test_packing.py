"""Packed sequences against the tokenizers library; all texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchup_analytics.llm import bpe, packing

SCHEMA = "doc_id long, text string, start string, offset int"


def _docs() -> list[tuple]:
    rng = random.Random(6)
    texts = [" ".join(rng.choice("river stone tower green old".split()) for _ in range(rng.randrange(1, 90))) for _ in range(200)]
    return [(i, t, "x", i) for i, t in enumerate([*texts, None, "", "  ", "long " * 3000, "x" * 999])]


@pytest.mark.parametrize(("size", "room"), [(2048, 2048), (64, 5), (64, 2048)])
def test_each_id_lies_in_one_piece_without_padding(spark, monkeypatch, size, room):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", room)
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    docs = _docs()
    packed = packing.pack_documents(spark.createDataFrame(docs, SCHEMA), path, size)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        documents[r.doc_id].append((r.start, r))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in docs:
        want = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        pieces = [p for _, p in sorted(documents[doc_id])]
        assert [i for p in pieces for i in np.frombuffer(p.ids, "<u4")] == want
        assert all(p.doc_tokens == len(want) and p.length == len(p.ids) // 4 for p in pieces)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == size or end & (end - 1) == 0


def test_the_level_with_the_least_sum_of_squares_is_chosen():
    rng = random.Random(2)
    packer = packing.Packer(40)
    for _ in range(500):
        length = rng.randrange(1, 40)
        best = {}
        for level in [0, *np.flatnonzero(packer.levels)]:
            if level + length <= 40:
                counts = packer.levels.copy()
                counts[level] -= level > 0
                counts[level + length] += level + length < 40
                best[int(level)] = int((counts**2).sum())
        chosen = packer.best_level(length)
        assert best[chosen] == min(best.values()) and chosen == max(k for k, v in best.items() if v == best[chosen])
        list(packer.add(packing.Piece(1, 0, bytes(4 * length), length)))


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), path).collect() == []
