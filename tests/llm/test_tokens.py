"""Packing and token files against direct encoding with the tokenizers library."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpuslens.llm import packing, token_files


@pytest.fixture(scope="module")
def expected(odd_docs):
    encoder = Tokenizer.from_file(packing.default_tokenizer())
    return sorted(((r.doc_id, encoder.encode(r.text or "", add_special_tokens=False).ids) for r in odd_docs.collect()),
                  key=lambda x: (x[0] is not None, x[0] or 0))


def test_every_id_is_packed_once(odd_docs, expected):
    pieces = packing.pack(odd_docs, packing.default_tokenizer(), capacity=64).collect()
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(len(ids) + 1 for _, ids in expected)
    assert len(sequences) * 64 < 1.05 * total + 3 * 64
    found = defaultdict(set)
    for p in pieces:
        found[p.doc_id].add((p.start, tuple(np.frombuffer(p.ids, "<u4").tolist())))
    for doc_id, ids in expected:
        assert [i for _, piece in sorted(found[doc_id]) for i in piece][:len(ids) + 1] == [*ids, 1]


def test_token_files_round_trip(spark, odd_docs, expected, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path), packing.default_tokenizer(), block_ids=100)
    found = sorted(token_files.read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [i for i, _ in expected]
    start = 0
    for row, (_, ids) in zip(found, expected, strict=True):
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    assert sorted(zlib.crc32(r.ids) for r in found) == sorted(zlib.crc32(np.array([*ids, 2], "<u4").tobytes()) for _, ids in expected)


def test_empty_tables(spark, odd_docs, tmp_path):
    none = odd_docs.limit(0)
    assert packing.pack(none, packing.default_tokenizer()).count() == 0
    token_files.write_token_files(none, str(tmp_path), packing.default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 1], [0, 7, 0, 1], [2 ** i for i in range(30)], [*range(1, 3000)]])
def test_code_is_complete_limited_and_decodes(counts):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts)
    used = lengths[lengths > 0].astype(float)
    assert lengths.max() <= token_files.MAX_BITS and (len(used) == 1 or np.sum(0.5 ** used) == 1)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), 5000).astype(np.uint32)
    payload, checkpoints = token_files.encode(ids, lengths, token_files.code_words(lengths))
    table = token_files.decoding_table(lengths)
    assert (token_files.decode([payload, payload], [checkpoints] * 2, np.array([5000, 5000]), table) == np.tile(ids, 2)).all()


def test_code_is_as_short_as_huffman():
    import heapq

    counts = np.random.default_rng(2).integers(1, 50, 200)
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    assert int((counts * token_files.code_lengths(counts)).sum()) == cost
