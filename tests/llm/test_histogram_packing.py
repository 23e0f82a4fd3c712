"""Packing with cuts: every token in one place, no gaps, no padding that a better plan would save."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from hotgrid.jobs import run_dir
from hotgrid.llm import histogram_packing as packing
from hotgrid.llm.texts import read_documents, tokenizer_file
from hotgrid.llm.token_ids import word_encoder


def check_sequences(places, capacity):
    """``places`` are (sequence, offset, length); returns the padding."""
    sequences = defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
        padding += 0 if end & (end - 1) == 0 else capacity - end
    return padding


@pytest.mark.parametrize("case", ["mixed", "one", "equal", "long", "short"])
def test_plan_places_every_token_once(case):
    counts = {"mixed": np.random.default_rng(1).integers(0, 30, 129), "one": np.eye(129, dtype=int)[77],
              "equal": np.eye(129, dtype=int)[90] * 1000, "long": np.eye(129, dtype=int)[128] * 3,
              "short": np.eye(129, dtype=int)[1] * 1001}[case]
    counts[0] = 0
    plan = packing.plan_packs(counts, 128)
    length = np.repeat(np.arange(129), counts)
    rank = np.concatenate([np.arange(n) for n in counts])
    covered, places = Counter(), []
    for piece, start, taken, sequence, offset in packing.find_places(plan, length, rank):
        covered.update(dict(zip(piece.tolist(), taken.tolist())))
        places += zip(sequence.tolist(), offset.tolist(), taken.tolist())
    assert [covered[i] for i in range(len(length))] == length.tolist()
    assert check_sequences(places, 128) == 0


def _ids(text):
    return np.frombuffer(word_encoder(tokenizer_file("byte_bpe_50k.json")).encode(text), "<u4").tolist() + [0]


@pytest.mark.parametrize("broadcast_ranks", [0, 1000])
def test_parts_hold_the_ids_of_their_document(spark, odd_docs, broadcast_ranks):
    pieces = packing.encode_pieces(odd_docs, tokenizer_file("byte_bpe_50k.json"), capacity=64)
    rows = packing.pack_shortest_first(pieces, run_dir(spark, "test-tight"), capacity=64, broadcast_ranks=broadcast_ranks).collect()
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 64) == 0
    found = defaultdict(list)
    for r in rows:
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        found[r.doc_id].append((r.start, own, r.doc_tokens))
    for r in odd_docs.where("doc_id > 0").collect():  # document 0 is there twice
        parts = sorted(found[r.doc_id])
        assert sum([own for _, own, _ in parts], []) == _ids(r.text)
        assert [start for start, _, _ in parts] == np.cumsum([0, *(len(own) for _, own, _ in parts)])[:-1].tolist()
        assert {tokens for *_, tokens in parts} == {len(_ids(r.text))}
    assert sum(len(own) for _, own, _ in found[0]) == 2 * len(_ids("the quick brown fox jumps over the lazy dog"))


def test_all_documents_and_none(spark, data_root, no_docs):
    tables = os.path.join(data_root, "sf0.001")
    rows = packing.tightly_packed_documents(spark, tables).collect()
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 1024) == 0
    ids = {r.doc_id: _ids(r.text) for r in read_documents(spark, tables).collect()}
    for r in rows:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    nothing = packing.encode_pieces(no_docs, tokenizer_file("byte_bpe_50k.json"))
    assert packing.pack_shortest_first(nothing, run_dir(spark, "test-tight")).count() == 0
