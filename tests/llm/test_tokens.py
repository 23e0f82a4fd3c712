"""Token ids, files, counts and packing against the tokenizer libraries themselves."""

import bisect
import random
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from hotgrid.jobs import run_dir
from hotgrid.llm import packing, token_files
from hotgrid.llm.piece_codec import decode, decode_all, decode_texts, encode_texts, piece_encoder, stream_ids
from hotgrid.llm.pieces import piece_model
from hotgrid.llm.prefix_counts import count_tokens, longest_prefix, prefix_counter
from hotgrid.llm.texts import tokenizer_file
from hotgrid.llm.token_ids import word_encoder

PARTS = [" ", "  ", "\n", "\t", " ", "　", "a", "The", "ing", "12", "é", "'s", "!!", "\x1c", "\r", "語", "😀", "<s>",
         "<0x0A>", "<|endoftext|>", "----", "\x00", "tion"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.choice((0, 3, 12, 400)))) for _ in range(1500)]


def _byte_ids(text):
    return word_encoder(tokenizer_file("byte_bpe_50k.json")).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_ids_equal_whole_text_ids(texts):
    encoder = word_encoder(tokenizer_file("byte_bpe_50k.json"))
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _byte_ids(text)


def test_pieces_equal_the_library_and_decode(texts):
    model_file = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    encoder, counter = piece_encoder(model_file), prefix_counter(model_file)
    for i, text in enumerate(texts):
        ids = library.encode(text)
        assert encoder.encode(text) == ids and counter.count(text) == len(ids)
        assert decode(counter._model, ids) == text
        if i % 50 == 0:
            whole = "▁" + text.replace(" ", "▁") if text else ""
            assert [x for run in stream_ids(counter._model, whole) for x in run] == ids
            counts = counter.prefixes(text)
            assert counts.tolist() == [len(library.encode(text[:n])) for n in range(len(text) + 1)]
            assert longest_prefix(counts, 5) == max(n for n, c in enumerate(counts) if c <= 5)


def test_texts_are_coded_together_as_one_by_one(texts):
    model_file = tokenizer_file("piece_bpe_32k.model")
    encoder, model = piece_encoder(model_file), piece_model(model_file)
    some = [None, "", *texts[:200], None]
    ids = encoder.encode_all(some)
    assert ids.to_pylist() == [encoder.encode(t) for t in some]
    # Null rows, a character cut after its first byte and a slice of a longer array, made up for the test.
    rows = pa.array([[5], None, [model.bytes[0xE8]], [], *ids.to_pylist(), None], pa.list_(pa.int32()))[1:]
    spelled = pa.array(model.spelled, pa.large_binary())
    assert decode_all(spelled, rows).to_pylist() == [decode(model, r or ()) for r in rows.to_pylist()]
    assert decode_all(spelled, rows[:1]).to_pylist() == [""] and len(decode_all(spelled, rows[:0])) == 0


def test_counts_and_codec_on_odd_rows(odd_docs, no_docs):
    model_file = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    want = Counter((r.doc_id, len(library.encode(r.text or ""))) for r in odd_docs.collect())
    rows = count_tokens(odd_docs, model_file).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == want
    assert [r.limit_chars for r in rows if r.doc_id == 6][0] < 160_000 and sum(r.over_limit for r in rows) == 1
    coded = decode_texts(encode_texts(odd_docs, model_file), model_file).collect()
    assert Counter((r.doc_id, r.text) for r in coded) == Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert count_tokens(no_docs, model_file).count() == 0


def test_token_files_round_trip_and_random_access(spark, odd_docs, no_docs):
    folder = run_dir(spark, "test-files")
    index = token_files.write_token_files(odd_docs, folder, tokenizer_file("byte_bpe_50k.json"), files=3)
    rows = token_files.read_token_files(index, folder).collect()
    want = Counter((r.doc_id, np.array([*_byte_ids(r.text), 2], "<u4").tobytes()) for r in odd_docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == want
    one = token_files.read_token_files(index.where("doc_id = 5"), folder).collect()
    assert len(one) == 1 and bytes(one[0].ids) in {ids for doc, ids in want if doc == 5}
    folder = run_dir(spark, "test-files")
    assert token_files.write_token_files(no_docs, folder, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_damaged_frame_is_noticed():
    sink = pa.BufferOutputStream()
    writer = token_files.FrameWriter(sink)
    for data in (b"first" * 9, b"second" * 9):
        writer.add(data)
    writer.finish()
    raw = sink.getvalue().to_pybytes()
    reader = token_files.FrameReader(pa.BufferReader(raw))
    assert len(reader) == 2 and reader.frame(1) == b"second" * 9
    damaged = bytearray(raw)
    damaged[-10] ^= 1  # in the checksum of the last frame
    with pytest.raises(ValueError):
        token_files.FrameReader(pa.BufferReader(bytes(damaged))).frame(1)


def test_packing_uses_every_piece_once_without_gaps(spark, odd_docs, no_docs):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.cut_documents(odd_docs, vocabulary, capacity=64)
    rows = packing.pack_pieces(pieces, run_dir(spark, f"test-{uuid.uuid4().hex}"), capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len(_byte_ids(r.text)) + 1 for r in odd_docs.collect())
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and (r.length == 64 or r.piece == 0)
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_pieces(packing.cut_documents(no_docs, vocabulary), run_dir(spark, "test-none")).count() == 0


def test_plan_is_near_the_least_number_of_sequences():
    counts = np.random.default_rng(1).integers(0, 50, 257)
    counts[0] = 0
    plan = packing.plan_sequences(counts, 256)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] += times
    assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
    least = max(-(-int((counts * np.arange(257)).sum()) // 256), int(counts[129:].sum()))
    assert sum(times for _, times in plan) <= 1.05 * least


def test_plan_needs_no_more_sequences_than_best_fit():
    for seed in range(40):
        rng = np.random.default_rng(seed)
        lengths = np.clip(rng.lognormal(rng.uniform(3, 6), 1, rng.integers(50, 3000)), 1, 1024).astype(int)
        plan = packing.plan_sequences(np.bincount(lengths, minlength=1025), 1024)
        room = []
        for n in sorted(lengths.tolist(), reverse=True):
            at = bisect.bisect_left(room, n)
            bisect.insort(room, (room.pop(at) if at < len(room) else 1024) - n)
        assert sum(times for _, times in plan) <= len(room)
