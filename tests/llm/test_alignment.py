"""Token alignment against a plain version that calls both libraries on whole texts."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from hotgrid.jobs import run_dir
from hotgrid.llm import alignment
from hotgrid.llm.texts import read_documents, tokenizer_file
from hotgrid.llm.token_ids import _byte_characters

PARTS = [" ", "  ", "\n", "\t", "　", "a", "The", "ing", "12", "é", "'s", "!!", "\x1c", "\r", "語", "😀", "<s>", "<0x0A>",
         "<|endoftext|>", "----", "\x00", "tion", "tokenization", " unbelievable"]


def _files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def expected(rows):
    """The digest columns of every ``(key, text)``, worked out token by token."""
    byte_file, piece_file = _files()
    library_a, library_b = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    library_a.encode_special_tokens = True
    byte_of = {c: b for b, c in _byte_characters().items()}

    def spelled(i):
        return bytes([int(library_b.id_to_piece(i)[3:5], 16)]) if library_b.is_byte(i) else (
            library_b.id_to_piece(i).replace("▁", " ").encode())

    texts = []
    for key, text in rows:
        a = library_a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = library_b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in library_a.id_to_token(i)) for i in a]
        bytes_b = [spelled(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            texts.append((key, [], [], []))
            continue
        groups, group, end_a, end_b, left = [], ([], []), 0, 0, list(zip(b, bytes_b))
        for i, token in zip(a, bytes_a):
            group[0].append(i)
            end_a += len(token)
            while end_b < end_a:
                j, piece = left.pop(0)
                group[1].append(j)
                end_b += len(piece)
            if end_a == end_b:
                groups.append(group)
                group = ([], [])
        texts.append((key, a, b, groups))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in texts for g in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    found = []
    for key, a, b, groups in texts:
        links = [(g[0][-1], g[1][-1]) for g in groups]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        found.append((key, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
                      sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    return found


def aligned(spark, docs):
    return alignment.score_documents(alignment.write_alignment(docs, run_dir(spark, "test-alignment"), *_files()), *_files())


def test_made_up_texts(spark):
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices(PARTS, k=rng.choice((0, 1, 6, 200))))) for i in range(400)] + [(400, "a ▁ mark"), (401, "▁")]
    got = aligned(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    got = aligned(spark, odd_docs).collect()
    assert Counter(map(tuple, got)) == Counter(expected([(r.doc_id, r.text) for r in odd_docs.collect()]))
    assert aligned(spark, no_docs).count() == 0


def test_all_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = [(r.doc_id, r.text) for r in read_documents(spark, tables).collect()]
    got = alignment.document_alignment(spark, tables)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows))
