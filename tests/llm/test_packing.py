"""Packing: ids against the tokenizer itself, sequences against their rules."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from reelscope.llm.packing import _word_ids, best_fit, pack_documents, split_words, token_ids


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check(rows, ids, capacity):
    """The rules of a packing; returns the number of sequences."""
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    for doc, own in enumerate(ids):
        parts = sorted(pieces[doc], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in parts] == [(k, len(own[k:k + capacity])) for k in range(0, len(own), capacity)]
        assert [r.ids_crc32 for r in parts] == [zlib.crc32(np.array(own[k:k + capacity], "<u4").tobytes()) for k in range(0, len(own), capacity)]
    return len(sequences)


def test_ids_and_sequences(spark):
    rng = random.Random(2)
    odd = [None, "", "  ", "It's 12 o'clock<|endoftext|> ΣΑΣ", "a b c\x1cd\x85e", "été İstanbul", "x" * 3000, "don't 'S '", "日本 語🙂"]
    texts = odd + [" ".join(rng.choices(["the", "film,", "Season", "überall", "12", "(2004)", "é!"], k=rng.choice([1, 5, 20, 90, 300]))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    ids = expected_ids(texts)
    rows = pack_documents(docs, capacity=128).collect()
    least = -(-sum(map(len, ids)) // 128)
    assert least <= check(rows, ids, 128) <= least * 1.03 + 1
    with_ids = pack_documents(docs, capacity=128, with_ids=True).where("doc_id = 3 and piece = 0").first()
    assert np.frombuffer(with_ids.ids, "<u4").tolist() == ids[3][:128]


def test_words_are_learned_without_their_marks():
    words = _word_ids(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    # Made-up texts, also with marks that join the letter before them.
    parts = ["film", "don't", "'s", "'", "-", "9", "(", "\u00e9", "\u0130", "\u212a", "\u0338", "=", "\x1c", "\x85", " ", "<|endoftext|>"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    ids, bounds = token_ids(pa.array([t.encode() for t in texts], pa.binary()), words)
    assert [[*ids[a:b].tolist(), 1] for a, b in pairwise(bounds)] == expected_ids(texts)
    found = split_words(pa.array([b"Film, film. (film) film2004 don't!"], pa.binary()))
    assert set(found.values.to_pylist()) == {"film", ",", ".", "(", ")", "2004", "don", "'t", "!"}


def test_best_fit_places_every_rank_once():
    lengths = [(9, 3), (6, 4), (4, 7), (3, 1), (1, 25)]
    stretches = best_fit(lengths, 10)
    assert [first for first, *_ in stretches] == list(np.cumsum([0, *(n for _, n, *_ in stretches)])[:-1])
    assert sum(n for _, n, *_ in stretches) == 40
    # 107 tokens fit eleven sequences of ten, and no fewer.
    assert len({s + k for _, n, s, _ in stretches for k in range(n)}) == 11


def test_odd_rows(spark):
    schema = "doc_id long, text string, piece string, length int"
    assert pack_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b", "x", 1), (1, None, None, None), (1, None, None, None)]
    got = pack_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got) == [(0, 3), (1, 1), (1, 1)]
    assert len({r.sequence_id for r in got}) == 1
