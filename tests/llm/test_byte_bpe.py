"""Byte-level BPE against the tokenizer library, and back to the same bytes."""

import random

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscope.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = byte_bpe.read_ranks()
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe._parsed(RANKS), special_tokens={})


def encoded(text):
    merger = byte_bpe._merger(RANKS)
    return [merger.ranks[p] for piece in byte_bpe.slices(text.encode()) for p in merger.merged(piece)]


@settings(max_examples=1500, deadline=None)
@given(st.text(st.sampled_from("aszrelvtmd'  \n\t é1½²!.,🙂日́\x1c\x85\u2003\u3000\u200bS"), max_size=30))
def test_equals_library(text):
    assert encoded(text) == LIBRARY.encode_ordinary(text)


def test_long_slices():
    rng = random.Random(1)
    for text in ("a" * 5000, "=" * 1000, "".join(rng.choices("abcdeft", k=3000)), " " * 700 + "x"):
        assert encoded(text) == LIBRARY.encode_ordinary(text)


def test_documents_and_odd_rows(spark):
    schema = "doc_id long, text string, ids string, decoded int"
    assert byte_bpe.encode_documents(spark.createDataFrame([], schema), RANKS).collect() == []
    rows = [(None, "It's we'll 'tis <|endoftext|>", "x", 1), (1, None, None, None), (1, "", None, None), (2, "año  \n\n 12", None, 3), (2, "año  \n\n 12", None, 3)]
    tokens = byte_bpe.decode_documents(byte_bpe.encode_documents(spark.createDataFrame(rows, schema), RANKS), RANKS)
    got = sorted((r.doc_id or 0, list(r.ids), bytes(r.decoded).decode()) for r in tokens.collect())
    assert got == sorted((k or 0, LIBRARY.encode_ordinary(t or ""), t or "") for k, t, *_ in rows)
