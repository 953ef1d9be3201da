"""Compression bands, perplexity and token counts on made-up texts."""

import base64
import math
import random
import re
from collections import Counter

import numpy as np
import tiktoken

from reelscope.llm import byte_bpe, compression, perplexity, queries, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_text(rng, n):
    return " ".join("".join(rng.choices(["ta", "ri", "mon", "le", "da", "sun"], k=rng.randint(1, 4))) for _ in range(n))


def counted(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    again = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


def counted_by_character(text, ranks, starts, rule):
    """Tokens and crossing tokens of each section: the section of every character is looked
    up by itself, and the public encoder makes the tokens."""
    tokens = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    pattern = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
    character = [k for k, c in enumerate(text) for _ in c.encode()]
    section = [sum(s <= k for s in starts) - 1 for k in range(len(text))]
    counts, at = [[0, 0] for _ in starts], 0
    for token in encoder.encode_ordinary(text):
        size = len(encoder.decode_single_token_bytes(token))
        held = [section[k] for k in sorted(set(character[at:at + size]))]
        at += size
        own = {"first": held[0], "last": held[-1], "most": max(sorted(set(held)), key=held.count)}[rule]
        counts[own][0] += 1
        counts[own][1] += len(set(held)) > 1
    return [tuple(c) for c in counts]


def test_very_long_blanks_and_words(spark):
    ranks = byte_bpe.read_ranks()
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "a"), (2, "ab" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, ranks).collect()}
    assert (got[1].end, got[2].end) == (1_000_001, 600_000)
    assert min(got[1].n_tokens, got[2].n_tokens) > 0


def test_junk_at_the_end_is_in_a_chunk():
    text = bytes(range(256)) * 9
    assert compression.chunks_of(text[:1024]) == []
    assert compression.chunks_of(text[:2000]) == [text[:2000]]
    assert compression.chunks_of(text[:2048]) == [text[:2048]]
    assert compression.chunks_of(text[:2100]) == [text[:2048], text[52:2100]]


def test_compression_measures_and_verdict(spark):
    rng = random.Random(9)
    clean = [plain_text(rng, rng.randint(150, 400)) for _ in range(150)]
    noise = "".join(rng.choices([chr(c) for c in range(33, 1000)], k=3000))
    odd = [None, "", "a b\na b\n\n \n", "é# |x\x1cy " * 9, "a b c d e f g h i " * 30, noise[:700] + plain_text(rng, 20)]
    rows = [(k, t, "x") for k, t in enumerate(odd + clean)]
    got = {r.doc_id: r for r in compression.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, band string")).collect()}
    for k, text, _ in rows:
        r, want = got[k], counted(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept == (k >= len(odd)), (k, r)


def test_copies_and_lone_texts_set_no_limit(spark):
    rng = random.Random(5)
    clean = [plain_text(rng, rng.randint(150, 400)) for _ in range(150)]
    # Made-up texts of another ratio: one copied often, exactly and with a word changed, and a very long one.
    letters = "abcdefghijklmnopqrstuvwxyz"
    other = ["".join(rng.choices(letters, k=6)) for _ in range(200)]
    copies = [" ".join(other)] * 300 + [" ".join([*other[:k % 200], f"w{k}", *other[k % 200 + 1:]]) for k in range(300)]
    short = plain_text(rng, 60).split()
    lone = " ".join(rng.choice(short) for _ in range(30_000))
    noise = " ".join("".join(rng.choices(letters + letters.upper() + "0123456789", k=9)) for _ in range(9000))
    rows = list(enumerate([*clean, *copies, lone, noise]))
    got = {r.doc_id: r for r in compression.judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[k].kept for k in range(len(clean)))
    assert not got[len(rows) - 1].kept


def test_perplexity_keeps_clean_text(spark):
    rng = random.Random(9)
    rows = [(k, plain_text(rng, 60) if k % 4 else "".join(rng.choices("qxzjkv# |%", k=300)), "ab"[k % 2]) for k in range(400)]
    labels = [(k, int(k % 4 > 0)) for k in range(0, 400, 3)]
    rows += [(None, "", None), (900, None, "a"), (901, plain_text(rng, 50), None), (901, plain_text(rng, 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = spark.createDataFrame(labels, "doc_id long, quality int")
    got = perplexity.judge_documents(docs, trusted).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.kept == (r.doc_id is None or r.doc_id >= 900 or r.doc_id % 4 > 0), r
    nothing = perplexity.judge_documents(docs.limit(0), trusted)
    assert nothing.collect() == []
    assert all(r.kept for r in perplexity.judge_documents(docs, trusted.limit(0)).collect())


def test_junk_just_above_clean_text_is_rejected(spark, tmp_path):
    rng = random.Random(7)
    clean = [plain_text(rng, 200) for _ in range(300)]
    # Made-up junk: clean text with a mark after every third word.
    junk = [" ".join(w + "#" * (k % 3 == 0) for k, w in enumerate(plain_text(rng, 200).split())) for _ in range(20)]
    rows = [(k, t, "en") for k, t in enumerate(clean + junk)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300)) for k in range(320)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in queries.perplexity_classifier(spark, str(tmp_path)).collect()}
    assert sum(got[k].kept for k in range(300)) == 297
    assert not any(got[k].kept for k in range(300, 320))


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    runs, n = np.unique(rng.integers(0, 40, (5000, 4)) @ [64 ** 3, 64 ** 2, 64, 1], return_counts=True)
    costs = perplexity.kneser_ney_costs(runs, n).astype(float)
    assert len(costs) == 64 ** 4
    assert np.allclose(np.exp(-costs).reshape(-1, 64).sum(1), 1, atol=1e-4)


def test_token_counts(spark):
    ranks = byte_bpe.read_ranks()
    texts = [None, "", "one line", "é ü\n\n\n日本語 text\nlast\n", "\n", "a\r\n\r\n b"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, section int")
    for rule in token_counts.RULES:
        rows = token_counts.count_tokens(docs, ranks, rule=rule).collect()
        for k, text in enumerate(texts):
            own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.section)
            assert "".join((text or "")[r.start:r.end] for r in own) == (text or "")
            assert len(own) == max(1, len((text or "").splitlines(keepends=True))) or "\r" in text
            assert [(r.n_tokens, r.n_crossing) for r in own] == counted_by_character(text or "", ranks, [r.start for r in own], rule)
    # Three characters of one token over a border: the larger part decides.
    spans = np.array([0, 2, 5]), np.array([2, 5, 6])
    assert [token_counts.attributed(*spans, np.array([0, 3]), rule)[0].tolist() for rule in token_counts.RULES] == [[2, 1], [1, 2], [1, 2]]
    assert token_counts.count_tokens(docs.limit(0), ranks).collect() == []
    assert math.isclose(sum(token_counts.attributed(*spans, np.array([0, 3]), "most")[1]), 1)
