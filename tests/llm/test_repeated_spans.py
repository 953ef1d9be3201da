"""Removed repeats against every string looked up one by one, on made-up texts."""

import random
import time

from reelscope.llm import repeated_spans
from reelscope.session import free_shuffles


def brute_force(rows, width=100):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - width + 1):
            if data[p:p + width] in seen:
                gone[p:p + width] = [True] * width
            seen.add(data[p:p + width])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_equals_brute_force(spark):
    rng = random.Random(8)
    letters = "abcdé \n"

    def some(n):
        return "".join(rng.choices(letters, k=n))

    passages = [some(n) for n in (99, 100, 101, 140, 300, 900)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 200, "a" * 350, passages[5], passages[5]]
    for _ in range(50):
        text = some(rng.randint(0, 250))
        for _ in range(rng.randint(0, 4)):
            p = rng.choice(passages)
            a = rng.randint(0, 60)
            text += p[a:len(p) - rng.randint(0, 60)] + some(rng.randint(0, 150))
        texts.append(text)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = brute_force(rows)
    assert result(repeated_spans.remove_repeats(docs)) == want


def test_texts_longer_than_a_piece(spark):
    rng = random.Random(1)
    passage = "".join(rng.choices("abcdefgh", k=3000))
    long = "".join(rng.choices("abcdefgh", k=repeated_spans.PIECE - 1500))
    rows = [(1, long + passage + long[:500]), (2, "x" + passage)]
    assert result(repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, doc int, start string"
    assert repeated_spans.remove_repeats(spark.createDataFrame([], schema)).collect() == []
    text = "".join(chr(97 + k * k % 26) + str(k) for k in range(60))
    rows = [(None, text, 1, "x"), (4, text, None, None), (4, text, 2, None), (5, text[:-1], None, None), (None, "", None, None)]
    got = sorted(((r.doc_id is None), r.doc_id or 0, r.n_removed) for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, schema)).collect())
    # Equal rows of one id stay; later ids and the row without an id repeat them.
    assert got == [(False, 4, 0), (False, 4, 0), (False, 5, len(text) - 1), (True, 0, 0), (True, 0, len(text))]


def test_whole_characters_stay(spark):
    # Made-up texts whose shared bytes begin and end inside of two-byte characters.
    shared = "".join(f"{k:x}-" for k in range(1000, 1030))
    rows = [(1, "é" + shared + "é"), (2, "x\u0129" + shared + "\u00e8y")]
    got = {r.doc_id: bytes(r.kept).decode() for r in repeated_spans.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert got == {1: rows[0][1], 2: "x\u0129\u00e8y"}


def test_finished_steps_leave_no_shuffle_files(spark):
    def files():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()

    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh", k=400))
    docs = spark.createDataFrame([(k, passage[k:] + str(k)) for k in range(40)], "doc_id long, text string").repartition(4).checkpoint()
    free_shuffles(spark)
    time.sleep(1)
    before = files()
    cut = repeated_spans.remove_repeats(docs)
    time.sleep(1)
    assert files() <= before
    assert cut.count() == 40
