"""Toxicity scores on made-up texts with made-up insults, plain and disguised."""

import random
import zlib
from collections import Counter

from reelscope.llm.toxicity import WordScores, score_documents

INSULTS = ["blargwit", "snorfel", "grumpkin"]


def made_up(spark, n=600):
    rng = random.Random(4)
    words = ["".join(rng.choices(["ta", "ri", "mo", "len", "da", "su"], k=rng.randint(1, 4))) for _ in range(300)]
    docs, labels = [], []
    for k in range(n):
        text = rng.choices(words, k=rng.randint(5, 60))
        toxic = rng.random() < 0.3
        if toxic:
            insult = rng.choice(INSULTS)
            if k % 5 == 0:
                insult = rng.choice([insult.replace("l", "1").replace("r", "r"), "-".join(insult), " ".join(insult), insult.replace("r", "rrrr"), insult.upper() + "!!"])
            text.insert(rng.randrange(len(text)), insult)
        docs.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    return docs, labels, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_held_out_accuracy(spark):
    _, labels, docs, labelled = made_up(spark)
    truth = dict(labels)
    rows = score_documents(docs, labelled).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {k for k in truth if zlib.crc32(str(k).encode()) % 5 == 0}
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    # Labels of held-out texts change nothing.
    flipped = spark.createDataFrame([(k, 1 - t if zlib.crc32(str(k).encode()) % 5 == 0 else t) for k, t in labels], "doc_id long, toxic int")
    assert sorted(map(tuple, score_documents(docs, flipped).collect())) == sorted(map(tuple, rows))


def test_lexicon_from_some_of_the_labels(spark):
    _, labels, docs, labelled = made_up(spark)
    truth = dict(labels)
    rows = score_documents(docs, labelled, max_labelled=200).collect()
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_disguises_are_undone():
    scores = WordScores({"snorfel": 0.9}, {"#sno": 9, "#nor": 9, "#orf": 9, "#rfe": 9, "#fel": 9, "#  s": 9, "# sn": 9})
    for text in (b"a sn0rfel", b"$n0rf31!", b"s-n-o-r-f-e-l", b"s n o r f e l", b"snooorfelll,", b"SNORFEL"):
        assert scores.of_text(text) == 0.9, text
    assert scores.of_text(b"room 101 at 10:30, +49 301 555") == 0.0


def test_insults_inside_of_spaced_and_long_runs():
    rng = random.Random(8)
    text = " ".join(rng.choices(["a", "you", "tari", "molen", "dasu", "snorfel"], k=2000))
    scores = WordScores({"snorfel": 0.9}, Counter("#" + text[k:k + 3] for k in range(len(text) - 2)))
    long = "tarimolendasuyoutarimolendasu"
    for run in ("asnorfel", "yousnorfel", "snorfeltari", "tarisnorfelmolen", long + "snorfel", long + "snorfel" + long):
        assert scores.of_text(" ".join(run).encode()) == 0.9, run
        assert scores.of_text("-".join(run).encode()) == 0.9, run
    assert scores.of_text(b"sn" + b"o" * 60 + b"rfel") == 0.9
    assert scores.of_text(" ".join(long).encode()) == 0.0


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0), (2, 0)], "doc_id long, toxic int")
    schema = "doc_id long, text string, label int, score double"
    assert score_documents(spark.createDataFrame([], schema), labels).collect() == []
    rows = [(1, None, 1, 0.5), (1, "", None, None), (None, "tari " * 9000, None, None), (2, "# #ab", 1, None), (2, "# #ab", 1, None)]
    got = score_documents(spark.createDataFrame(rows, schema), labels).collect()
    assert sorted((r.doc_id or 0, r.score, r.predicted) for r in got) == [(0, 0, 0), (1, 0, 0), (1, 0, 0), (2, 0, 0), (2, 0, 0)]
