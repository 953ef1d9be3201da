"""The n-gram join against all pairs compared one by one, on made-up texts."""

import random
import re

from reelscope.llm import ngram_join
from reelscope.llm.ngram_join import link_documents


def brute_force(rows, percent=75, width=5):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    shared = " ".join(rng.choices(words, k=30))
    texts = [None, "", " \t\n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d", "a\x1cb c d e f", "x " * 400]
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(3, 120))
        texts.append(" ".join(base))
        texts.append(" ".join(base) + "\n" + shared)
        for _ in range(rng.randint(0, 6)):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate(texts))


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = brute_force(rows)
    assert found(link_documents(docs)) == want
    # Columns of more than two rows are cut into blocks; the answer stays.
    assert found(link_documents(docs, posting_rows=2)) == want


def test_large_group_with_outliers(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(2000)]
    base = rng.choices(words, k=150)
    rows = []
    for i in range(300):
        edited = list(base)
        # Up to eight edits: some copies are near others and not the first, some are near none.
        for _ in range(rng.randint(0, 8)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        rows.append((i, " ".join(edited)))
    want = brute_force(rows)
    assert len({component for _, component in want.values()}) > 3
    assert found(link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))) == want


def test_odd_rows(spark):
    schema = "doc_id long, text string, component_id string, id int"
    assert link_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f", "x", 1), (3, "a b c d e f", None, 1), (3, "a b c d e f", None, 1), (2, "a b c d e f", "y", None),
            (7, "one text of the id", None, None), (7, "a b c d e f", None, None), (9, "one text of the id", None, None)]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in link_documents(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 2, None), (2, 2, 2), (3, 2, 2), (3, 2, 2), (7, 1, 2), (7, 2, 2), (9, 1, 2)]


def test_components_are_looked_up_by_row(spark):
    classes = spark.createDataFrame([(1, b"a"), (2, b"b"), (3, b"c")], "row long, sketch binary")
    joined = spark.createDataFrame([(2, 1), (1, 1)], "id long, component long")
    # The columns still hold the components of an earlier step.
    meeting = spark.createDataFrame([(7, k, k, 5) for k in (1, 2, 3)], "column long, id long, component long, size int")
    got = ngram_join._by_column(meeting, ngram_join._labelled(classes, joined)).collect()
    assert sorted((r.id, r.component, bytes(r.sketch)) for r in got) == [(1, 1, b"a"), (2, 1, b"b"), (3, 3, b"c")]


def test_finished_steps_are_freed(spark, monkeypatch):
    # Made-up texts: near copies of one, which are joined up before the columns are dealt out.
    words = [f"w{k}" for k in range(60)]
    rows = [(k, " ".join(words[:40 + k])) for k in range(12)]
    freed, followed = [], []
    free, follow = ngram_join.free_shuffles, ngram_join.connected_components
    monkeypatch.setattr(ngram_join, "free_shuffles", lambda session: (freed.append(1), free(session)))
    monkeypatch.setattr(ngram_join, "connected_components", lambda edges: follow(followed.append(edges.count()) or edges))
    assert found(link_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == brute_force(rows)
    assert len(freed) == 2
    # Links found before are not followed again, only each row's tie to its component.
    assert followed[-1] <= len(rows)
