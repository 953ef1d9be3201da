"""Line de-duplication against plain counting, on made-up texts."""

import random
from collections import Counter

from reelscope.llm.line_runs import LineRuns, drop_common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def brute_force(texts, min_documents):
    documents = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    out = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if documents[key(x)] < min_documents]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_equals_brute_force_in_any_batches(spark):
    rng = random.Random(5)
    lines = ["Menu", " menu ", "MENU\r", "É", "é", "", "  ", " ", "home > shop", *(f"line {k}" for k in range(60))]
    texts = [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(80))]
    rows = [(k if k % 9 else None, t, "x", k) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, key string, common int"
    for batches in (1, 7):
        parts = [spark.createDataFrame(rows[k::batches], schema) for k in range(batches)]
        got = sorted((r.n_lines, r.n_dropped, r.kept) for r in drop_common_lines(parts, min_documents=10).collect())
        assert got == brute_force(texts, 10)


def test_runs_are_levelled(spark, tmp_path):
    store = LineRuns(spark, str(tmp_path / "runs"), fan_in=2)
    for n in range(5):
        store.add(spark.createDataFrame([(1,), (1,), (n + 10,)], "key long"))
    assert sorted(level for level, _ in store.runs) == [0, 2]
    assert [r.key for r in store.common(10).collect()] == [1]
    assert store.common(11).isEmpty()


def test_empty_table(spark):
    assert drop_common_lines([spark.createDataFrame([], "doc_id long, text string")]).collect() == []
