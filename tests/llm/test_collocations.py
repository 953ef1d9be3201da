"""Collocations against direct counting, on made-up texts."""

import random
import re
from collections import Counter

from reelscope.llm.collocations import find_collocations

SCHEMA = "text string, lang string, n int, rank string"


def brute_force(rows, longest=4, least=30, top=2000):
    counts, totals = Counter(), Counter()
    for text, lang, *_ in rows:
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                for k in range(len(words) - n + 1):
                    counts[lang or "und", tuple(words[k:k + n])] += 1
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = {}
    for (lang, phrase), a in candidates.items():
        if any(other == lang and 100 * b >= 80 * a and len(longer) > len(phrase)
               and any(longer[k:k + len(phrase)] == phrase for k in range(len(longer))) for (other, longer), b in candidates.items()):
            continue
        score, _, l, r = min((2000000 * a // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
                             for k in range(1, len(phrase)))
        out.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang in out for rank, (score, a, phrase, l, r) in enumerate(sorted(out[lang])[:top], 1)]


def made_up(n=400):
    rng = random.Random(12)
    words = ["New", "york", "city", "of", "the", "ÉTÉ", "été", "a b", "x\x00", "1", "film", "İ", "end"]
    rows = []
    for _ in range(n):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r"]) for _ in range(rng.randrange(60)))
        rows.append((text + "the new york film festival " * rng.randrange(3), rng.choice(["en", "en", "de", None]), 1, "x"))
    return rows + rows[:1] * 90


def test_equals_direct_counting(spark):
    rows = made_up()
    for options in ({}, {"longest": 3, "least": 5, "top": 25}):
        got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), **options)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        want = brute_force(rows, **options)
        assert len(want) > 20
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_odd_rows(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "en", 1, "x"), ("", None, 1, "x"), (" \t\n..", "en", None, None), ("one", "en", 1, "x"), ("w" * 3_000_000, "en", 1, "x")]
    assert find_collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []
    long_text = ("ab cd " * 40_000 + ". ef gh") * 9
    got = find_collocations(spark.createDataFrame([(long_text, None, 1, "x")], SCHEMA), least=9).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force([(long_text, None)], least=9))
