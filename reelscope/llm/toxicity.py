"""Score texts for toxicity after undoing the disguises of single words.

A word such as ``1d10t``, ``s-t-u-p-i-d`` or ``looooser`` is taken as a noisy copy of
the word its writer meant. Its characters span a lattice of what each may stand for:
itself, a look-alike letter, or nothing if it separates or repeats. A separator may also
be the end of a word, as in ``a s t u p i d``. The best paths under a character trigram
model of the corpus are the restored words. Restored and
plain words are then looked up in a lexicon of word beginnings learned from labelled
texts. A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from heapq import nlargest
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.batches import lean
from reelscope.llm.shingles import text_buffer
from reelscope.llm.sides import ids_side
from reelscope.session import run_folder

# What a character may stand for, besides itself.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
SEPARATORS = " .-_*~'"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CODES = np.zeros(256, np.int32)
for _n, _letter in enumerate(LETTERS, 1):
    _CODES[[ord(_letter), ord(_letter.upper())]] = _n
_EDGE = "!\"#%&'*,-./:;<=>?[\\]^_`{}~)"
_DISGUISED = re.compile(r"[^\W\d_][\W\d_]+[^\W\d_]|[0-9@$!|+(€]|(.)\1\1")
_SPACED = re.compile(rb"(?<!\S)[\w@$!](?: [\w@$!]){2,}(?!\S)")
_STRETCHED = re.compile(r"(.)\1{3,}")
# Long runs are restored in pieces of so many characters, each from a word's beginning.
PIECE = 40
_SHORTEST = 4
_LONGEST = 8


def score_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    folds: int = 5, max_labelled: int = 200_000, key_col: str | None = None,
) -> DataFrame:
    """Score every text of ``docs``. One row per input row: the id, ``held_out``,
    ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    ``labels`` holds 0 or 1 in ``label_col`` for some ids. Texts whose id has a CRC-32
    (of its decimal digits) divisible by ``folds`` are held out: their labels are
    never read. The lexicon is learned from ``max_labelled`` labelled texts, or from all if
    there are fewer; character counts cover all texts. A NULL or empty text scores 0. Rows without
    an id are scored and not held out. Without any toxic label all scores are 0. The
    column ``key_col`` comes back with each row, for tables whose ids aren't unique."""
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .where(~held_out & F.col("label").isin(0, 1)).groupBy("id").agg(F.max("label").alias("label")).checkpoint()
    )
    if (n := known.count()) > max_labelled:
        known = known.where(F.pmod(F.xxhash64("id"), F.lit(n)) < max_labelled).checkpoint()
    folder = run_folder(spark, "toxicity")
    (
        texts.join(ids_side(known), "id", "left").select("text", "label").mapInArrow(_counts, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("feature like '#%' or toxic > clean").write.parquet(f"{folder}/counts")
    )
    counts = spark.read.schema("feature string, toxic long, clean long").parquet(f"{folder}/counts")
    trigrams = {r.feature: r.clean for r in counts.where("feature like '#%'").collect()}
    strongest = counts.where("feature not like '#%'").withColumn("belief", _belief(F.col("toxic"), F.col("clean"))).where("belief > 0.3")
    found = {r.feature: r for r in strongest.collect()}
    # Words that merely stand beside an insult, as in copies of one text, explain nothing:
    # each toxic text counts for its strongest words only.
    first = spark.sparkContext.broadcast({feature: r.belief for feature, r in found.items()})
    reasons = (
        texts.join(ids_side(known.where("label = 1").checkpoint()), "id").select("text")
        .mapInArrow(lambda batches: _reasons(batches, first.value), "feature string").groupBy("feature").count()
    )
    lexicon = {feature: (n + 0.5) / (n + found[feature].clean + 5) for feature, n in reasons.collect()}
    model = spark.sparkContext.broadcast((lexicon, trigrams))

    @lean
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(*model.value)
        for batch in batches:
            scores = [words.of_text(text.as_py() or b"") for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("score", pa.array(scores, pa.float64()))

    kinds = dict(docs.dtypes)
    keys = [key_col] if key_col else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"), *(F.col(k).alias("key") for k in keys))
    return rows.mapInArrow(scored, ", ".join([f"id {kinds[id_col]}", *(f"key {kinds[k]}" for k in keys), "score double"])).select(
        F.col("id").alias(id_col), *(F.col("key").alias(k) for k in keys), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def beginnings(word: str) -> list[str]:
    """The word itself and its beginnings of some lengths, marked as such."""
    return [word, *(word[:n] + "-" for n in range(_SHORTEST, min(len(word), _LONGEST) + 1))]


def _belief(toxic: Column, clean: Column) -> Column:
    """Share of toxic texts among those with a word. A few texts prove little: five
    more, nearly all clean, are added to each count."""
    return (toxic + 0.5) / (toxic + clean + 5)


@lean
def _reasons(batches: Iterator[pa.RecordBatch], lexicon: dict[str, float]) -> Iterator[pa.RecordBatch]:
    """The strongest word beginnings of each text: those at most twice as doubtful as the best."""
    for batch in batches:
        reasons = []
        for text in batch.column("text"):
            words = {_core(w) for w in (text.as_py() or b"").lower().split()}
            known = {b for w in words if len(w) > 2 for b in beginnings(w) if b in lexicon}
            if known:
                doubt = 2 * (1 - max(lexicon[b] for b in known))
                reasons += [b for b in known if 1 - lexicon[b] <= doubt]
        yield pa.RecordBatch.from_arrays([pa.array(reasons, pa.string())], names=["feature"])


def _core(word: bytes) -> str:
    return word.decode().strip(_EDGE)


@lean
def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold a word beginning, and trigrams of all texts."""
    found = (Counter(), Counter())
    size = len(LETTERS) + 1
    trigrams = np.zeros(size ** 3, np.int64)
    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
            if label is not None and text.is_valid:
                words = {_core(w) for w in set(text.as_py().lower().split())}
                found[label].update({b for w in words if len(w) > 2 for b in beginnings(w)})
                if len(found[0]) + len(found[1]) > 200_000:
                    yield from _rows((b.replace("#", ""), found[1][b], found[0][b]) for b in found[0].keys() | found[1].keys())
                    found = (Counter(), Counter())
        # The texts of a batch lie end to end. Trigrams over their ends are too few to matter.
        data, bounds = text_buffer(batch.column("text"))
        for low in range(int(bounds[0]), int(bounds[-1]), 1 << 20):
            codes = _CODES[data[low:min(low + (1 << 20) + 2, int(bounds[-1]))]]
            trigrams += np.bincount((codes[:-2] * size + codes[1:-1]) * size + codes[2:], minlength=size ** 3)
    symbols = " " + LETTERS
    used = np.flatnonzero(trigrams)
    yield from _rows(("#" + symbols[k // size ** 2] + symbols[k // size % size] + symbols[k % size], 0, int(trigrams[k])) for k in used.tolist())
    yield from _rows((b.replace("#", ""), found[1][b], found[0][b]) for b in found[0].keys() | found[1].keys())


def _rows(rows: Iterator[tuple[str, int, int]]) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 20_000):
        features, toxic, clean = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(features, pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], names=["feature", "toxic", "clean"]
        )


class WordScores(dict):
    """Toxicity of each word (bytes in lower case), found once while it is cached."""

    limit = 1 << 18

    def __init__(self, lexicon: dict[str, float], trigrams: dict[str, int]):
        self.lexicon = lexicon
        pairs = Counter()
        for trigram, n in trigrams.items():
            pairs[trigram[1:3]] += n
        self.costs = {t[1:]: -math.log((n + 0.1) / (pairs[t[1:3]] + 2.7)) for t, n in trigrams.items()}
        self.unseen = {pair: -math.log(0.1 / (n + 2.7)) for pair, n in pairs.items()}

    def of_text(self, text: bytes) -> float:
        text = text.lower()
        words = set(text.split())
        for run in _SPACED.finditer(text):
            words.add(run[0])
        if len(self) > self.limit:
            self.clear()
        return max(map(self.__getitem__, words), default=0.0)

    def __missing__(self, word: bytes) -> float:
        core = _core(word)
        score = self.of_word(core)
        if score < 0.5 and len(core) > 2 and _DISGUISED.search(core):
            score = max([score, *(self.of_word(w) for w in self.restored(core))])
        self[word] = score
        return score

    def of_word(self, word: str) -> float:
        return max((self.lexicon.get(b, 0.0) for b in beginnings(word)), default=0.0) if len(word) > 2 else 0.0

    def cost(self, before: str, letter: str) -> float:
        found = self.costs.get(before + letter)
        return found if found is not None else self.unseen.get(before, 3.3)

    def restored(self, run: str) -> set[str]:
        """The likeliest plain words behind ``run``, which may be any number of words."""
        run = _STRETCHED.sub(r"\1\1\1", run)
        paths = 4 if set(SEPARATORS).isdisjoint(run) else 16
        words, start = set(), 0
        while True:
            best = self.decoded(run[start:start + PIECE], paths)
            if start + PIECE >= len(run):
                return words.union(*(text.split() for _, text, _ in best))
            # The last word may go on in the next piece, which begins with it.
            words.update(*(text.split(" ")[:-1] if begun else [text] for _, text, begun in best))
            start += best[0][2] or PIECE // 2

    def decoded(self, piece: str, paths: int) -> list[tuple[float, str, int]]:
        """The likeliest texts behind ``piece``, best first, each with its logarithmic
        likelihood and the place where its last word begins: a Viterbi search that keeps
        the best few paths for each pair of last letters."""
        states = {"  ": [(0.0, "", 0)]}
        last = ""
        for at, character in enumerate(piece, 1):
            choices = [(0.0, character)] if character.isalpha() else []
            choices += [(0.5, letter) for letter in LOOK_ALIKES.get(character, "")]
            if character in SEPARATORS or not choices:
                choices.append((0.5, ""))
            if character in SEPARATORS:
                choices.append((0.5, " "))
            if character == last:
                choices.append((0.2, ""))
            last = character
            following: dict[str, list[tuple[float, str, int]]] = {}
            for before, best in states.items():
                for price, letter in choices:
                    if letter == " " == before[1]:
                        continue
                    after, step = (before[1] + letter, price + self.cost(before, letter)) if letter else (before, price)
                    following.setdefault(after, []).extend((cost - step, text + letter, at if letter == " " else begun) for cost, text, begun in best)
            states = {pair: nlargest(paths, set(found)) for pair, found in following.items()}
        return nlargest(2 * paths, (p for best in states.values() for p in best))
