"""Find phrases whose words belong together, by prefix-free parsing.

Texts are parsed into chunks at words that the words themselves choose: a chunk ends
after a word whose hash is divisible by ``EVERY``. Equal passages are therefore cut into
equal chunks wherever they stand. Each chunk reaches ``longest - 1`` words into the
next one, so that every phrase lies whole in the chunk that owns its first word, and is
counted there only.

Equal chunks are kept once, with their number. All counting is done on this dictionary,
so copied texts cost no more than one:

1. Pairs of neighbouring words are counted by their hashes. The frequent ones are marked
   in a bit map of fixed size.
2. Phrases made of marked pairs are counted by their words. A frequent phrase holds
   frequent pairs only, so none is lost, and a pair marked by a collision is counted out
   here.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.shingles import MULTIPLIER, WordHashes, mixed
from reelscope.session import run_folder

EVERY = 8
SLOTS = 1 << 20
_BREAK = b"."
_FOLD = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _BREAK * 9)
_SLICE = 1 << 20


def find_collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, least: int = 30, top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language that occur at
    least ``least`` times and whose halves seldom occur apart.

    A-Z are lower-cased. Phrases don't cross ``.,;:!?`` or line breaks, and their words end
    at blanks and tabs. ``a`` counts a phrase, ``l`` and ``r`` its two parts where the
    score floor(2000000 * a / (l + r)) is lowest, and ``n`` all words of the language.
    A phrase is left out if a longer frequent one holds it and occurs at least 80 % as
    often. ``rank`` orders by score, then ``a``, then the phrase in byte order.

    A NULL language is ``und``; NULL and empty texts hold no words. Repeated rows count
    each time. Other columns are ignored."""
    spark = docs.sparkSession
    folder = run_folder(spark, "collocations")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    parsed = texts.mapInArrow(lambda batches: _chunks(batches, longest), "lang string, chunk binary, n long")
    parsed.groupBy("lang", "chunk").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/dictionary")
    dictionary = spark.read.schema("lang string, chunk binary, n long").parquet(f"{folder}/dictionary")

    pairs = dictionary.mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = F.shiftrightunsigned("pair", 6).bitwiseAND(SLOTS - 1)
    marks = pairs.groupBy(slot.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(pair & 63 as int)))").alias("bits")).toArrow()
    marked = np.zeros(SLOTS, np.int64)
    marked[marks["slot"].to_numpy()] = marks["bits"].to_numpy()

    counts = dictionary.mapInArrow(lambda batches: _phrase_counts(batches, longest, marked), "lang string, phrase string, n long")
    counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/counts")
    return _ranked(spark.read.schema("lang string, phrase string, n long").parquet(f"{folder}/counts"), top)


def _ranked(counts: DataFrame, top: int) -> DataFrame:
    """Score the phrases of ``counts (lang, phrase, n)``, which holds all their parts too,
    and the number of all words as the count of the empty phrase."""
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    sides = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    cuts = (
        phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
        .join(sides.select("lang", F.col("part").alias("left"), F.col("found").alias("l")), ["lang", "left"])
        .join(sides.select("lang", F.col("part").alias("right"), F.col("found").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Where each longer phrase holds a shorter one: first word and number of words.
    inner = (
        phrases.where(size > 2).select("*", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("first"))
        .groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    )
    own = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (5 * F.col("longer") < 4 * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = own.select("lang", F.row_number().over(order).cast("long").alias("rank"), "phrase", "a", "cut").where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _slices(texts: pa.Array) -> Iterator[bytes]:
    """The texts with all their piece ends as ``.``, joined or cut there into slices of
    about a megabyte."""
    held, size = [], 0
    for text in texts:
        whole = (text.as_py() or b"").lower().translate(_FOLD)
        start = 0
        while len(whole) - start > _SLICE and (end := whole.find(_BREAK, start + _SLICE)) >= 0:
            yield whole[start:end]
            start = end + 1
        held.append(whole[start:])
        size += len(held[-1])
        if size > _SLICE:
            yield _BREAK.join(held)
            held, size = [], 0
    yield _BREAK.join(held)


def _chunks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """Chunks of each batch with their number."""
    cache = WordHashes()
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            own = batch.column("text").filter(pa.array(langs.indices.to_numpy() == code))
            found = Counter()
            for text in _slices(own):
                words = text.replace(_BREAK, b" . ").split()
                words.append(_BREAK)
                starts, ends = _bounds(_hashes(words, cache), cache[_BREAK], longest)
                found.update(b" ".join(words[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                    names=["lang", "chunk", "n"],
                )


def _hashes(words: list[bytes], cache: WordHashes) -> np.ndarray:
    return np.fromiter(map(cache.__getitem__, words), np.uint64, len(words))


def _bounds(hashes: np.ndarray, mark: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each chunk. ``mark`` is the hash of a piece end, which also
    comes last."""
    stops = hashes == np.uint64(mark)
    after = np.concatenate(([True], (stops | (hashes % EVERY == 0))[:-1]))
    starts = np.flatnonzero(after & ~stops)
    breaks = np.flatnonzero(stops)
    piece_ends = breaks[np.searchsorted(breaks, starts)]
    return starts, np.minimum(np.append(starts[1:], len(hashes)) + longest - 1, piece_ends)


def _read(batch: pa.RecordBatch, cache: WordHashes) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch of chunks, each chunk followed by a piece end: the words, their
    hashes, whether they are piece ends, the chunk that holds them, and whether it owns them."""
    words = b" . ".join([*batch.column("chunk").to_pylist(), b""]).split()
    hashes = _hashes(words, cache)
    stops = hashes == np.uint64(cache[_BREAK])
    chunk = np.cumsum(stops) - stops
    ended = np.concatenate(([0], np.cumsum(~stops & (hashes % EVERY == 0))))
    first = np.concatenate(([0], np.flatnonzero(stops) + 1))
    return words, hashes, stops, chunk, ~stops & (ended[:-1] == ended[first[chunk]])


def _pairs(batch: pa.RecordBatch, hashes: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """A hash of each word, the next one and the language."""
    langs = batch.column("lang").dictionary_encode()
    seeds = _hashes([x.encode() for x in langs.dictionary.to_pylist()], WordHashes())
    return mixed((hashes[:-1] * np.uint64(MULTIPLIER) + hashes[1:]) ^ seeds[langs.indices.to_numpy()][chunk[:-1]])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and the sum of its ``n``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return order[first], np.add.reduceat(n[order], first)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordHashes()
    for batch in batches:
        if not len(batch):
            continue
        _, hashes, stops, chunk, owned = _read(batch, cache)
        whole = owned[:-1] & ~stops[1:]
        if whole.any():
            pairs = _pairs(batch, hashes, chunk)[whole]
            first, n = _summed(pairs, batch.column("n").to_numpy()[chunk[:-1][whole]])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[first].view(np.int64)), pa.array(n)], names=["pair", "n"])


def _phrase_counts(batches: Iterator[pa.RecordBatch], longest: int, marked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of all words and of the phrases whose pairs are marked, and of all words
    together as the empty phrase."""
    cache = WordHashes()
    for batch in batches:
        if not len(batch):
            continue
        words, hashes, stops, chunk, owned = _read(batch, cache)
        n = batch.column("n").to_numpy()[chunk]
        pairs = _pairs(batch, hashes, chunk)
        frequent = np.append(marked[(pairs >> np.uint64(6)) & np.uint64(SLOTS - 1)].view(np.uint64) >> (pairs & np.uint64(63)) & np.uint64(1), 0).astype(bool)
        frequent[:-1] &= ~stops[1:]
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy()[chunk]
        at, keys = np.flatnonzero(owned), hashes
        found_lang, phrases, found = [], [], []
        for code, total in enumerate(np.bincount(lang[at], n[at], len(langs.dictionary)).tolist()):
            found_lang.append(np.array([code]))
            phrases.append(b"")
            found.append(np.array([int(total)]))
        for length in range(1, longest + 1):
            if length > 1:
                at = at[frequent[at + length - 2]]
                keys = mixed(keys[:len(hashes) - length + 1] * np.uint64(MULTIPLIER) + hashes[length - 1:])
            if not len(at):
                break
            # Languages are told apart by the hash of a phrase and their number.
            first, summed = _summed(keys[at] + lang[at].astype(np.uint64), n[at])
            places = at[first]
            found_lang.append(lang[places])
            phrases += [b" ".join(words[k:k + length]) for k in places.tolist()]
            found.append(summed)
        yield pa.RecordBatch.from_arrays(
            [langs.dictionary.take(pa.array(np.concatenate(found_lang))), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.concatenate(found))],
            names=["lang", "phrase", "n"],
        )
