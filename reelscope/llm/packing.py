"""Pack tokenised documents into as few sequences of a fixed length as possible.

Best fit in bulk-synchronous sweeps. The pieces of all documents are range-sorted by
length, longest first, so that each length is one stretch of ranks. In a sweep, all
pieces of a length claim the smallest gap that holds them. The claims are settled by
rank: the first piece takes the first sequence with that gap, and so on. Gaps are
updated, and the pieces left over claim again; where no gap is wide enough, new
sequences are opened.

Gaps and lengths are kept as stretches ``(first rank, count, first sequence, place)``.
Their number depends on the sequence length and not on the corpus. Settling the claims
therefore needs only the number of pieces of each length, and every piece finds its
place from its rank, in the task that holds it.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reelscope.llm.batches import lean
from reelscope.session import run_folder

_PIECES = "piece int, start long, length long, ids_crc32 long"


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1,
    tokenizer: str | None = None, with_ids: bool = False,
) -> DataFrame:
    """Tokenise ``docs``, end each document with ``end_id`` and pack them into
    sequences of at most ``capacity`` tokens. Only longer documents are cut, into
    pieces of ``capacity`` and a rest.

    One row per piece: the id, ``piece`` (from 0), ``start`` (its document's tokens
    before it), ``length``, ``ids_crc32`` (checksum of its ids as little-endian 32-bit
    numbers), ``sequence_id``, ``offset`` in the sequence, and the ``ids`` themselves
    where ``with_ids`` is set. A NULL text is empty: a piece of one token. Rows that
    repeat or lack an id are packed like others. Other columns are ignored.

    ``tokenizer`` is a tokenizer file whose tokens don't cross white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. It is read here and
    sent along with the tasks."""
    spark = docs.sparkSession
    model = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    schema = f"id {dict(docs.dtypes)[id_col]}, {_PIECES}" + ", ids binary" * with_ids
    folder = run_folder(spark, "packing")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        lambda batches: _pieces(batches, model, capacity, end_id, with_ids), schema
    ).write.parquet(f"{folder}/pieces")
    by_length = [F.desc("length"), F.asc("id"), F.asc("piece"), F.asc("ids_crc32")]
    spark.read.schema(schema).parquet(f"{folder}/pieces").repartitionByRange(*by_length).sortWithinPartitions(*by_length).withColumn(
        "place", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/sorted")
    pieces = spark.read.schema(f"{schema}, place long").parquet(f"{folder}/sorted")

    # A place is a partition number and a row number in it.
    partitions = sorted(pieces.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    lengths = sorted(pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect(), reverse=True)
    before = np.zeros(partitions[-1].part + 2 if partitions else 1, np.int64)
    for part, n in partitions:
        before[part + 1] = n
    before = before.cumsum()
    stretches = np.array(best_fit([tuple(x) for x in lengths], capacity), np.int64).reshape(-1, 4)

    @lean
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            rank = before[place >> 33] + (place & ((1 << 33) - 1))
            first, _, sequence, offset = stretches[np.searchsorted(stretches[:, 0], rank, side="right") - 1].T
            columns = [c for c, name in zip(batch.columns, batch.schema.names, strict=True) if name != "place"]
            names = [name for name in batch.schema.names if name != "place"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + rank - first), pa.array(offset)], names=[*names, "sequence_id", "offset"]
            )

    return pieces.mapInArrow(placed, f"{schema}, sequence_id long, offset long").withColumnRenamed("id", id_col)


def best_fit(lengths: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``(length, count)`` classes, longest first. Returns stretches
    ``(first rank, count, first sequence, offset)`` in rank order: consecutive pieces
    at the same offset of consecutive sequences."""
    stretches, gaps, sizes, rank, opened = [], {}, [], 0, 0

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, count))

    for length, count in lengths:
        while count:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-count // (capacity // length))
                leave(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            sequence, free = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            taken = min(free, count)
            stretches.append((rank, taken, sequence, capacity - gap))
            leave(gap - length, sequence, taken)
            leave(gap, sequence + taken, free - taken)
            rank += taken
            count -= taken
    return stretches


class WordIds(dict):
    """Token ids of each word, as little-endian numbers.

    Words are kept in two generations. When the young one is full it becomes the old one,
    and words found there come back. So common words stay, and rare ones go."""

    limit = 1 << 17

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        # The steps before the merges leave words of a-z as they are, but take half the time.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.last[[n for token, n in vocabulary.items() if token.endswith(suffix)]] = True
        self.old = {}

    def learn(self, words: list[bytes]) -> None:
        """Take up ``words``. New ones are encoded together."""
        if len(self) > self.limit:
            self.old = dict(self)
            self.clear()
        new = set(words).difference(self)
        known = new & self.old.keys()
        self.update((w, self.old[w]) for w in known)
        new -= known
        plain = {w for w in new if w.isalpha()}
        letters = {w for w in new - plain if w.decode().isalpha()}
        self._encode_letters(self.merges, plain)
        self._encode_letters(self.tokenizer, letters)
        self._encode(new - plain - letters)

    def _encode(self, words: Iterable[bytes]) -> None:
        for some in batched(words, 5000):
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found, strict=True))

    def _encode_letters(self, tokenizer: Tokenizer, words: set[bytes]) -> None:
        """Encode words of letters as one text, which is cut again behind the tokens that end a word."""
        for some in batched(words, 1000):
            ids = np.array(tokenizer.encode_batch_fast([b" ".join(some).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(some):
                ids = ids.tobytes()
                self.update((w, ids[start:end]) for w, start, end in zip(some, [0, *ends], ends))
            else:
                # A letter that becomes two characters in lower case can end a word early.
                self._encode(some)


_LETTER, _OTHER, _APOSTROPHE = 1, 2, 3


def _kinds() -> np.ndarray:
    """The kind of each byte; 0 for white space and for parts of other characters."""
    table = np.zeros(256, np.uint8)
    table[:128] = _OTHER
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[ord("'")] = _APOSTROPHE
    table[ord("a"):ord("z") + 1] = _LETTER
    return table


_KIND = _kinds()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each of ``texts`` (binary) in lower case. They are also cut between a-z and
    digits or punctuation, as the tokenizer always does, since many words differ only in
    the marks around them. An apostrophe stays with the letters behind it."""
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    kind = _KIND[data]
    left, right = kind[:-1], kind[1:]
    cuts = np.flatnonzero(((left == _LETTER) & (right > _LETTER)) | ((left == _OTHER) & (right == _LETTER))) + 1
    offsets = offsets - offsets[0]
    offsets = (offsets + np.searchsorted(cuts, offsets)).astype(np.int32)
    spaced = np.insert(data, cuts, ord(" "))
    return pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)))


def token_ids(texts: pa.Array, words: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all ``texts`` in a row, and where each text starts and ends in them."""
    found = split_words(texts)
    coded = found.values.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    words.learn(distinct)
    ids = [words[w] for w in distinct]
    size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    code = coded.indices.to_numpy()
    ends = np.concatenate(([0], np.cumsum(size[code])))
    source = np.repeat((np.cumsum(size) - size)[code] - ends[:-1], size[code]) + np.arange(ends[-1])
    return np.frombuffer(b"".join(ids), "<u4")[source], ends[found.offsets.to_numpy()]


@cache
def _word_ids(model: str) -> WordIds:
    return WordIds(model)


@lean
def _pieces(batches: Iterator[pa.RecordBatch], model: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    words, end = _word_ids(model), np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    for batch in batches:
        for low in range(0, len(batch), 500):
            part = batch.slice(low, 500)
            tokens, bounds = token_ids(part.column("text"), words)
            row, piece, length, crc, pieces = [], [], [], [], []
            for n, (start, stop) in enumerate(pairwise(bounds.tolist())):
                ids = tokens[start:stop].tobytes() + end
                for k in range(0, len(ids), step):
                    own = ids[k:k + step]
                    row.append(n)
                    piece.append(k // step)
                    length.append(len(own) // 4)
                    crc.append(zlib.crc32(own))
                    if with_ids:
                        pieces.append(own)
            columns = [
                part.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array([k * capacity for k in piece], pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(pieces, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)
