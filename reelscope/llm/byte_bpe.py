"""Byte-level BPE: texts to token ids and back.

A text is cut into words, punctuation and white space before pairs are merged. The cuts
are found for a whole text at once. Each character has a class, and a class acts on the
state of a reader as a transition function: it starts a new run or keeps the one before.
The composition of such functions is the latest start, so one running maximum over the
text yields the state everywhere. Cuts follow from the state at neighbouring characters.
Each slice between two cuts is merged once and then looked up.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER, LETTER, NUMBER, SPACE = range(4)
# White space as regular expressions over Unicode text define it.
SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# What may follow an apostrophe as a token of its own.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


def read_ranks(path: str | None = None) -> bytes:
    """A rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).read_bytes()


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: the id and ``ids``, one row per input row. A NULL or
    empty text has no tokens. Special tokens are ordinary text. Other columns are ignored."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(ranks)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                ids = [np.frombuffer(b"".join(map(merger.__getitem__, slices(t.as_py() or b""))), np.int32) for t in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], names=["id", "ids"]
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        encoded, f"id {dict(docs.dtypes)[id_col]}, ids array<int>"
    ).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``, the bytes behind ``ids_col``. The place of
    each token in the bytes is the sum of the lengths before it."""
    names = tokens.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts = _token_bytes(ranks)
        sizes = np.diff(starts)
        for batch in batches:
            texts = []
            for ids in batch.column(names.index(ids_col)):
                ids = ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32)
                own = sizes[ids]
                offsets = np.cumsum(own) - own
                texts.append(data[np.arange(own.sum()) + np.repeat(starts[ids] - offsets, own)].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes)
    return tokens.mapInArrow(decoded, f"{schema}, decoded binary")


@cache
def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[[ord(c) for c in SPACES]] = SPACE
    return table


def cuts(text: bytes) -> np.ndarray:
    """Where the slices of a UTF-8 text begin, and its end, in bytes."""
    if text.isascii():
        points = np.frombuffer(text, np.uint8)
        places = None
    else:
        points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        places = np.append(np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80), len(text))
    n = len(points)
    kinds = _character_classes()[points]
    at = np.arange(n)
    starts = np.ones(n + 1, bool)
    starts[1:n] = kinds[1:] != kinds[:-1]
    run = np.maximum.accumulate(np.where(starts[:n], at, 0))

    # The last white space before a word is a slice of its own, or opens the word if it is a blank.
    space = kinds == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:])
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False

    # An apostrophe that opens a slice takes the ending after it along.
    marks = np.flatnonzero(points[:-1] == 39)
    marks = marks[starts[marks] & (run[marks] == marks) & (kinds[marks + 1] == LETTER)]
    for mark in marks.tolist():
        ending = "".join(map(chr, points[mark + 1:mark + 3]))
        length = 1 if ending[0] in SHORT_ENDINGS else 2 if ending in LONG_ENDINGS else 0
        if length:
            starts[mark + 1] = False
            starts[mark + 1 + length] = True
    found = np.flatnonzero(starts)
    return found if places is None else places[found]


def slices(text: bytes) -> list[bytes]:
    """The slices of a text within which pairs are merged."""
    if not text:
        return []
    ends = cuts(text).tolist()
    return [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]


class PairMerger(dict):
    """Ids of each slice as packed 32-bit numbers, merged once while it is cached."""

    limit = 1 << 18

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        found = self[piece] = np.array([self.ranks[p] for p in self.merged(piece)], np.int32).tobytes()
        return found

    def merged(self, piece: bytes) -> list[bytes]:
        """Merge the pair of lowest rank, the leftmost first, until none is left."""
        if piece in self.ranks:
            return [piece]
        if len(piece) > 200:
            return self._merged_long(piece)
        parts = [piece[k:k + 1] for k in range(len(piece))]
        pairs = [self.ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (least := min(pairs)) < 1 << 30:
            k = pairs.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = self.ranks.get(parts[k - 1] + parts[k], 1 << 30)
            if k < len(pairs):
                pairs[k] = self.ranks.get(parts[k] + parts[k + 1], 1 << 30)
        return parts

    def _merged_long(self, piece: bytes) -> list[bytes]:
        """The same for long slices, with a heap of pairs and links between parts."""
        from heapq import heapify, heappop, heappush

        n = len(piece)
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(rank, k, k + 2) for k in range(n - 1) if (rank := self.ranks.get(piece[k:k + 2])) is not None]
        heapify(heap)
        while heap:
            _, k, stop = heappop(heap)
            middle = end[k]
            if middle == 0 or middle >= n or end[middle] != stop:
                continue
            end[k], end[middle] = stop, 0
            if stop < n:
                before[stop] = k
                if (rank := self.ranks.get(piece[k:end[stop]])) is not None:
                    heappush(heap, (rank, k, end[stop]))
            if k and (rank := self.ranks.get(piece[before[k]:stop])) is not None:
                heappush(heap, (rank, before[k], stop))
        parts, k = [], 0
        while k < n:
            parts.append(piece[k:end[k]])
            k = end[k]
        return parts


def _parsed(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@cache
def _merger(ranks: bytes) -> PairMerger:
    return PairMerger(_parsed(ranks))


@cache
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens end to end, and where each begins."""
    tokens = {rank: token for token, rank in _parsed(ranks).items()}
    ordered = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(ordered), np.uint8), np.cumsum([0, *map(len, ordered)])
