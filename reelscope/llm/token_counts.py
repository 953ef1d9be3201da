"""Token counts of the sections of documents.

A whole document is encoded once. The tokens' places in its bytes give their character
spans, and these are joined to the spans of its sections. A token that crosses a border
between sections counts for exactly one of them, by a rule that the caller names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.byte_bpe import PairMerger, _merger, slices

RULES = ("first", "last", "most")


def count_tokens(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n", rule: str = "most",
) -> DataFrame:
    """Tokens of each section of every text. Sections end with ``separator``, which
    belongs to the section before it. One row per section: the id, ``section`` (from 0),
    ``start`` and ``end`` (characters), ``n_tokens`` and ``n_crossing``, the counted
    tokens that reach into other sections.

    A token belongs to the section with its ``first`` or ``last`` character, or to the
    one with the ``most`` of its characters, the earlier one if two have as many. The
    counts of a text add up to its tokens. A NULL or empty text is one empty section.
    Repeated rows are counted like others. Other columns are ignored."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, sizes = _merger(ranks), _token_sizes(ranks)
        for batch in batches:
            rows, tables = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                starts = section_starts(text, separator)
                own, crossing = attributed(*character_spans(text, sizes[token_ids(text, merger)]), starts, rule)
                rows.append(len(starts))
                tables.append((np.arange(len(starts)), starts, np.append(starts[1:], len(text)), own, crossing))
            if tables:
                of = np.repeat(np.arange(len(rows)), rows)
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*tables, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(of)), *columns], names=["id", "section", "start", "end", "n_tokens", "n_crossing"]
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        counted, f"id {dict(docs.dtypes)[id_col]}, section long, start long, end long, n_tokens long, n_crossing long"
    ).withColumnRenamed("id", id_col)


@cache
def _token_sizes(ranks: bytes) -> np.ndarray:
    """The length in bytes of each token."""
    tokens = _merger(ranks).ranks
    sizes = np.zeros(max(tokens.values()) + 1, np.int64)
    sizes[list(tokens.values())] = [len(t) for t in tokens]
    return sizes


def token_ids(text: str, merger: PairMerger) -> np.ndarray:
    """Ids of the tokens of a whole text, however long its words or blanks are."""
    return np.frombuffer(b"".join(map(merger.__getitem__, slices(text.encode()))), np.int32)


def section_starts(text: str, separator: str) -> np.ndarray:
    """The first character of each section; text after the last separator is one more."""
    starts, at = [0], text.find(separator)
    while at >= 0 and at + len(separator) < len(text):
        starts.append(at + len(separator))
        at = text.find(separator, starts[-1])
    return np.array(starts)


def character_spans(text: str, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token, from the tokens' lengths in bytes. A token
    that holds part of a character spans all of it."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    if text.isascii():
        return starts, ends
    first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(first_bytes) - 1
    return character[starts], character[ends - 1] + 1


def attributed(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and those among them that cross a border."""
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    crossing = np.flatnonzero(first != last)
    chosen = last if rule == "last" else first
    if rule == "most":
        for k in crossing.tolist():
            borders = np.clip(np.append(sections[first[k]:last[k] + 1], ends[k]), starts[k], ends[k])
            chosen[k] = first[k] + np.diff(borders).argmax()
    return np.bincount(chosen, minlength=len(sections)), np.bincount(chosen[crossing], minlength=len(sections))
