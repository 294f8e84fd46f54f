"""Words of many texts at once: spans and hashes over a column's raw UTF-8 bytes.

A word is a longest run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are handled in slices of bounded size, so a
task's memory does not depend on how many rows Spark puts into a batch; one text
larger than a slice is handled whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The same words as a regular expression, for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20
_LONG_WORD = 256
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_P1, _P2 = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; NULL counts as an empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def document_key() -> Column:
    """The ``doc_id``; without one, a number from 2**62 up that the text decides."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * _P1
    h = (h ^ (h >> np.uint64(29))) * _P2
    return h ^ (h >> np.uint64(32))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``first row, end row, bytes, bounds`` of consecutive rows with about ``limit`` bytes.

    Row ``first + i`` owns ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, at, data = column.buffers()
    n = len(column)
    bounds = np.frombuffer(at, kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        own = bounds[first:end + 1]
        yield first, end, data[own[0]:own[-1]], own - own[0]
        first = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, lengths, first``: text ``i`` owns the words ``first[i]:first[i + 1]``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_BLANK[data], out=inside[1:-1])
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = bounds[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    opens[edge] = inside[1:-1][edge]
    closes[edge - 1] = inside[1:-1][edge - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time for all words together."""
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    h = mix(lengths.astype(np.uint64) * _P2 ^ (eight[starts] & _MASK[np.minimum(lengths, 8)]))
    left, at = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(left):
        rest = lengths[left] - at
        h[left] = mix(h[left] * _P1 ^ (eight[starts[left] + at] & _MASK[np.minimum(rest, 8)]))
        left, at = left[rest > 8], at + 8
    for i in np.flatnonzero(lengths > _LONG_WORD):
        h[i] = xxhash.xxh64_intdigest(data[starts[i]:starts[i] + lengths[i]].tobytes())
    return h


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with how often each occurs, or with the sum of its counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def kept_rows(docs: DataFrame, judge: Callable[[], Callable[[bytes], bool]]) -> DataFrame:
    """The documents whose whole text passes, with all their columns and without a shuffle.

    ``judge`` is called once in each task and returns the test for one text's UTF-8 bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for batch in batches:
            raw = batch.column(at).cast(pa.binary())
            yield batch.filter(pa.array([passes(text.as_py() or b"") for text in raw], pa.bool_()))

    at = docs.columns.index("text")
    return docs.mapInArrow(run, docs.schema)
