"""Removing word sequences that repeat anywhere in the corpus, by recompression.

A text's words are renamed in steps: runs of one symbol become a symbol, then pairs whose
first half lands left and second half right in a coin toss on their names. Names are
hashes of what they stand for, so all executors give the same name to the same words
without asking each other. Where a decision depended on neighbours, the symbol
remembers how far, so it is known which symbols any other text holding the same words
must have as well.

Every window of words is filed under the words around the longest such symbol inside it.
Equal windows therefore meet, however their texts differ outside, and one shuffle of a
row for every few windows finds all repeats; a hash of the whole window confirms them.
With the place they are filed under, the six bytes kept of a hash tell windows apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import document_key, mix, slices, utf8, word_hashes, word_spans

ROUNDS = 3
#: Text bytes whose windows one task compares.
TASK_BYTES = 8 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FAR = 1 << 40
_HALF = np.uint64(1 << 32)


def symbols(names: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, end, low, high, name`` of all symbols, step by step, single words first.

    Text ``i`` owns the words ``first[i]:first[i + 1]``. Any text with the words ``low:high`` has
    the symbol too; where that depends on the end of the text, the range is endless.
    """
    start = np.arange(len(names))
    end, text = start + 1, np.repeat(np.arange(len(first) - 1), np.diff(first))
    low, high = start, end
    yield start, end, low, high, names

    def beside(low: np.ndarray, high: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far a symbol reaches with its left, and with its right neighbour."""
        same = text[1:] == text[:-1]
        left, right = np.full(len(low), -_FAR), np.full(len(low), _FAR)
        left[1:][same] = np.minimum(low[1:], low[:-1])[same]
        right[:-1][same] = np.maximum(high[1:], high[:-1])[same]
        return left, right

    for step in range(ROUNDS):
        if len(names) < 2:
            return
        # Runs: where one ends depends on the symbols next to it.
        opens = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])])
        closes = np.r_[opens[1:], len(names)] - 1
        left, right = beside(low, high, text)
        times = closes - opens + 1
        start, end, low, high, text = start[opens], end[closes], left[opens], right[closes], text[opens]
        names = np.where(times > 1, mix(names[opens] ^ times.astype(np.uint64) * _BASE), names[opens])
        run = times > 1
        yield start[run], end[run], low[run], high[run], names[run]
        # Pairs: a left symbol joins a right one behind it.
        on_left = (mix(names + np.uint64(step)) & np.uint64(1)).astype(bool)
        joins = np.r_[on_left[:-1] & ~on_left[1:] & (text[1:] == text[:-1]), False]
        at = np.flatnonzero(joins)
        left, right = beside(low, high, text)
        low, high = np.where(on_left, low, left), np.where(on_left, right, high)
        low[at], high[at] = np.minimum(low[at], low[at + 1]), np.maximum(high[at], high[at + 1])
        low[at] = np.minimum(low[at], start[at])
        end = end.copy()
        end[at], names = end[at + 1], names.copy()
        names[at] = mix(names[at] * _BASE ^ names[at + 1])
        yield start[at], end[at], low[at], high[at], names[at]
        keep = np.r_[True, ~joins[:-1]]
        names, start, end, low, high, text = (x[keep] for x in (names, start, end, low, high, text))


def anchors(names: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``start, length`` of the longest symbol that each window of ``size`` words is sure to share.

    Of equally long symbols that with the lowest name is taken, then the leftmost.
    """
    own: list[list] = [[] for _ in range(size + 1)]
    for start, end, low, high, name in symbols(names, first):
        width = high - low
        rank = ((end - start).astype(np.uint64) << np.uint64(58) | (name >> np.uint64(38)) << np.uint64(32)
                | _HALF - np.uint64(1) - start.astype(np.uint64))
        for k in np.unique(width[width <= size]):
            at = width == k
            own[k].append((low[at], rank[at]))
    best = np.zeros(len(names), np.uint64)
    for parts in own[1:]:
        best[:-1] = np.maximum(best[:-1], best[1:])
        for low, rank in parts:
            np.maximum.at(best, low, rank)
    return (_HALF - np.uint64(1) - best % _HALF).astype(np.int64), (best >> np.uint64(58)).astype(np.int64)


class Words:
    """Hashes of word sequences within one slice of texts, each from two numbers per end."""

    def __init__(self, names: np.ndarray):
        power = np.cumprod(np.r_[np.uint64(1), np.full(len(names), _BASE)])
        self.undo = np.cumprod(np.r_[np.uint64(1), np.full(len(names), _BACK)])
        self.sums = np.r_[np.uint64(0), np.cumsum(names * power[:-1])]

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.undo[start] + (end - start).astype(np.uint64))


def _packed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :6].copy()


def _unpacked(data: np.ndarray) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, :6] = data.reshape(-1, 6)
    return whole.view(np.uint64).ravel()


def _bits(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every set bit of the 32-bit masks."""
    return np.nonzero(np.unpackbits(mask.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little"))


def _later(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one before them, by document and start; which are the first of their kind."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    more = np.r_[False, same] | np.r_[same, False]
    first, later = np.ones(len(hashes), bool), np.zeros(len(hashes), bool)
    own = order[more]
    own = own[np.lexsort((start[own], doc[own], hashes[own]))]
    opens = np.r_[True, hashes[own[1:]] != hashes[own[:-1]]][:len(own)]
    lead = own[opens][np.cumsum(opens) - 1] if len(own) else own
    later[own] = (doc[own] != doc[lead]) | (start[own] != start[lead])
    first[own[~opens]] = False
    return later, first


def _window_rows(column: pa.Array, ids: np.ndarray, size: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``place, doc, start, open, known, hashes``: windows filed together, up to 32 that follow each other.

    ``known`` marks windows that repeat an earlier one of the same slice; only the first of
    equal windows stays ``open`` and carries its hash.
    """
    for begin, _, data, bounds in slices(column):
        at, length, first = word_spans(data, bounds)
        count = np.maximum(np.diff(first) - size + 1, 0)
        if not count.sum():
            continue
        names = word_hashes(data, at, length)
        text = np.repeat(np.arange(len(count)), count)
        window = np.arange(len(text)) + (first[:-1] - np.r_[0, np.cumsum(count)[:-1]])[text]
        words = Words(names)
        where, long = (x[window] for x in anchors(names, first, size))
        key = words.between(where, where + long)
        # Symbols found in many texts are told apart by the words on the window's longer side.
        split, side = np.isin(key, frequent), window <= where - (size - long) // 2
        middle = where - (size - long) // 2
        low, high = np.where(side, middle, where), np.where(side, where + long, middle + 1 + size)
        at = np.flatnonzero(split)
        key[at] = words.between(low[at], high[at])
        hashes = words.between(window, window + size)
        start = window - first[text]
        later, lead = _later(hashes, ids[begin + text], start)
        new = np.r_[True, (text[1:] != text[:-1]) | (where[1:] != where[:-1]) | (long[1:] != long[:-1])
                    | split[1:] & (side[1:] != side[:-1])]
        row = np.cumsum(new) - 1
        opens = np.flatnonzero(new)
        bit = np.int64(1) << (np.arange(len(row)) - opens[row])
        masks = [np.add.reduceat(np.where(x, bit, 0), opens) for x in (lead, later)]
        # Rows with nothing left to compare can go anywhere.
        place = np.where(masks[0] > 0, key[opens], mix(window[opens].astype(np.uint64) ^ key[opens])) >> np.uint64(40)
        yield place.astype(np.int32), ids[begin + text[opens]], start[opens], *masks, hashes[lead]


def _frequent(docs: DataFrame, size: int, sample: int = 2000) -> np.ndarray:
    """Symbols that at least one in a hundred of about ``sample`` texts files windows under; they only balance the work."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for _, _, data, bounds in slices(batch.column(0)):
                at, length, first = word_spans(data, bounds)
                names = word_hashes(data, at, length)
                where, long = anchors(names, first, size)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                key = Words(names).between(where, where + long)
                found.append(np.unique(np.stack([text.astype(np.uint64), key]), axis=1)[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["name"])

    part = docs.count() // sample + 1
    own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select("text")
    rows = own.mapInArrow(find, "name long").groupBy("name").count().where(F.col("count") >= sample // 100)
    return np.array([r[0] for r in rows.collect()], np.int64).view(np.uint64)


def without_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: every text without the words that repeat earlier ones.

    A word goes if it lies in a window of ``size`` words whose sequence also starts earlier, in a
    document with a smaller id or before it in the same one; windows are judged on the
    texts as given. ``kept`` holds the other words, joined by one space, as UTF-8. Texts
    of fewer words, NULL and empty ones keep all they have. Rows that share an id count as
    one place: equal windows at the same start do not remove each other. A NULL id comes last; different
    texts without an id are different places.
    """
    if not 8 <= size <= 32:
        raise ValueError("size must be 8 to 32 words")
    docs = docs.select(document_key().alias("key"), utf8("text").alias("text"), F.col("doc_id").cast("long"))
    given, docs = docs, docs.select(F.col("key").alias("doc_id"), "text")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs, size))
    parts = (docs.agg(F.sum(F.length("text"))).head()[0] or 0) // TASK_BYTES + 1

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *columns, masks, known, hashes in _window_rows(batch.column(1), batch.column(0).to_numpy(), size, frequent.value):
                ends = np.r_[0, np.cumsum(np.bitwise_count(masks), dtype=np.int32)] * 6
                packed = pa.Array.from_buffers(pa.binary(), len(masks), [None, pa.py_buffer(ends.astype(np.int32)),
                                                                         pa.py_buffer(_packed(hashes))])
                place, doc, start = columns
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(doc), pa.array(start.astype(np.int64)), pa.array(masks | known << 32), packed],
                    names=["place", "doc_id", "start", "windows", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(*(b.column(i).to_numpy() for i in range(4)), next(slices(b.column(4), 1 << 62))[2]) for b in batches if len(b)]
        if not got:
            return
        filed, doc, start, windows, hashes = (np.concatenate(x) for x in zip(*got, strict=True))
        del got
        row, place = _bits(windows & 0xFFFFFFFF)
        hashes = _unpacked(hashes) | filed[row].astype(np.uint64) << np.uint64(48)
        later = _later(hashes, doc[row], start[row] + place)[0]
        known = windows >> 32 & 0xFFFFFFFF
        np.bitwise_or.at(known, row[later], np.int64(1) << place[later])
        own = known != 0
        yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(start[own]), pa.array(known[own])],
                                         names=["doc_id", "start", "repeats"])

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zipped = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([zipped.compress(t.as_py()) for t in batch.column(1)], pa.binary()), batch.column(2)],
                                             names=["key", "text", "doc_id"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unzipped = zstandard.ZstdDecompressor()
        for batch in batches:
            total, gone, kept = [], [], []
            for text, starts, masks in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                words = unzipped.decompress(text.as_py()).split()
                stay = np.ones(len(words), bool)
                if starts.is_valid:
                    row, place = _bits(masks.values.to_numpy())
                    at = starts.values.to_numpy()[row] + place
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, at, 1)
                    np.add.at(edge, at + size, -1)
                    stay = np.cumsum(edge[:-1]) == 0
                total.append(len(words))
                gone.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stay)] if gone[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])

    repeats = (docs.mapInArrow(file, "place int, doc_id long, start long, windows long, hashes binary")
               .repartition(parts, "place")
               .mapInArrow(compare, "doc_id long, start long, repeats long")
               .groupBy(F.col("doc_id").alias("key")).agg(F.collect_list("start").alias("starts"), F.collect_list("repeats").alias("repeats")))
    texts = given.mapInArrow(squeeze, "key long, text binary, doc_id long")  # less to shuffle
    return (texts.join(repeats, "key", "left").select("doc_id", "text", "starts", "repeats")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary"))
