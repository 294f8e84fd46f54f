"""Fill-in-the-middle training texts, cut between words that memoized chunks count.

A rolling hash cuts every text into chunks whose ends depend on nearby bytes only, so texts
that share passages share chunks. What a chunk adds to a text's count of words is worked out
once and remembered under its content; the counts of a text's chunks, joined at their
borders, tell in which chunk a cut falls, and only that one is looked at again.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import mix, slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
#: Least and most bytes of a chunk, and the bits of the rolling hash that are zero at its end.
LEAST, MOST, ZEROS = 256, 16384, 10
#: Bytes of chunks that a task remembers before it starts anew.
REMEMBERED = 32 << 20
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_INNER = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_WORD, _BLANK = re.compile(rb"[^\x20\x09-\x0D]+"), re.compile(rb"[\x20\x09-\x0D]")


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where chunks may end: places after which the hash of the last 32 bytes has enough zeros."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        h[step:] += h[:-step] << np.uint32(step)
    return (np.flatnonzero(h >> np.uint32(32 - ZEROS) == 0) + 1).tolist()


def characters(raw: bytes) -> int:
    return len(raw.translate(None, _INNER))


class Chunks:
    """Summaries of chunks under their whole content, so a shared summary is always the right one."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, bool, bool, int]] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool, int]:
        """Words, whether the chunk begins and ends inside one, and characters."""
        found = self.known.get(chunk)
        if found is None:
            found = (len(chunk.split()), not chunk[:1].isspace(), not chunk[-1:].isspace(), characters(chunk))
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


class CountedText:
    """One text with its words and characters counted up to every chunk."""

    def __init__(self, raw: bytes, ends: list[int], offset: int, chunks: Chunks):
        """``ends`` are possible chunk ends in a longer array, in which this text starts at ``offset``."""
        self.raw, self.starts, self.joined, self.words, self.characters = raw, [], [], [0], [0]
        at, inside = 0, False
        while at < len(raw):
            k = bisect_left(ends, offset + at + LEAST)
            end = min(ends[k] - offset if k < len(ends) else len(raw), at + MOST, len(raw))
            words, opens, closes, n = chunks.summary(raw[at:end])
            self.starts.append(at)
            self.joined.append(inside and opens)
            self.words.append(self.words[-1] + words - self.joined[-1])
            self.characters.append(self.characters[-1] + n)
            at, inside = end, closes
        #: Words with the white space before them; white space at the end counts as one more.
        self.units = self.words[-1] + (bool(raw) and not inside)

    def cut(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first so many units."""
        if units == 0:
            return 0, 0
        if units > self.words[-1]:
            return len(self.raw), self.characters[-1]
        k = bisect_left(self.words, units) - 1  # the chunk in which the last of these words begins
        start = self.starts[k]
        chunk = self.raw[start:self.starts[k + 1] if k + 1 < len(self.starts) else None]
        word = next(islice(_WORD.finditer(chunk), units - self.words[k] + self.joined[k] - 1, None))
        after = _BLANK.search(self.raw, start + word.start())
        end = after.start() if after else len(self.raw)
        return end, self.characters[k] + characters(self.raw[start:end])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document's whole text.

    ``n`` counts words, each with the white space before it, and white space at the end as one
    more. ``percent`` of the texts are cut after two random counts of these and written as
    prefix, suffix, middle (``psm``) or, ``suffix_first`` percent of them, as suffix, prefix,
    middle (``spm``), each part behind its mark. The others stay ``plain``, as do empty texts
    and texts that hold a mark; they have no lengths. The choice depends on ``seed`` and
    ``doc_id`` alone, so reruns agree, repeated rows come out alike and rows without an id share
    one draw. A NULL text is empty. Other columns are ignored.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, end, data, bounds in slices(batch.column(1)):
                ends, whole, rows = chunk_ends(data), data.tobytes(), []
                for i in range(end - first):
                    raw, doc = whole[bounds[i]:bounds[i + 1]], ids[first + i]
                    text = CountedText(raw, ends, int(bounds[i]), chunks)
                    digest = hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()
                    one, two, some, order = (int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))
                    if not raw or some % 100 >= percent or any(m in raw for m in MARKS):
                        rows.append((doc, text.units, "plain", None, None, raw))
                        continue
                    (a, before), (b, until) = map(text.cut, sorted((one % (text.units + 1), two % (text.units + 1))))
                    p, s, m = (mark + part for mark, part in zip(MARKS, (raw[:a], raw[b:], raw[a:b]), strict=True))
                    spm = order % 100 < suffix_first
                    rows.append((doc, text.units, "spm" if spm else "psm", before, until - before, (s + p if spm else p + s) + m))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])
    return (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .mapInArrow(transform, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its form and output."""
    def part(mark: str) -> Column:
        found = F.split_part(output, F.lit(mark), F.lit(2))
        for other in (PREFIX, SUFFIX, MIDDLE):
            found = F.split_part(found, F.lit(other), F.lit(1))
        return found

    return F.when(form == "plain", output).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
