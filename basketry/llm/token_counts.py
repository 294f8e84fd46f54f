"""Token counts of documents under a public byte-level BPE vocabulary.

Each batch of texts is cut into pre-tokens. The pre-tokens not met before are
laid out as one ragged array of symbols, and in each step every pre-token merges
all places of its own lowest-ranked pair at once, until no pair has a rank. The
symbols left over are its tokens. Pre-tokens repeat a lot, so their counts are
remembered within a worker, in a table of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import utf8

#: How byte-level BPE cuts text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairRanks:
    """Merge ranks of a vocabulary file, looked up for whole arrays of symbol pairs."""

    def __init__(self, spec: dict):
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.symbols = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.symbols[byte] = ids[letter]
        key = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        rank = np.argsort(key)
        self.keys, self.rank = key[rank], rank
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)
        self.none = len(merges)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], self.none)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        size = np.array([len(w) for w in raw], np.int64)
        symbol, owner = self.symbols[np.frombuffer(b"".join(raw), np.uint8)], np.repeat(np.arange(len(raw)), size)
        tokens = size.copy()
        while len(symbol) > 1:
            rank = np.full(len(symbol), self.none)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.of(symbol[:-1], symbol[1:]), self.none)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            size = np.diff(np.r_[first, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, first), size)
            hit = (rank == lowest) & (rank < self.none)
            # In a row of overlapping places (aaa), every second one merges, from the left.
            at = np.flatnonzero(hit)
            if not len(at):
                break
            opens = np.r_[True, np.diff(at) > 1]
            at = at[(at - np.repeat(at[opens], np.diff(np.r_[np.flatnonzero(opens), len(at)]))) % 2 == 0]
            symbol[at] = self.made[rank[at]]
            tokens -= np.bincount(owner[at], minlength=len(tokens))
            keep = lowest < self.none  # pre-tokens without a ranked pair are done
            keep[at + 1] = False
            symbol, owner = symbol[keep], owner[keep]
        return tokens


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document's whole text.

    ``vocabulary`` is a byte-level BPE file (JSON) that the driver can read; its
    content travels with the job. Special strings inside a text count as one token;
    no begin or end token is added. A NULL or empty text has no tokens. Rows
    repeat and tie freely: each is counted by itself. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(json.load(f))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = PairRanks(spec.value), {}
        special = regex.compile("|".join(map(regex.escape, ranks.special)) or r"(?!)")
        for batch in batches:
            texts, counts = batch.column(1), np.zeros(len(batch), np.int64)
            for first in range(0, len(batch), 256):
                found = []
                for i in range(first, min(first + 256, len(batch))):
                    text = str(texts[i].as_buffer(), "utf-8", "replace") if texts[i].is_valid else ""
                    marks = special.findall(text) if ranks.special else ()
                    counts[i] = len(marks)
                    found.append([w for part in special.split(text) for w in SPLIT.findall(part)]
                                 if marks else SPLIT.findall(text))
                if len(known) > REMEMBERED:
                    known.clear()
                new = list({w for words in found for w in words}.difference(known))
                if new:
                    known.update(zip(new, ranks.count(new).tolist(), strict=True))
                for i, words in enumerate(found, first):
                    counts[i] += sum(map(known.__getitem__, words))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = utf8("text")
    return (docs.select("doc_id", text.alias("text"), F.length(text).cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
