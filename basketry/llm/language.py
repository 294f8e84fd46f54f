"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams (one to three letters, white
space marking word ends) in order of frequency, counted over all labelled texts. A
text belongs to the language whose order is least out of place against its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import summed, utf8

PROFILE = 300
UNKNOWN = "und"
_GAP, _SHIFT = 32, np.uint64(21)


@cache
def _letters() -> np.ndarray:
    """The code point of every letter; white space for all else."""
    return np.array([i if chr(i).isalpha() else _GAP for i in range(0x110000)], np.uint32)


def ngrams(text: bytes) -> np.ndarray:
    """The n-grams of a text as numbers, 21 bits a letter, with repeats; empty if it has no letter."""
    points = np.frombuffer(str(text, "utf-8", "replace").lower().encode("utf-32-le"), "<u4")
    a = np.full(len(points) + 2, _GAP, np.uint64)
    a[1:-1] = _letters()[points]
    gap = a == _GAP
    keep = np.r_[True, ~(gap[1:] & gap[:-1])]
    a, gap = a[keep], gap[keep]
    if len(a) < 3:
        return np.empty(0, np.uint64)
    two = a[:-1] << _SHIFT | a[1:]
    return np.concatenate([a[~gap], two, (two[:-1] << _SHIFT | a[2:])[~gap[1:-1]]])


def _ranked(grams: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, equals in n-gram order."""
    keys, n = summed(grams)
    if len(n) > PROFILE:
        least = np.partition(n, len(n) - PROFILE)[len(n) - PROFILE]
        keys, n = keys[n >= least], n[n >= least]
    return keys[np.argsort(-n, kind="stable")][:PROFILE]


def language_profiles(docs: DataFrame) -> dict[str, list[int]]:
    """Per language its n-grams in rank order, from ``text`` and ``lang`` of every row.

    Rows without a language or a letter teach nothing. The driver receives
    ``PROFILE`` numbers for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own.setdefault(lang, []).append(summed(ngrams(text.as_py())))
                if len(own[lang]) == 500:
                    own[lang] = [summed(*map(np.concatenate, zip(*own[lang], strict=True)))]
            for lang, found in own.items():
                keys, n = summed(*map(np.concatenate, zip(*found, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(keys.view(np.int64)),
                                                  pa.array(n.astype(np.int64))], names=["lang", "gram", "n"])

    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = (docs.where("lang IS NOT NULL").select("lang", utf8("text").alias("text"))
            .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", best).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for r in rows:
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


class Profiles:
    """Compares texts with the profiles of all languages at once."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.array([g for x in profiles.values() for g in x], np.uint64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            own = np.array(profiles[name], np.uint64)
            self.ranks[np.searchsorted(self.grams, own), k] = np.arange(len(own))

    def nearest(self, text: bytes) -> tuple[str, float]:
        own = _ranked(ngrams(text)) if self.names else ()
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        there = self.ranks[at]
        apart = np.where(there < 0, PROFILE, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (PROFILE * len(own))


def languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    The score is 1 for a text ranked exactly like its language's profile and 0 for one
    that shares no n-gram with it. A NULL text, one without letters, and any text when
    there are no profiles are ``und`` with score 0. Of equally near languages the first
    by name is taken. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            lang, score = zip(*[known.nearest(text.as_py()) for text in batch.column(1)], strict=True) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double"))


def fold(folds: int):
    """Which of ``folds`` parts a document falls in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def with_known_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The documents written in some language; texts without one are rejected.

    Where ``lang`` is NULL it becomes the language of the text, so that later steps can rely on it; other columns
    are unchanged. Without profiles no language can be told, so only texts without a letter go.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Profiles(profiles)
        for batch in batches:
            texts = [text.as_py() or b"" for text in batch.column(at).cast(pa.binary())]
            if known.names:
                found = [known.nearest(text)[0] for text in texts]
                lang = pa.array([own or new for own, new in zip(batch.column(of).to_pylist(), found, strict=True)], batch.schema.field(of).type)
                batch = batch.set_column(of, batch.schema.field(of), lang)
                keep = [name != UNKNOWN for name in found]
            else:
                keep = [len(ngrams(text)) > 0 for text in texts]
            yield batch.filter(pa.array(keep, pa.bool_()))

    at, of = docs.columns.index("text"), docs.columns.index("lang")
    return docs.mapInArrow(run, docs.schema)
