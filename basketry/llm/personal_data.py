"""Personal data in texts: fixed patterns, widened by spans that weak labelers agree on.

Spans that match a fixed pattern always count. Looser patterns propose more spans, and
three kinds of labelers vote on each: its form, word lists against the words before it,
and its direct neighbours. Expectation-maximisation over all votes of the corpus
estimates how reliable each labeler is and how likely each proposal is personal data;
a logistic classifier trained on those estimates, from the votes and the span's shape,
decides. The driver sees counts of vote patterns, never spans.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored
from .text import utf8

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Kinds that fixed patterns find; all kinds have looser patterns but ip.
FIXED = KINDS[:4]
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match cannot start inside a row of digits: if it could, it would start where the row does.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_AT = re.compile(r"[\[(]at[\])]", re.I)
LOOSE = {
    "email": re.compile(r"(?<![\w.])[A-Za-z0-9_.+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63}){1,5}", re.I),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "secret": re.compile(r"(?<![\w-])[A-Za-z0-9_-]{16,128}(?![\w-])"),
}
#: Words before a span that speak for its kind, and words that speak against personal data.
SPEAKS_FOR = {
    "email": {"mail", "email", "e-mail", "contact", "write", "reach"},
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "payment"},
    "phone": {"phone", "tel", "call", "mobile", "cell", "fax", "contact"},
    "secret": {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "auth"},
}
SPEAKS_AGAINST = {"isbn", "issn", "doi", "order", "invoice", "version", "page", "item", "sku", "commit", "sha", "md5"}
_WORD = re.compile(r"[a-z_-]+")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of all matches of the fixed patterns, in code points, sorted."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # from each @ outwards, so that long words cost no more than their length
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m.group().split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_DIGIT.findall(m.group())) <= 15:
            found.append((3, *m.span()))
    return found


def votes(kind: str, text: str, start: int, end: int) -> str:
    """One letter per labeler: + for personal data, - against it, 0 for no opinion."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = sum(map(str.isdigit, span))
    words = set(_WORD.findall(before.lower())[-4:])
    form = {"card": lambda: luhn(re.sub("[ -]", "", span)), "email": lambda: "dot" in span.lower() or "." in span,
            "phone": lambda: span.lstrip("(")[0] in "23456789", "secret": lambda: digits >= 3 and digits < len(span)}[kind]()
    mixed = len(set(span)) >= 8 and (kind != "secret" or digits >= len(span) // 5)
    near = before.rstrip(" \"'")[-1:]
    return "".join("+0-"[1 - v] for v in (
        1 if form else -1, 1 if words & SPEAKS_FOR[kind] else -1 if words & SPEAKS_AGAINST else 0,
        1 if near in ("=", ":") else -1 if near in ("#", "/", "$") else 0, 1 if mixed else -1))


def proposed_spans(text: str, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """``kind, start, end, pattern`` of loose matches that no fixed span overlaps; a pattern is kind, votes and shape."""
    found, taken = [], [s[1:] for s in fixed]
    if not (_DIGIT.search(text) or _AT.search(text)):
        return found
    for kind, pattern in LOOSE.items():
        # Matches of one pattern never overlap, so only spans of the kinds before can be in the way.
        taken.sort()
        starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        for m in pattern.finditer(text):
            start, end = m.span()
            before = bisect_left(starts, end)  # spans that start before this one ends
            if kind == "secret" and not _DIGIT.search(m.group()) or before and ends[before - 1] > start:
                continue
            shape = f"{min(9, (end - start) // 8)}{9 * sum(map(str.isdigit, m.group())) // (end - start)}"
            found.append((KINDS.index(kind), start, end, f"{kind}{votes(kind, text, start, end)}{shape}"))
            taken.append((start, end))
    return found


def reliabilities(votes: np.ndarray, n: np.ndarray, certain: bool = False, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    ``votes`` holds -1, 0 or 1 per pattern and labeler, ``n`` how often each pattern
    occurs. A labeler's votes are smoothed towards being right four times in five. With ``certain`` the
    first labeler's reliability is known, not estimated: it is wrong once in a thousand times.
    """
    p = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for _ in range(rounds):
        share = (p @ n + 1) / (n.sum() + 2)
        odds = np.full(len(n), np.log(share / (1 - share)))
        for k in range(votes.shape[1]):
            for v, right in ((1, 0.8), (-1, 0.2)):
                own, said = votes[:, k] == v, votes[:, k] != 0
                if certain and k == 0:
                    odds[own] += v * np.log(999)
                    continue
                yes = ((p * n)[own].sum() + 10 * right) / ((p * n)[said].sum() + 10)
                no = (((1 - p) * n)[own].sum() + 10 * (1 - right)) / (((1 - p) * n)[said].sum() + 10)
                odds[own] += np.log(yes / no)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def accepted_patterns(counts: list[tuple[str, int]]) -> list[str]:
    """The patterns that the final classifier takes for personal data."""
    good = []
    for kind in LOOSE:
        own = [(p[len(kind):], n) for p, n in counts if p.startswith(kind)]
        if not own:
            continue
        n = np.array([n for _, n in own], float)
        said = np.array([["-0+".index(c) - 1 for c in p[:4]] for p, _ in own])
        p = reliabilities(said, n, certain=kind == "card")  # by its check digit, as in the fixed pattern
        shape = np.array([[int(c) / 9 for c in q[4:]] for q, _ in own])
        x, w = np.column_stack([np.ones(len(own)), said, shape]), np.zeros(7)
        weight = np.sqrt(n) / np.sqrt(n).sum()  # so that rare patterns are not given up for frequent ones
        for _ in range(2000):  # logistic regression on the estimated probabilities
            w += 2 * (x.T @ (weight * (p - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
        good += [kind + q for (q, _), z in zip(own, x @ w, strict=True) if z > 0]
    return good


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` of every document's whole text.

    Counts and hash cover the fixed patterns; ``spans`` lists these and the accepted
    proposals as ``kind:start:end``, comma-joined, by kind and start. A NULL or empty text
    has none. Every row is judged by itself, repeated ones alike; other columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string())])
        for batch in batches:
            counts, hashes, spans = [], [], []
            for raw in batch.column(1):
                text = str(raw.as_buffer(), "utf-8", "replace")
                fixed = fixed_spans(text)
                counts.append([sum(k == i for k, _, _ in fixed) for i in range(len(FIXED))])
                listed = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in fixed)
                hashes.append(hashlib.sha256(listed.encode()).hexdigest())
                more = proposed_spans(text, fixed)
                spans.append([dict(zip(("kind", "start", "end", "pattern"), s, strict=True))
                              for s in [*((*s, "") for s in fixed), *more]])
            columns = [pa.array(c, pa.int64()) for c in zip(*counts, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(hashes, pa.string()), pa.array(spans, pa.list_(span))],
                                             names=["doc_id", *(f"n_{k}" for k in FIXED), "base_sha256", "found"])

    rows = stored(docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text")).mapInArrow(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                "found array<struct<kind int, start int, end int, pattern string>>"), "personal-data")
    seen = (rows.select(F.explode("found.pattern").alias("pattern")).where("pattern <> ''")
            .groupBy("pattern").count().orderBy("pattern").collect())
    good = F.array(F.lit(""), *map(F.lit, accepted_patterns([(r[0], r[1]) for r in seen])))
    kept = F.array_sort(F.filter("found", lambda s: F.array_contains(good, s["pattern"])))
    kind = F.array(*map(F.lit, KINDS))
    text = F.transform(kept, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"]))
    return rows.select("doc_id", *(f"n_{k}" for k in FIXED), "base_sha256", F.array_join(text, ",").alias("spans"))
