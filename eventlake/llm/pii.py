"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Base kinds (email, ip, card, phone) follow fixed patterns and always count once
confirmed.  Further kinds (bank account numbers, national ids, local phone
numbers) are kept when their score, raised or lowered by the words before them,
reaches the threshold.  Offsets count code points; ends are exclusive.  A null
or empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])")

#: Words near a span that make a kind more likely, and words that make any kind less likely.
CONTEXT = {
    "email": {"email", "mail", "contact", "write"},
    "ip": {"ip", "address", "host", "server"},
    "card": {"card", "visa", "mastercard", "credit", "payment"},
    "phone": {"phone", "call", "tel", "mobile", "fax"},
    "iban": {"iban", "bank", "account", "transfer"},
    "national_id": {"ssn", "social", "security", "id"},
    "local_phone": {"phone", "call", "tel", "mobile", "fax"},
}
AGAINST = {"example", "sample", "order", "invoice", "isbn", "version", "serial"}
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.4, "local_phone": 0.4}
CONTEXT_CHARS = 60
_WORD = re.compile(r"[a-z]+")


@dataclass(frozen=True)
class Span:
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its mod-97 check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from each @ outwards, so long runs without one are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = len(before.rstrip(_LOCAL_PART)) + free
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, without words or numbers after them that look like further groups."""
    m = _IBAN.search(text)
    while m:
        end = m.end()
        while end > 0:
            account = text[m.start():end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod97(account):
                yield m.start(), end
                break
            end = text.rfind(" ", m.start(), end)
        m = _IBAN.search(text, end if end > 0 else m.start() + 1)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose pattern and checksum or range both hold."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    yield from (("iban", *span) for span in _accounts(text))
    for kind, pattern in (("national_id", _NATIONAL_ID), ("local_phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def find_spans(text: str | None, threshold: float = 0.5) -> list[Span]:
    """All personal data in a text, by start and then kind.

    A span of a further kind is dropped if it overlaps a base span.
    """
    if not text or not any(c in text for c in "@0123456789"):
        return []
    base, more = [], []
    for kind, start, end in _proposals(text):
        near = set(_WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower()))
        score = BASE_SCORE[kind] + 0.3 * bool(near & CONTEXT[kind]) - 0.3 * bool(near & AGAINST)
        (base if kind in BASE_KINDS else more).append(Span(kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    taken = sorted((s.start, s.end) for s in base)
    for s in more:
        if s.score >= threshold and not any(a < s.end and s.start < b for a, b in taken):
            base.append(s)
    return sorted(base, key=lambda s: (s.start, KINDS.index(s.kind)))


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def private_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, score) of every row of ``docs``."""
    source = docs.select("doc_id", "text")
    schema = T.StructType([source.schema["doc_id"], T.StructField("spans", SPANS)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("score", pa.float64())]))
        for batch in batches:
            found = [[vars(s) for s in find_spans(text.as_py(), threshold)] for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return source.mapInArrow(find, schema)
