"""Find and mask personal data: patterns propose, checksums confirm, context adjusts the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.  The first four are always reported when valid.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
BASE_KINDS = KINDS[:4]
#: A kind beyond the base kinds is reported from this score on.
MIN_SCORE = 0.5
CONTEXT_CHARS = 48

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_SSN = re.compile(r"\b(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\b")
_NOT_DIGIT = re.compile(r"[^0-9]")
#: Words near a span that make its kind likelier.
_CONTEXT = {
    "email": re.compile(r"(?i)\b(?:e-?mail|contact|write to|mailto)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|host|server|address)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|payment|credit|debit)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax)\b"),
    "iban": re.compile(r"(?i)\b(?:iban|bank|account|transfer)\b"),
    "ssn": re.compile(r"(?i)\b(?:ssn|social security|tax id)\b"),
}
#: Score without context: a checksum or a strict format weighs more than a loose pattern.
_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3}


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float


def luhn_valid(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(code: str) -> bool:
    """Whether an account number passes the mod-97 check."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Going from one @ to the next keeps long runs without one linear.
    done = 0
    at = text.find("@")
    while at >= 0:
        run = text[done:at]
        start = done + len(run.rstrip(_LOCAL_PART))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run.group().count(".") < 3:
            continue
        start, parts = run.start(), run.group().split(".")
        for four in zip(*[iter(parts)] * 4, strict=False):
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _matching(pattern: re.Pattern, text: str, valid) -> Iterator[tuple[int, int]]:
    return (m.span() for m in pattern.finditer(text) if valid(m.group()))


def find_spans(text: str | None) -> list[Span]:
    """Spans of personal data in code points, by start and then kind; none for a null text."""
    if not text:
        return []
    proposed = {
        "email": _emails(text),
        "ip": _addresses(text),
        "card": _matching(_CARD, text, lambda s: 12 <= len(d := _NOT_DIGIT.sub("", s)) <= 19 and luhn_valid(d)),
        "phone": _matching(_PHONE, text, lambda s: 9 <= len(_NOT_DIGIT.sub("", s)) <= 15),
        "iban": _matching(_IBAN, text, iban_valid),
        "ssn": _matching(_SSN, text, lambda s: True),
    }
    spans = []
    for kind, places in proposed.items():
        for start, end in places:
            near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
            score = min(1.0, _SCORE[kind] + 0.3 * bool(_CONTEXT[kind].search(near)))
            if kind in BASE_KINDS or score >= MIN_SCORE:
                spans.append(Span(start, end, kind, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def masked_text(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind, as in ``[EMAIL]``; of overlapping spans the first names the mask."""
    if not spans:
        return text
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done : span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def personal_data(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of (start, end, kind, score).

    A null or empty text has an empty array.  Repeated rows give repeated results.
    """
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(t.as_py())] for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(found, spans_type)})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<start long, end long, kind string, score double>>")


def with_personal_data_masked(documents: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by masks."""

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: masked_text(t, find_spans(t)), na_action="ignore")

    return documents.withColumn(text, mask(F.col(text)))


def personal_data_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many valid spans of each base kind, their digest and all spans as text."""
    found = personal_data(spark.read.parquet(f"{root}/documents.parquet"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds: list[str]) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(of(BASE_KINDS)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
