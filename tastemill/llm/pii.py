"""PII detection and redaction using four fixed patterns, plus a trained tagger for what patterns cannot match.

The patterns match email addresses, IP addresses, card numbers and international phone numbers, and their spans
always take precedence. The tagger adds the kinds in its training data, such as names, street addresses and keys.
"""

import re
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.arrays import distinct, lengths_to_offsets, to_lists, to_structs
from tastemill.llm.shape_tagger import ShapeTagger, Span, Tokens
from tastemill.llm.texts import map_column

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind string, start long, end long, by_pattern boolean>>"

_EMAIL_LOCAL_CHARS = (string.ascii_letters + string.digits + "._%+-").encode()
_EMAIL_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERN = re.compile(rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def fit_tagger(
    labelled: DataFrame, enrichment: float = 100, max_rows: int = 20_000
) -> ShapeTagger:
    """Train a tagger on ``text`` and its ``spans`` of ``kind, start, end`` (code point offsets, end exclusive).

    PII is far more frequent in labelled data than in a corpus, so the odds of starting a span are divided by
    ``enrichment``. At most ``max_rows`` rows are used, sampled by hash. Null texts and incomplete spans are ignored,
    and a tagger trained without spans predicts none.
    """
    valid_spans = F.filter(
        "spans", lambda span: span["kind"].isNotNull() & (span["start"] < span["end"])
    )
    examples = labelled.where(F.col("text").isNotNull()).select(
        "text", valid_spans.alias("spans")
    )
    rows = examples.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    tokens = Tokens(rows["text"])
    labelled_spans = [
        Span(
            *(
                offset + len(row["text"][: span[boundary]].encode())
                for boundary in ("start", "end")
            ),
            span["kind"],
        )
        for row, offset in zip(rows.to_pylist(), tokens.text_offsets)
        for span in row["spans"] or ()
    ]
    return ShapeTagger.fit(tokens, labelled_spans, enrichment)


def detect_pii_spans(text: Column | str, tagger: ShapeTagger) -> Column:
    """Return all PII spans in a text as ``SPANS_TYPE``, sorted by start and then by ``BASE_KINDS`` order.

    Offsets are in code points. Spans from different patterns may overlap; tagger spans never overlap any other span.
    A null text has no spans.
    """
    return map_column(partial(_build_span_lists, tagger=tagger), SPANS_TYPE, text)


def redact(documents: DataFrame, tagger: ShapeTagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``[EMAIL]``, and update ``n_chars`` if present.

    Overlapping spans are merged and take the kind of the first. All rows are kept; null texts and other columns
    are unchanged.
    """
    redacted_text = map_column(partial(_redact_texts, tagger=tagger), "string", "text")
    redacted = documents.withColumn("text", F.coalesce(redacted_text, "text"))
    if "n_chars" not in documents.columns:
        return redacted
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def find_pattern_spans(text: bytes) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each of ``BASE_KINDS``, skipping those that fail validation."""
    # Anchor the search on the @ to keep it linear; attempting a match at every letter would not be.
    prev_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        search_start = max(prev_end, text.rfind(b"@", 0, domain.start()) + 1)
        if (
            start := search_start
            + len(text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        ) < domain.start():
            yield Span(start, prev_end := domain.end(), "email")
    for match in _IP_PATTERN.finditer(text):
        if all(
            int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in match[0].split(b".")
        ):
            yield Span(*match.span(), "ip")
    for match in _CARD_PATTERN.finditer(text):
        digits = [digit - ord("0") for digit in match[0].translate(None, b" -")]
        if (
            14 <= len(digits) <= 19
            and (
                sum(digits[-1::-2])
                + sum(_LUHN_DOUBLED_DIGITS[d] for d in digits[-2::-2])
            )
            % 10
            == 0
        ):
            yield Span(*match.span(), "card")
    for match in _PHONE_PATTERN.finditer(text):
        if 10 <= len(match[0].translate(None, b"+ ().-")) <= 15:
            yield Span(*match.span(), "phone")


def _find_spans(tokens: Tokens, tagger: ShapeTagger) -> tuple[list[Span], set[Span]]:
    """Return all spans in ``tokens.data`` sorted by start, and the subset matched by a pattern."""
    data = tokens.data
    offsets = tokens.text_offsets.tolist()
    pattern_spans = []
    candidate_positions = np.flatnonzero(
        (data - np.uint8(ord("0")) < 10) | (data == ord("@"))
    )
    for row in distinct(np.searchsorted(offsets, candidate_positions, "right") - 1):
        row_spans = find_pattern_spans(data[offsets[row] : offsets[row + 1]].tobytes())
        pattern_spans += [
            Span(offsets[row] + start, offsets[row] + end, kind)
            for start, end, kind in row_spans
        ]
    return sorted(
        pattern_spans + tagger.tag(tokens, pattern_spans), key=lambda span: span.start
    ), set(pattern_spans)


def _build_span_lists(texts: pa.Array, tagger: ShapeTagger) -> pa.ListArray:
    tokens = Tokens(texts)
    spans, pattern_spans = _find_spans(tokens, tagger)
    starts, ends = np.array([span[:2] for span in spans], np.int64).reshape(-1, 2).T
    rows = np.searchsorted(tokens.text_offsets, starts, "right") - 1
    continuation_offsets = np.flatnonzero(tokens.data >> 6 == 2)
    byte_offsets = np.stack([tokens.text_offsets[rows], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    span_structs = to_structs(
        kind=pa.array([span.kind for span in spans], pa.string()),
        start=starts - text_starts,
        end=ends - text_starts,
        by_pattern=np.array([span in pattern_spans for span in spans], bool),
    )
    return to_lists(
        span_structs, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    )


def _redact_texts(texts: pa.Array, tagger: ShapeTagger) -> pa.Array:
    """Return the redacted texts, with null for texts that need no redaction."""
    tokens = Tokens(texts)
    spans, _ = _find_spans(tokens, tagger)
    data = tokens.data.tobytes()
    bounds = np.searchsorted([span.start for span in spans], tokens.text_offsets)
    redacted = [None] * len(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        parts, cursor = [], tokens.text_offsets[row]
        for start, end, kind in spans[bounds[row] : bounds[row + 1]]:
            if start >= cursor:
                parts += [data[cursor:start], f"[{kind.upper()}]".encode()]
            cursor = max(cursor, end)
        redacted[row] = b"".join(
            [*parts, data[cursor : tokens.text_offsets[row + 1] - 1]]
        )
    return pa.array(redacted, pa.string())
