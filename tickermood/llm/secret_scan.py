"""Detect and redact credentials, including those inside nested encodings.

Each text seeds a worklist. Each layer is scanned for secrets, and any decodable content in it is queued as a new
layer, until no new layers remain. A layer with the same content and source span as an earlier one is a cycle and is
skipped. Findings are mapped back through all layers to character offsets in the original text. No step needs a
shuffle, and both operators also support streaming DataFrames.

A long compressed stream is scanned to its end in overlapping chunks. It is also reported as opaque, since a match
longer than the overlap may span two chunks. Nested layers can expand without bound, so each encoded segment of the
text has its own decode budget. Content that exceeds the budget is reported only as opaque.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length, struct

from tickermood.llm.frames import select_texts, text_or_empty
from tickermood.llm.tasks import Columns, map_slices, ship_library
from tickermood.llm.unwrapping import COMPRESSIONS, MAX_INFLATED, Span, unwrap

# Maps each kind of secret to (regex, capture group, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Encoded content too large to decode at once, such as a decompression bomb. It is reported rather than assumed safe.
OPAQUE = "opaque"
KINDS = (*SECRET_PATTERNS, OPAQUE)
MASK = "[REDACTED]"

_PATTERNS = {
    kind: (re.compile(pattern), *rest)
    for kind, (pattern, *rest) in SECRET_PATTERNS.items()
}
_MAX_EXPANSION = 64
_FINDINGS = (
    "array<struct<kind: string, start: int, end: int, encodings: array<string>>>"
)


class Finding(NamedTuple):
    """A secret's span in code points (end exclusive) and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


class _DecodePath(NamedTuple):
    """A linked list of decoding steps that maps a layer back to the original text."""

    encoding: str
    locate: Callable[[int, int], Span]
    outer: _DecodePath | None


def _resolve_source_span(
    path: _DecodePath | None, start: int, end: int
) -> tuple[int, int, tuple[str, ...]]:
    encodings = []
    while path:
        encodings.append(path.encoding)
        (start, end), path = path.locate(start, end), path.outer
    return start, end, tuple(reversed(encodings))


def _find_pattern_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        )


class _DecodeBudget:
    """Tracks how many more characters may be decoded from one encoded segment of a text."""

    def __init__(self, text: str) -> None:
        self.left = _MAX_EXPANSION * len(text) + 4 * MAX_INFLATED

    def spend(self, layer: str) -> bool:
        """Deduct the layer's length and return whether it was within budget."""
        self.left -= len(layer)
        return self.left >= 0


def find_secrets(text: str) -> list[Finding]:
    """Return all findings sorted by start, then kind. A span found in several layers is reported for the outermost."""
    return _search(text, None)


def _search(text: str, chunk_budget: _DecodeBudget | None) -> list[Finding]:
    """Return the findings in an original text or, if ``chunk_budget`` is given, in a chunk of a long stream."""
    findings: dict[tuple[int, int, int], Finding] = {}
    seen = set()

    def record_finding(
        kind: str,
        path: _DecodePath | None,
        start: int,
        end: int,
        inner_encodings: tuple[str, ...] = (),
    ) -> None:
        start, end, encodings = _resolve_source_span(path, start, end)
        key = (start, KINDS.index(kind), end)
        finding = Finding(kind, start, end, encodings + inner_encodings)
        findings[key] = min(
            findings.get(key, finding), finding, key=lambda f: len(f.encodings)
        )

    def scan_layer(
        layer: str,
        path: _DecodePath | None,
        parent_budget: _DecodeBudget | None,
        is_decompressed: bool,
    ) -> Iterator[tuple]:
        """Record a layer's findings and yield the ``scan_layer`` arguments for each new nested layer."""
        for kind, start, end in _find_pattern_matches(layer):
            record_finding(kind, path, start, end)
        for encoding, decoded, locate in unwrap(layer):
            inner_path = _DecodePath(encoding, locate, path)
            budget = parent_budget or _DecodeBudget(text)
            if not isinstance(decoded, str):
                stream_findings = {(OPAQUE, ())}
                for chunk in (
                    takewhile(budget.spend, decoded) if is_decompressed else decoded
                ):
                    chunk_findings = _search(
                        chunk, budget if is_decompressed else _DecodeBudget(text)
                    )
                    stream_findings.update(
                        (finding.kind, finding.encodings) for finding in chunk_findings
                    )
                for kind, inner_encodings in sorted(stream_findings):
                    record_finding(kind, inner_path, 0, 1, inner_encodings)
            elif decoded and not budget.spend(decoded):
                record_finding(OPAQUE, inner_path, 0, len(decoded))
            elif decoded:
                layer_key = (
                    sha256(decoded.encode(errors="surrogatepass")).digest(),
                    _resolve_source_span(inner_path, 0, len(decoded))[:2],
                )
                if layer_key not in seen:
                    seen.add(layer_key)
                    yield decoded, inner_path, budget, is_decompressed or encoding in COMPRESSIONS
            if is_decompressed and budget.left < 0:
                # This entire layer is inside the stream that was just reported.
                break

    # Finish each encoded segment before starting the next, so only one budget's worth of data is in memory.
    for segment in scan_layer(text, None, chunk_budget, chunk_budget is not None):
        worklist = deque([segment])
        while worklist:
            worklist.extend(scan_layer(*worklist.popleft()))
    return [findings[key] for key in sorted(findings)]


def redact(text: str, mask: str = MASK) -> str:
    """Replace each run of overlapping or adjacent findings with a single ``mask``."""
    parts, cursor = [], 0
    for finding in find_secrets(text):
        if finding.start > cursor or not parts:
            parts += [text[cursor : finding.start], mask]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, findings)`` for every row using :func:`find_secrets`. Null and empty texts have no findings."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            [
                [finding._asdict() for finding in find_secrets(t)]
                for t in batch["text"].to_pylist()
            ],
        ]

    return map_slices(
        select_texts(documents), scan_batch, f"doc_id long, findings {_FINDINGS}"
    )


def redact_secrets(
    documents: DataFrame, mask: str = MASK, length_column: str | None = None
) -> DataFrame:
    """Mask secrets in the ``text`` column, preserving all rows and columns. A null text stays null.

    Where a text changes, ``length_column`` is set to its new length.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        originals = (text.as_py() for text in texts)
        return pa.array(
            [
                None if (masked := redact(text, mask)) == text else masked
                for text in originals
            ],
            pa.string(),
        )

    masked_df = documents.select(
        struct("*").alias("document"), redact_or_null(text_or_empty()).alias("masked")
    )
    document = col("document").withField("text", coalesce("masked", "document.text"))
    if length_column:
        document = document.withField(
            length_column, coalesce(length("masked"), col("document")[length_column])
        )
    return masked_df.select(document.alias("document")).select("document.*")
