"""Tests for secret detection in plain text and nested encodings. All credentials here are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import lzma
import re
import zlib
from hashlib import sha256
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_document_rows, sort_rows
from tickermood.llm import queries, secret_scan
from tickermood.llm.secret_scan import (
    find_secrets,
    redact,
    redact_secrets,
    scan_secrets,
)
from tickermood.llm.unwrapping import MAX_INFLATED, Unwrapped

SECRET = "password=made-up-value"
ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "all bytes": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: "".join(
        chr(ord(c) + 0xFEE0) if "!" <= c <= "~" else c for c in text
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    **{
        module.__name__: lambda text, module=module: base64.b64encode(
            module.compress(text.encode())
        ).decode()
        for module in (gzip, zlib, bz2, lzma, zstandard)
    },
}


def find_plaintext_spans(text: str) -> list[tuple[str, int, int]]:
    flags = re.I | re.A
    assignments = re.finditer(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        text,
        flags,
    )
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 6]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@given(
    st.lists(
        st.sampled_from(
            [
                "ToKen",
                "toKen",
                "apikey",
                "=",
                ": ",
                "'",
                "AKIA",
                "0" * 8,
                "abc",
                "🙂",
                "%3D",
                "\n",
            ]
        )
    )
)
@settings(deadline=None, max_examples=500)
def test_plaintext_findings_match_reference_patterns(parts):
    text = "".join(parts)
    assert [
        finding[:3] for finding in find_secrets(text) if not finding.encodings
    ] == find_plaintext_spans(text)


@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=3))
@settings(deadline=None, max_examples=300)
def test_nested_encodings_map_back_to_source_offsets(encodings):
    encoded = SECRET
    for encoding in encodings:
        encoded = ENCODERS[encoding](encoded)
    text = f"🙂 first line\nsee {encoded} there"
    assert ("assign", 17, 17 + len(encoded)) in [
        finding[:3] for finding in find_secrets(text)
    ]
    assert redact(text) == "🙂 first line\nsee [REDACTED] there"


def test_finding_reports_encodings_and_span_within_blob():
    blob = base64.encodebytes(
        f"{'x' * 50} {SECRET}. and so on, and so forth".encode()
    ).decode()
    assert find_secrets(blob)[-1] == ("assign", 68, 100, ("wrapped", "base64"))
    url = "https://example.org/t/" + ENCODERS["all bytes"](ENCODERS["gzip"](SECRET))
    assert [finding.encodings for finding in find_secrets(url)] == [
        ("url", "base64", "gzip")
    ]
    assert redact(base64.b64encode(SECRET.encode("utf-16-le")).decode()).startswith(
        "[REDACTED]"
    )


def test_scans_truncated_stream_and_reports_decompression_bomb():
    # The first stream is intentionally truncated.
    assert [
        finding.kind
        for finding in find_secrets(ENCODERS["gzip"](f"{SECRET} and more")[:-14])
    ] == ["assign"]
    for codec in ("gzip", "bz2", "zstandard"):
        bomb = ENCODERS[codec](" " * (MAX_INFLATED + 1))
        assert [
            finding.kind
            for finding in find_secrets(f"{bomb} {ENCODERS['base64'](SECRET)}")
        ] == ["opaque", "assign"]


@pytest.mark.parametrize("name", ["gzip", "bz2"])
def test_large_compressed_stream_is_fully_scanned(name):
    # Both credentials are fake. The first one in the payload spans a chunk boundary in the bz2 stream.
    key = ENCODERS["base64"]("AKIA" + "X" * 16)
    blob = ENCODERS[name](
        f"{' ' * (2 * MAX_INFLATED - 5)}{SECRET}{' ' * (2 << 20)}{key}"
    )
    actual = {
        (f.kind, f.start, f.end, len(f.encodings))
        for f in find_secrets(f"see {blob} there")
    }
    assert actual == {
        (kind, 4, 4 + len(blob), depth)
        for kind, depth in [("assign", 2), ("access", 3), ("opaque", 2)]
    }


def test_exhausted_decode_budget_redacts_only_affected_span(monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_INFLATED", 0)
    blob = ENCODERS["gzip"](" " * 100_000)
    text = f"{blob} clean words {ENCODERS['base64'](ENCODERS['base64'](SECRET))}"
    assert [finding.kind for finding in find_secrets(text)] == ["opaque", "assign"]
    assert redact(text) == "[REDACTED] clean words [REDACTED]"


def test_scan_terminates_on_deep_nesting_and_cycles(monkeypatch):
    findings = find_secrets(SECRET.replace("=", "%" + "25" * 1200 + "3D"))
    assert [
        len(finding.encodings) for finding in findings if finding.kind == "assign"
    ] == [1201]
    monkeypatch.setattr(
        secret_scan,
        "unwrap",
        lambda t: [Unwrapped("mirror", t[::-1], lambda *_: (0, len(t)))],
    )
    assert find_secrets(SECRET[::-1]) == [("assign", 0, len(SECRET), ("mirror",))]


@given(
    st.text()
    | st.text("%\\&#;uUx{}d80f=\n\0​\xe2\x80")
    | st.binary().map(lambda b: "x\x9c" + b.decode("latin-1"))
)
@settings(deadline=None, max_examples=500)
def test_arbitrary_text_yields_valid_spans(text):
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in find_secrets(text)
    )


@pytest.mark.parametrize("odd_rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scans_and_redacts_edge_case_rows(spark, odd_rows):
    docs_df = documents(
        spark, [(doc_id, text and f"{text} {SECRET}") for doc_id, text in odd_rows]
    )
    scanned = scan_secrets(docs_df).collect()
    actual = [
        (row.doc_id, [f.start for f in row.findings if f.kind == "assign"])
        for row in scanned
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [len(text) + 1] if text else []) for doc_id, text in odd_rows
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text and f"{redact(text)} [REDACTED]") for doc_id, text in odd_rows
    ]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_secret_findings_query_counts_and_hashes_plaintext_findings(spark, sample_dir):
    expected = []
    for doc_id, text in read_document_rows(sample_dir):
        spans = find_plaintext_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(queries.secret_findings(spark, sample_dir).collect()) == sorted(
        expected
    )
