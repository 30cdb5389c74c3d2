"""Decode a single layer of the encodings that may hide a secret.

Decoded bytes are stored as Latin-1 text (one character per byte), so the same patterns can scan every layer.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain
from typing import NamedTuple

import zstandard

Span = tuple[int, int]

# Decompressed output larger than this is yielded in overlapping chunks.
MAX_INFLATED = 16 << 20
_CHUNK_OVERLAP = 1 << 20


class Unwrapped(NamedTuple):
    """A decoded segment and a mapping from its spans to source spans. Long output is an iterator of chunks."""

    encoding: str
    text: str | Iterator[str]
    locate: Callable[[int, int], Span]


def _unescape_unicode(escape: str) -> str:
    if escape[0] == "&":
        return html.unescape(escape)
    if escape[0] in "\\%":
        if len(escape) == 2:
            return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])
        return chr(min(int(escape[2:].strip("{}"), 16), 0x10FFFF))
    if len(escape) > 1:
        return escape.encode("latin-1").decode()
    return (
        unicodedata.normalize("NFKC", escape) if "\uff01" <= escape <= "\uff5e" else ""
    )


_UNICODE_ESCAPES = (
    r"\\(?:u[0-9a-fA-F]{4}|u\{[0-9a-fA-F]{1,6}\}|U[0-9a-fA-F]{8}|x[0-9a-fA-F]{2}|[\\/\"'nr])",
    r"%u[0-9a-fA-F]{4}",
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|amp|apos|colon|equals|lowbar|plus|quot|sol);",
    # Full-width and invisible characters, both as code points and as UTF-8 byte sequences.
    "[\uff01-\uff5e\x00\u00ad\u200b-\u200d\u2060\ufeff]",
    "[\xe2\xef][\x80-\xbf]{2}",
)
# Encodings decoded by substitution: (prefilter pattern, escape pattern, replacement function).
_ESCAPES = {
    "url": (
        re.compile("%"),
        re.compile("%[0-9a-fA-F]{2}"),
        lambda escape: chr(int(escape[1:], 16)),
    ),
    "unicode": (
        re.compile("[\\\\%&\uff01-\uff5e\x00\u00ad\u200b-\u200d\u2060\ufeff\x80-\xbf]"),
        re.compile("|".join(_UNICODE_ESCAPES)),
        _unescape_unicode,
    ),
    "wrapped": (
        re.compile(r"\n(?<=[\w+/\r-]{60}\n)", re.ASCII),
        re.compile(r"(?<=[\w+/-]{60})\r?\n(?=[\w+/-])", re.ASCII),
        lambda _: "",
    ),
}

# The shortest secret is 12 characters long, or 16 when base64-encoded.
_BASE64 = re.compile(r"(?<![\w+/-])([\w+/-]{16,})={0,2}", re.ASCII)
_URL_SAFE_TO_STANDARD = bytes.maketrans(b"-_", b"+/")


class _ZstdDecompressor:
    """Adapts a Zstandard stream to the standard library's decompressor interface."""

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()

    def decompress(self, data: bytes, max_length: int) -> bytes:
        """Decompress all of ``data``. ``max_length`` is ignored because one input block is too small to reach it."""
        return self._stream.decompress(data)

    def __getattr__(self, name: str) -> object:
        return getattr(self._stream, name)


# Magic bytes and decompressor factory for each codec.
_COMPRESSION_CODECS = {
    "gzip": ("\x1f\x8b\x08", partial(zlib.decompressobj, 31)),
    "zlib": ("x[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", partial(lzma.LZMADecompressor, memlimit=128 << 20)),
    "zstd": ("\\(\xb5/\xfd", _ZstdDecompressor),
}
COMPRESSIONS = frozenset(_COMPRESSION_CODECS)
_MAGIC_PATTERNS = {
    name: re.compile(magic) for name, (magic, _) in _COMPRESSION_CODECS.items()
}
# Most long words are valid base64 but decode to garbage, so require text or a compressed stream in the output.
_TEXT_OR_MAGIC_PATTERN = re.compile(
    "|".join(
        [
            "(?:[ -~\x00]|[\xe2\xef][\x80-\xbf]{2}){12}",
            *(magic for magic, _ in _COMPRESSION_CODECS.values()),
        ]
    )
)
_DECOMPRESS_STEP = 128


def unwrap(text: str) -> Iterator[Unwrapped]:
    """Yield every candidate single-layer decoding of a segment of ``text``."""
    for name, (prefilter, pattern, unescape) in _ESCAPES.items():
        if prefilter.search(text):
            for line_matches in _group_matches_by_line(text, pattern):
                yield Unwrapped(name, *_unescape_line(text, line_matches, unescape))
    for match in _BASE64.finditer(text):
        yield from _decode_base64(match)
    for name, magic in _MAGIC_PATTERNS.items():
        for match in magic.finditer(text):
            yield from _decompress(text, match.start(), name)


def _group_matches_by_line(text: str, pattern: re.Pattern) -> Iterator[list[re.Match]]:
    line_matches = []
    for match in pattern.finditer(text):
        if line_matches and text.find("\n", line_matches[-1].end(), match.start()) >= 0:
            yield line_matches
            line_matches = []
        line_matches.append(match)
    if line_matches:
        yield line_matches


def _unescape_line(
    text: str, escapes: list[re.Match], unescape: Callable[[str], str]
) -> tuple[str, Callable[..., Span]]:
    """Return the unescaped line and its source span mapping. Its parts alternate between literal text and escapes."""
    line_start = text.rfind("\n", 0, escapes[0].start()) + 1
    line_end = text.find("\n", escapes[-1].end())
    source_offsets = [
        line_start,
        *(bound for match in escapes for bound in match.span()),
        line_end % (len(text) + 1),
    ]
    parts = [text[start:end] for start, end in zip(source_offsets, source_offsets[1:])]
    parts[1::2] = map(unescape, parts[1::2])
    decoded_offsets = list(accumulate(map(len, parts), initial=0))

    def to_source_span(position: int) -> Span:
        index = bisect_right(decoded_offsets, position) - 1
        source_pos = source_offsets[index] + position - decoded_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (source_pos, source_pos + 1)
        )

    return "".join(parts), lambda start, end: (
        to_source_span(start)[0],
        to_source_span(end - 1)[1],
    )


def _decode_base64(match: re.Match) -> Iterator[Unwrapped]:
    """Try decoding at each of the first four offsets, since unrelated characters may precede the payload."""
    encoded = match[1].encode().translate(_URL_SAFE_TO_STANDARD)

    def to_source_span(offset: int, size: int, start: int, end: int) -> Span:
        payload_start = match.start() + offset
        return payload_start + start * 4 // 3, (
            match.end() if end == size else payload_start - (-end * 4 // 3)
        )

    for offset in range(min(4, len(encoded) - 15)):
        size = (len(encoded) - offset) * 3 // 4
        decoded = binascii.a2b_base64(
            encoded[offset:] + b"A" * ((offset - len(encoded)) % 4)
        )[:size].decode("latin-1")
        if _TEXT_OR_MAGIC_PATTERN.search(decoded):
            yield Unwrapped("base64", decoded, partial(to_source_span, offset, size))


def _decompress(text: str, start: int, name: str) -> Iterator[Unwrapped]:
    """Decompress a stream until EOF, truncation or corruption. Every output span maps to the whole stream."""
    # Assume the stream extends to the end of the text until it has been fully read.
    end = len(text)

    def iter_chunks() -> Iterator[str]:
        nonlocal end
        decompressor, buffer, position, has_more = (
            _COMPRESSION_CODECS[name][1](),
            bytearray(),
            start,
            False,
        )
        try:
            while (has_more or position < len(text)) and not decompressor.eof:
                block = (
                    b""
                    if has_more
                    else text[position : position + _DECOMPRESS_STEP].encode(
                        "latin-1", "replace"
                    )
                )
                position += len(block)
                output = decompressor.decompress(block, MAX_INFLATED)
                buffer += output
                has_more = len(output) == MAX_INFLATED
                if len(buffer) > MAX_INFLATED:
                    yield buffer.decode("latin-1")
                    del buffer[:-_CHUNK_OVERLAP]
            position -= len(decompressor.unused_data)
        except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
            pass
        end = position
        yield buffer.decode("latin-1")

    chunks = iter_chunks()
    if first := next(chunks):
        yield Unwrapped(
            name,
            first if len(first) <= MAX_INFLATED else chain([first], chunks),
            lambda *_: (start, end),
        )
