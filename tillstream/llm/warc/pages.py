"""Extract the visible text, title and links from HTTP response bodies."""

from __future__ import annotations

import html
import io
import re
import zlib
from contextlib import suppress

import pyarrow as pa

PAGE_SCHEMA = "text string, title string, links array<string>"
_ARROW_PAGE_TYPE = pa.struct(
    {"text": pa.string(), "title": pa.string(), "links": pa.list_(pa.string())}
)
# A body that decompresses beyond this limit is treated as a decompression bomb and considered unreadable.
MOST_INFLATED_BYTES = 128 << 20
# HTTP content codings that zlib does not support, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}

# HTML elements whose content is not rendered, and block elements that start a new line.
_HIDDEN_ELEMENTS = "noscript|script|style|template|title"
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|"
    "option|p|pre|section|table|td|th|tr|ul"
)
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+>?"""
_HIDDEN_CONTENT_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN_ELEMENTS})(?=[\s/>]){_TAG_TAIL_PATTERN}(.*?)(?:</\1\s*>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_BLOCK_TAG_PATTERN = re.compile(
    rf"</?(?:{_BLOCK_ELEMENTS})(?=[\s/>]){_TAG_TAIL_PATTERN}", re.IGNORECASE
)
_ANY_TAG_PATTERN = re.compile(rf"<[/!?]?[A-Za-z]{_TAG_TAIL_PATTERN}")
_ANCHOR_PATTERN = re.compile(rf"<a(?=\s){_TAG_TAIL_PATTERN}", re.IGNORECASE)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


def read_pages(
    bodies: pa.Array, content_types: pa.Array, codings: pa.Array
) -> pa.Array:
    """Parse each body into a ``PAGE_SCHEMA`` struct. All fields are null unless it is decodable HTML or plain text."""
    return pa.array(
        list(
            map(
                _parse_body,
                bodies.to_pylist(),
                content_types.to_pylist(),
                codings.to_pylist(),
            )
        ),
        _ARROW_PAGE_TYPE,
    )


def _parse_body(body: bytes | None, content_type: str | None, codings: str) -> dict:
    media_type = (content_type or "").partition(";")[0].strip().lower()
    if body is None or media_type not in (
        "text/html",
        "application/xhtml+xml",
        "text/plain",
    ):
        return {}
    if (content := _decode_body(body, codings.lower())) is None:
        return {}
    source = _decode_text(content, content_type)
    return {"text": source} if media_type == "text/plain" else _parse_html(source)


def _parse_html(source: str) -> dict:
    titles = (
        match[2]
        for match in _HIDDEN_CONTENT_PATTERN.finditer(source)
        if (match[1] or "").lower() == "title"
    )
    title = next((" ".join(_unescape(title).split()) for title in titles), None)
    visible_html = _HIDDEN_CONTENT_PATTERN.sub("", source).replace("\n", " ")
    href_matches = filter(
        None, map(_HREF_PATTERN.search, _ANCHOR_PATTERN.findall(visible_html))
    )
    lines = _unescape(
        _ANY_TAG_PATTERN.sub("", _BLOCK_TAG_PATTERN.sub("\n", visible_html))
    ).split("\n")
    return {
        "text": "\n".join(filter(None, (" ".join(line.split()) for line in lines))),
        "title": title,
        "links": [_unescape(match[match.lastindex]) for match in href_matches],
    }


def _unescape(text: str) -> str:
    """Unescape HTML character references, first replacing overlong numeric ones that could make ``int`` raise."""
    return html.unescape(re.sub(r"&#\d{12,};?", "\N{REPLACEMENT CHARACTER}", text))


def _decode_body(body: bytes, codings: str) -> bytes | None:
    """Dechunk and decompress a body, allowing for crawlers that store it decoded but keep the encoding header."""
    if "chunked" in codings and _CHUNK_HEADER_PATTERN.match(body):
        chunks, offset = [], 0
        while (chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
            chunk_size := int(chunk_header[1], 16)
        ):
            offset = min(chunk_header.end() + chunk_size, len(body))
            chunks.append(body[chunk_header.end() : offset])
        body = b"".join(chunks)
    if "deflate" in codings or "gzip" in codings and body.startswith(b"\x1f\x8b"):
        return _inflate(body)
    if codec_match := re.search(r"\b(br|compress|zstd)\b", codings):
        return (
            _decompress(body, _ARROW_CODECS[codec_match[1]])
            if codec_match[1] in _ARROW_CODECS
            else None
        )
    return body


def _inflate(body: bytes) -> bytes | None:
    """Decompress a gzip or zlib body, falling back to the raw deflate that some servers send."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressor = zlib.decompressobj(wbits)
            content = decompressor.decompress(body, MOST_INFLATED_BYTES)
            # Raw deflate has no header, so only reaching the end-of-stream marker confirms the data was compressed.
            return (
                None
                if decompressor.unconsumed_tail or wbits < 0 and not decompressor.eof
                else content
            )
    return None


def _decompress(body: bytes, codec: str) -> bytes | None:
    with suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(body), codec
    ) as stream:
        content = io.BytesIO()
        while content.tell() <= MOST_INFLATED_BYTES:
            if not content.write(stream.read(1 << 16)):
                return content.getvalue()
    return None


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using the header's charset, falling back to one declared in the first 1024 bytes, then to UTF-8."""
    for charset in _CHARSET_PATTERN.findall(
        f"{content_type} {content[:1024].decode('latin-1')}"
    ):
        with suppress(LookupError, UnicodeError):
            return (
                content.decode(charset, "replace")
                .encode(errors="replace")
                .decode("utf-8-sig")
            )
    return content.decode("utf-8-sig", "replace")
