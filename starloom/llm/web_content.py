"""Parse archived HTTP responses and extract their status, headers, payload, text and links."""

import codecs
import html
import re
import zlib
from dataclasses import dataclass, field

from starloom.llm.warc import HeaderFields, get_header, parse_header_block

# Limit the decompressed size to guard against decompression bombs.
MAX_DECOMPRESSED_BYTES = 256 << 20

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# As in a browser, unclosed markup extends to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<hidden>script|style|template)(?![\w-]).*?(?:</(?P=hidden)\s*>|\Z)
        | (?P<tag>/?[a-z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
        | [!?][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# Elements whose opening and closing tags produce a line break in the extracted text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary"
    " table td th title tr ul".split()
)
_BLOCK_TAGS = _BLOCK_ELEMENTS | {f"/{name}" for name in _BLOCK_ELEMENTS}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}
_METADATA_TAGS = frozenset({"title", "meta", *_LINK_ATTRIBUTES})


@dataclass
class Page:
    """A page's visible text (one line per block), title, meta elements and unresolved links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


@dataclass(frozen=True)
class HttpResponse:
    """An HTTP response with chunked transfer encoding removed and content encoding intact."""

    status_line: str
    fields: HeaderFields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> "HttpResponse | None":
        """Parse a WARC record block, returning None if it is not an HTTP response."""
        if not block.startswith(b"HTTP/"):
            return None
        header_end = _HEADER_END_PATTERN.search(block)
        status_line, fields = parse_header_block(block[: header_end.start()])
        payload = block[header_end.end() :]
        if "chunked" in (get_header(fields, "Transfer-Encoding") or "").lower():
            payload = _decode_chunked_body(payload)
        return cls(status_line, fields, payload)

    def page(self) -> Page | None:
        """Parse the payload, returning None if it isn't HTML or text, or can't be decompressed."""
        content_type = (get_header(self.fields, "Content-Type") or "text/html").lower()
        is_html = content_type.startswith(("text/html", "application/xhtml"))
        if not (is_html or content_type.startswith("text/")):
            return None
        body = _decompress_payload(
            self.payload, (get_header(self.fields, "Content-Encoding") or "").lower()
        )
        if body is None:
            return None
        text = _decode_text(
            body, content_type.encode(), body[:1024] if is_html else b""
        )
        return parse_html(text) if is_html else Page(text)


def parse_html(markup: str) -> Page:
    """Parse possibly malformed HTML in a single pass, dropping scripts, styles and comments."""
    parts = _MARKUP_PATTERN.split(markup)
    page, lines, line_parts = Page(), [], [parts[0]]
    for tag, attributes, tail_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        tag_name = tag and tag.lower()
        if line_parts and tag_name in _BLOCK_TAGS:
            lines.append("".join(line_parts))
            line_parts = []
        if tail_text:
            line_parts.append(tail_text)
        if tag_name not in _METADATA_TAGS:
            continue
        if tag_name in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag_name]):
                page.links.append({"element": tag_name, "url": url})
        elif tag_name == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif page.title is None:
            page.title = _tidy(tail_text)
    lines.append("".join(line_parts))
    page.text = "\n".join(filter(None, map(_tidy, filter(None, lines))))
    return page


def _tidy(text: str) -> str:
    text = _unescape_html(text).strip()
    # Fast path: space is the only printable whitespace, so this text is already normalised.
    if "  " not in text and text.isprintable():
        return text
    return " ".join(text.split())


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's int conversion limit.
        return text


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): _unescape_html(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
            markup
        )
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it isn't chunked.

    Some crawlers store the decoded body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER_PATTERN.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        chunks.append(body[chunk_header.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes, encoding: str) -> bytes | None:
    if encoding in ("", "identity"):
        return payload
    if encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            decompressor = zlib.decompressobj(wbits)
            try:
                body = decompressor.decompress(payload, MAX_DECOMPRESSED_BYTES)
            except zlib.error:
                continue
            return None if decompressor.unconsumed_tail else body
    return None


def _decode_text(body: bytes, *declarations: bytes) -> str:
    """Decode using the byte order mark or first usable declared charset, defaulting to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = [
        match[1].decode()
        for text in declarations
        if (match := _CHARSET_PATTERN.search(text))
    ]
    for charset in bom_charsets + declared_charsets:
        try:
            return body.decode(charset, "replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode("utf-8", "replace")
