"""Derive linked metadata and plain-text records from the responses in a web archive.

Each response produces a JSON `metadata` record and, if it contains HTML or text, a `conversion`
record with the extracted text. Both reference the response by record id, target URI and date. The
metadata lists all its WARC and HTTP headers in order, and reports whether its digests match.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.frames import Columns, map_batches
from starloom.llm.warc import (
    WarcRecord,
    digest_matches,
    compute_digest,
    headers_to_dict,
    get_header,
)
from starloom.llm.web_content import HttpResponse, Page

_DERIVED_SCHEMA = (
    "kind string, headers map<string, string>, content string, record binary"
)
_encode_compact_json = json.JSONEncoder(
    separators=(",", ":"), check_circular=False
).encode


def derive_records(records: DataFrame, copied_headers: Sequence[str] = ()) -> DataFrame:
    """Return `kind`, `headers`, `content` and the serialised `record` of every derived record.

    `records` has one WARC record per row in `record`; other columns are ignored. Only responses
    produce derived records, which inherit the response's `copied_headers`. An empty page produces
    an empty conversion. Ids are deterministic, so reruns and duplicate rows give identical records.
    A null or malformed record produces one row of kind `unreadable`, with all other columns null.
    """
    batch_fn = partial(_derive_batch, tuple(copied_headers))
    return map_batches(
        records.select("record"), batch_fn, _DERIVED_SCHEMA, sized_by="record"
    )


def iter_derived_records(
    source: WarcRecord, copied_headers: Sequence[str] = ()
) -> Iterator[WarcRecord]:
    """Yield a response's metadata record, then its conversion record if it is HTML or text."""
    headers = headers_to_dict(source.fields)
    response = HttpResponse.parse(source.block)
    page = response.page() if response else None
    payload = response.payload if response else source.block
    block_digest = headers.get("warc-block-digest") or compute_digest(source.block)
    common_headers = [
        ("WARC-Date", headers.get("warc-date")),
        ("WARC-Target-URI", headers.get("warc-target-uri")),
        ("WARC-Refers-To", headers.get("warc-record-id")),
        ("WARC-Source-Block-Digest", block_digest),
        (
            "WARC-Source-Payload-Digest",
            headers.get("warc-payload-digest") or compute_digest(payload),
        ),
        *((name, headers.get(name.lower())) for name in copied_headers),
    ]
    metadata_id, conversion_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([kind, common_headers[:4]])).urn}>"
        for kind in ("metadata", "conversion")
    )

    record_headers = [
        ("WARC-Type", "metadata"),
        ("WARC-Record-ID", metadata_id),
        ("WARC-Concurrent-To", conversion_id if page else None),
        ("Content-Type", "application/json"),
    ]
    metadata = _build_metadata(source, headers, response, payload, page)
    yield WarcRecord.build(
        record_headers + common_headers, _encode_compact_json(metadata).encode()
    )
    if page:
        record_headers = [
            ("WARC-Type", "conversion"),
            ("WARC-Record-ID", conversion_id),
            ("Content-Type", "text/plain; charset=utf-8"),
        ]
        yield WarcRecord.build(
            record_headers + common_headers, page.text.encode(errors="replace")
        )


def _build_metadata(
    source: WarcRecord,
    headers: dict[str, str],
    response: HttpResponse | None,
    payload: bytes,
    page: Page | None,
) -> dict[str, object]:
    return {
        "warc_headers": source.fields,
        "block_digest_matches": digest_matches(
            headers.get("warc-block-digest"), source.block
        ),
        "payload_digest_matches": digest_matches(
            headers.get("warc-payload-digest"), payload
        ),
        "payload_length": len(payload),
        "http": response
        and {"status_line": response.status_line, "headers": response.fields},
        "page": page
        and {"title": page.title, "metas": page.metas, "links": page.links},
    }


def _derive_batch(copied_headers: Sequence[str], batch: pa.RecordBatch) -> Columns:
    rows = []
    for raw in batch["record"].to_pylist():
        try:
            source = WarcRecord.parse(raw or b"")
        except ValueError:
            rows.append(("unreadable", None, None, None))
            continue
        if (get_header(source.fields, "WARC-Type") or "").lower() == "response":
            for derived in iter_derived_records(source, copied_headers):
                headers = dict(derived.fields)
                rows.append(
                    (headers["WARC-Type"], headers, derived.block, bytes(derived))
                )
    names = ("kind", "headers", "content", "record")
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}
