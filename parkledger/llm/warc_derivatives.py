"""Metadata and plain-text records derived from archived web responses.

Each response gives two linked WARC/1.1 records: ``metadata``, with the status, the source's own headers
and digests and the page's links, and ``conversion``, with the text of the page. Both name the response
they refer to. Identifiers are derived from the response's, so a second run gives the same records.

A null or damaged response gives both records with an empty status and text. Repeated responses give
repeated records; an empty table gives none; other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from parkledger.llm.html_text import blocks

_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.IGNORECASE)
_LINK = re.compile(r"<a\s[^<>]*?href\s*=\s*[\"']?([^\"'\s>]+)", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
#: Some servers end their headers with bare line feeds.
_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_BREAKS = re.compile(r"[\r\n]+")
COLUMNS = ("record_id", "record_type", "refers_to", "target_uri", "date", "block_digest", "source_digest", "record")


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()


def split_response(http: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response message."""
    end = _HEAD_END.search(http)
    head, body = http[: end.start()], http[end.end() :]
    status, *lines = re.split("\r?\n", head.decode("latin-1"))
    pairs = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def unchunked(body: bytes) -> bytes:
    """The body without chunk sizes; one that has none, as some archives undo the coding, stays as it is."""
    out, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        out.append(body[chunk.end() : at])
        if not out[-1]:
            break
        at += 2 if body[at : at + 2] == b"\r\n" else 1
    return b"".join(out) if out else body


def inflated(body: bytes) -> bytes:
    """A body in gzip or deflate coding, as far as it is undamaged; one in neither stays as it is."""
    for form in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, without any
        out, left = [], body
        try:
            while left:  # gzip allows several members
                member = zlib.decompressobj(form)
                for at in range(0, len(left), 1 << 14):
                    out.append(member.decompress(left[at : at + (1 << 14)]))
                    if member.eof:
                        left = member.unused_data + left[at + (1 << 14) :]
                        break
                else:
                    break
        except zlib.error:
            pass
        if any(out):
            return b"".join(out)
    return body


def plain_body(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body with its transfer and content codings undone, last one first."""
    for name in ("transfer-encoding", "content-encoding"):
        codings = ",".join(value for key, value in headers if key.lower() == name).lower().split(",")
        for coding in map(str.strip, reversed(codings)):
            if coding == "chunked":
                body = unchunked(body)
            elif coding in ("gzip", "x-gzip", "deflate"):
                body = inflated(body)
    return body


def decoded(headers: list[tuple[str, str]], body: bytes) -> str:
    """The body as text, by the charset of its content type, else as UTF-8."""
    found = _CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def record(headers: list[tuple[str, str | None]], block: str) -> str:
    """A whole WARC record, without the two line ends that close it."""
    lines = [f"{name}: {_BREAKS.sub(' ', value)}" for name, value in headers if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def derive(record_id: str | None, uri: str | None, date: str | None, http: bytes | None) -> list[tuple]:
    """The metadata and the conversion record of one response, as rows of ``COLUMNS``."""
    status, headers, body = split_response(http or b"")
    html, source = decoded(headers, plain_body(headers, body)), digest(body)
    fields = [("http-status", status), *((f"http-header-{k.lower()}", v) for k, v in headers)]
    fields += [("payload-digest", source), ("response-digest", digest(http or b""))]
    fields += [("outlink", link) for link in _LINK.findall(html)]
    texts = {
        "metadata": "".join(f"{name}: {_BREAKS.sub(' ', value)}\r\n" for name, value in fields),
        "conversion": "\n".join(block.text for block in blocks(html)),
    }
    kinds = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    out = []
    for kind, text in texts.items():
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {uri} {kind}')}>"
        block_digest = digest(text.encode())
        named = [
            ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", record_id), ("WARC-Target-URI", uri),
            ("WARC-Date", date), ("WARC-Block-Digest", block_digest), ("Content-Type", kinds[kind]),
        ]
        out.append((own, kind, record_id, uri, date, block_digest, source, record(named, text)))
    return out


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each of the ``responses`` (record_id, target_uri, date: strings, http: the response message)."""
    rows = responses.select("record_id", "target_uri", "date", "http")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = [row for r in batch.slice(at, 500).to_pylist() for row in derive(*r.values())]
                columns = [pa.array(column, pa.string()) for column in zip(*out)]
                yield pa.RecordBatch.from_arrays(columns, list(COLUMNS))

    return rows.mapInArrow(run, ", ".join(f"{name} string" for name in COLUMNS))


def write_warc(records: DataFrame, folder: str) -> None:
    """Writes the records as gzipped WARC files."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)
