"""Parsing of ARC (versions 1 and 2) records, and parsing and serialization of WARC 1.1 records."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from gzip import BadGzipFile
from typing import BinaryIO

# Header line fields between the URL and the length, keyed by ARC version.
ARC_FIELDS = {
    1: ("address", "date", "content_type"),
    2: (
        "address",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "file",
    ),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAX_HEADER_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 8 << 20
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?\r?\n\r?\n", re.DOTALL)


@dataclass
class ArcRecord:
    """An ARC record. `offset` is the byte offset of its header line in the uncompressed file."""

    offset: int
    url: str
    address: str
    date: str  # in WARC-Date format
    content_type: str
    block: bytes

    @cached_property
    def http_head(self) -> bytes:
        header_match = self.url.lower().startswith(
            "http"
        ) and _HTTP_HEADER_PATTERN.match(self.block)
        return header_match[0] if header_match else b""

    @cached_property
    def payload_sha1(self) -> bytes:
        return hashlib.sha1(memoryview(self.block)[len(self.http_head) :]).digest()

    @property
    def warc_type(self) -> str:
        if self.url.startswith("filedesc:"):
            return "warcinfo"
        return (
            "response" if self.http_head or self.url.startswith("dns:") else "resource"
        )

    def record_id(self, archive_name: str) -> str:
        """Return a deterministic record ID, so references stay valid across task retries."""
        name = f"{archive_name} {self.offset} {self.date} {self.url}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | None]:
    """Yield ARC records from an uncompressed stream, and None for each corrupt section.

    Blocks are delimited by their declared length, regardless of content. After a malformed header
    line, parsing resumes at the next valid one. Each version block sets the format of subsequent
    header lines.
    """
    version, offset, in_corrupt_section = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            is_version_block = line.startswith(b"filedesc:")
            versions = (2, 1) if is_version_block else (version,)
            header = next(
                filter(None, (_parse_header(line, v) for v in versions)), None
            )
            if header:
                *fields, length = header
                block = _read_exactly(stream, length)
                offset += length
                if is_version_block:
                    version = 2 if block.startswith(b"2 ") else 1
                yield ArcRecord(start, *fields, block)
            elif not in_corrupt_section:
                yield None
            in_corrupt_section = not header
    except (EOFError, BadGzipFile, zlib.error):
        yield None


def build_warc_record(
    record: ArcRecord, archive_name: str, original: Mapping[str, str] | None = None
) -> bytes:
    """Serialize an ARC record as WARC.

    If `original` (record_id, url and date) is given, build a revisit record that refers to it.
    """
    warc_type, block = (
        ("revisit", record.http_head) if original else (record.warc_type, record.block)
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record.record_id(archive_name),
        "WARC-Date": record.date,
    }
    content_type = (
        "application/http;msgtype=response" if record.http_head else record.content_type
    )
    if warc_type == "warcinfo":
        origin = " ".join(block.decode("latin-1").partition("\n")[0].split())
        warcinfo = (
            f"format: WARC File Format 1.1\r\ndescription: {record.url} ({origin})\r\n"
        )
        block = warcinfo.encode()
        content_type = "application/warc-fields"
    else:
        fields["WARC-Target-URI"] = record.url
        fields["WARC-Payload-Digest"] = _format_sha1_digest(record.payload_sha1)
        if record.address not in ("-", "0.0.0.0"):
            fields["WARC-IP-Address"] = record.address
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = original["url"]
        fields["WARC-Refers-To-Date"] = original["date"]
    fields["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    fields["Content-Type"] = (
        content_type if "/" in content_type else "application/octet-stream"
    )
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def read_warc(stream: BinaryIO) -> Iterator[dict]:
    """Yield WARC records from an uncompressed stream.

    Raises an error if a block does not match its declared SHA-1 digest or length.
    """
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a WARC record, not {line[:40]!r}")
        fields = {}
        while line := stream.readline(_MAX_HEADER_LINE_BYTES).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_exactly(stream, int(fields["content-length"]))
        expected_digest = _parse_sha1_digest(fields.get("warc-block-digest", ""))
        if expected_digest and expected_digest != hashlib.sha1(block).hexdigest():
            raise ValueError(
                f"The block of {fields.get('warc-record-id')} has another digest"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header = (
            match[0]
            if is_http and (match := _HTTP_HEADER_PATTERN.match(block))
            else b""
        )
        payload = block[len(http_header) :]
        is_revisit = fields.get("warc-type") == "revisit"
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "http_head": http_header.decode("latin-1"),
            "payload_bytes": len(payload),
            "payload_digest": (
                _parse_sha1_digest(fields.get("warc-payload-digest", ""))
                if is_revisit
                else hashlib.sha1(payload).hexdigest()
            ),
            "payload": payload,
        }


def _parse_header(line: bytes, version: int) -> tuple[str, str, str, str, int] | None:
    """Parse a header line into (URL, address, date, content type, length), or None if malformed.

    Splits from the right because legacy crawlers left unescaped spaces in URLs.
    """
    field_names = ARC_FIELDS[version]
    parts = line.strip().rsplit(None, len(field_names) + 1)
    if (
        len(parts) != len(field_names) + 2
        or not parts[-1].isdigit()
        or b":" not in parts[0]
    ):
        return None
    fields = dict(zip(field_names, (part.decode("latin-1") for part in parts[1:])))
    if not re.fullmatch(r"[0-9]{8,17}", fields["date"]):
        return None
    digits = fields["date"].ljust(14, "0")
    try:
        date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
        length = int(parts[-1])
    except ValueError:
        return None
    url = re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], parts[0]).decode()
    return (
        url,
        fields["address"],
        f"{date.isoformat()}Z",
        fields["content_type"],
        length,
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly `length` bytes, in chunks so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise EOFError("A record is shorter than its declared length")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _parse_sha1_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()
