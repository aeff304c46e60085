"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, with random-access reads.

Each task groups its records into frames and its frames into bundles. It returns an *index* mapping
each ``record_id`` to its ``bundle``, ``frame``, and ``offset`` and ``length`` within the frame.
Reading a record decompresses one frame, regardless of archive size. Payloads are deduplicated: each
is stored once, and other pages with the same payload get revisit records.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from dayvane.llm.packets import choose_shard_count
from dayvane.llm.seekable_zstd import FrameReader, FrameWriter
from dayvane.operators.lookup import Lookup
from dayvane.sources.files import resolve_filesystem, whole_file
from dayvane.sources.scratch import qualify_path

RESPONSE, REVISIT = "response", "revisit"
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30

# The WARC standard's profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_ROW_BATCH_SIZE = 256
_BYTES_PER_READER = 256 << 20
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "response_id": pa.string(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_Frame = tuple[list[dict], bytes]


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into a new archive.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the largest id gets
    the response record and the rest get revisits. The index is committed last and references only
    bundles from successful tasks, so task failures and retries are safe. The write fails if
    ``archive_dir`` already contains an index.

    A null ``html`` becomes an empty payload, and frames grow to fit large payloads. A null URL
    becomes ``about:blank``, and invalid URL characters are percent-encoded. Null ids sort lowest.
    Duplicate rows each get a record, and are all responses if they have the largest id. Other
    columns are ignored, and empty input produces an empty index.
    """
    archive_dir = qualify_path(pages.sparkSession, archive_dir)
    captured_utc = captured_at.replace(tzinfo=captured_at.tzinfo or UTC).astimezone(UTC)
    warc_date = captured_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(string(html), '')) AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))
    by_hash = hashed_pages.where(length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    canonical_ids = by_hash.agg(
        F.max("page_id").alias("stored_by"), count("*").alias("n")
    )
    resolved_pages = Lookup(
        canonical_ids.where("n > 1").drop("n"), ["content"]
    ).join_to(hashed_pages, "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _iter_frames(
            (_build_record(page, warc_date) for page in _iter_rows(batches)),
            frame_bytes,
        )
        for first in frames:
            yield from _write_bundle(
                chain([first], frames), archive_dir, warc_date, bundle_bytes
            )

    resolved_pages.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's location and the ``response_id`` of the record holding its payload."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{qualify_path(spark, archive_dir)}/index"
    )


def read_records(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Read and parse the records referenced by the given index entries.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, and each
    response's ``payload`` is validated against them. For a revisit, ``payload`` is null and
    ``refers_to`` identifies the page that stores it.
    """
    archive_dir = qualify_path(entries.sparkSession, archive_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(archive_dir)
        for bundle, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with filesystem.open_input_file(f"{path}/bundles/{bundle}") as source:
                reader = FrameReader(source)
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.read(frame)
                    records = [_parse_record(content, entry) for entry in frame_entries]
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    # Spark would size partitions by the index, which is tiny compared to the records it references.
    n_bytes = entries.select(F.sum("length")).first()[0] or 0
    n_partitions = choose_shard_count(entries.sparkSession, n_bytes, _BYTES_PER_READER)
    locations = entries.select("bundle", "frame", "offset", "length")
    frame_key = ("bundle", "frame")
    sorted_locations = locations.repartition(
        n_partitions, *frame_key
    ).sortWithinPartitions(*frame_key)
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(entries: DataFrame, archive_dir: str) -> DataFrame:
    """Return ``page_id`` and ``html`` for the given index entries, resolving revisit records."""
    requested = entries.select("page_id", col("response_id").alias("record_id"))
    index = read_index(entries.sparkSession, archive_dir)
    response_entries = index.join(requested.select("record_id").distinct(), "record_id")
    responses = read_records(
        response_entries.dropDuplicates(["record_id"]), archive_dir
    )
    payloads = Lookup(
        responses.selectExpr("record_id", "string(payload) AS html"), ["record_id"]
    )
    return payloads.join_to(requested).select("page_id", "html")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch[start : start + _ROW_BATCH_SIZE].to_pylist()


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*parts: object) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    return uuid.uuid5(uuid.NAMESPACE_URL, ":".join(map(str, parts))).urn


def _serialize(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {"Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index entry, without location fields, and its serialised WARC record."""
    payload = page["payload"]
    content_hash = page["content"].hex()
    is_revisit = page["stored_by"] not in (None, page["page_id"])
    record_id = _record_id(page["page_id"], content_hash)
    response_id = (
        _record_id(page["stored_by"], content_hash) if is_revisit else record_id
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{response_id}>"
        headers["Refers-To-Page-ID"] = page["stored_by"]
    http_headers = (
        "HTTP/1.1 200 OK\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    entry = {
        "record_id": record_id,
        "page_id": page["page_id"],
        "response_id": response_id,
    }
    return entry, _serialize(
        headers, http_headers.encode() + (b"" if is_revisit else payload)
    )


def _iter_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[_Frame]:
    entries, content = [], bytearray()
    for entry, record in records:
        entries.append(entry | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes:
            yield entries, content
            entries, content = [], bytearray()
    if entries:
        yield entries, content


def _write_bundle(
    frames: Iterable[_Frame], archive_dir: str, warc_date: str, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write frames until the bundle reaches ``bundle_bytes``, yielding their index entries."""
    filename = f"{uuid.uuid4().hex}.warc.zst"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{_record_id(filename)}>",
        "WARC-Date": warc_date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with whole_file(*resolve_filesystem(f"{archive_dir}/bundles/{filename}")) as sink:
        writer = FrameWriter(sink)
        writer.write(
            _serialize(
                warcinfo, b"software: dayvane\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for entries, content in frames:
            location = {"bundle": filename, "frame": writer.write(content)}
            yield pa.RecordBatch.from_pylist(
                [entry | location for entry in entries], _INDEX_SCHEMA
            )
            if sink.tell() >= bundle_bytes:
                break
        writer.finish()


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _parse_record(frame: bytes, entry: dict) -> dict:
    headers, body = _split_headers(
        frame[entry["offset"] : entry["offset"] + entry["length"]]
    )
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = headers["WARC-Type"] == RESPONSE
    if is_response and (len(payload), _digest(payload)) != (size, digest):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} is not the one stored"
        )
    page_ids = {
        name: int(value) for name, value in headers.items() if name.endswith("Page-ID")
    }
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "page_id": page_ids.get("Page-ID"),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": page_ids.get("Refers-To-Page-ID"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
