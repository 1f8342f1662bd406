"""Write pages to WARC 1.1 archives and read archives in splits of any size.

Each record is a separate gzip member, so a large file can be read in parallel without an index.
Tasks access files through Arrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir import storage
from clickweir.llm.columns import whole_text
from clickweir.llm.joins import join_lookup
from clickweir.llm.texts import map_batches
from clickweir.llm.warc_files import (
    GzipMember,
    compress_record,
    resolve_file_system,
    read_members_in_range,
)
from clickweir.operators.skew import get_parallelism

RESPONSE = "response"
REVISIT = "revisit"
DAMAGED = "damaged"

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 64 * 2**20

_BATCH_BYTES = 8 * 2**20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to an empty directory, one file per task; return the record count.

    ``pages`` has ``page_id``, ``url`` and ``html``. The payload is the UTF-8 html, and the id goes
    in the ``Page-ID`` header. Identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the largest id becomes the response, and the rest become revisits with no payload.

    Null html is written as empty and a null URL as ``about:blank``. A null id sorts lowest and gets
    no header. Rows that tie for the largest id are all responses. Empty input writes no files.
    """
    spark = pages.sparkSession
    if storage.list_folder(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    storage.make_folder(spark, output_dir)
    output_dir = storage.qualify_path(spark, output_dir)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        yield pa.record_batch({"written": [_write_file(output_dir, records)]})

    record_counts = _with_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, "written long"
    )
    return record_counts.select(F.sum("written")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the records of the ``*.warc.gz`` files at ``path`` in splits of ``split_bytes``.

    Columns are ``file``, ``offset``, ``record_type``, ``url``, the WARC ``headers`` keyed by
    lower-case name, and ``payload``, which for HTTP messages is the raw body. A corrupt region
    produces a row of type ``damaged``, and reading resumes at the next 64 KiB run of valid records.
    An empty directory gives an empty result.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    splits = files.filter("length > 0").selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {split_bytes}L)) as start"
    )
    total_bytes = files.select(F.sum("length")).first()[0] or 0
    num_partitions = max(
        get_parallelism(spark), total_bytes // max(split_bytes, SPLIT_BYTES)
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, size, start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            for member in read_members_in_range(
                file, size, start, min(start + split_bytes, size)
            ):
                rows.append(
                    {"file": file, "offset": member.start} | _parse_member(member)
                )
                if (
                    buffered_bytes := buffered_bytes + len(member.content or b"")
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return map_batches(splits.repartition(num_partitions), read_splits, _RECORD_SCHEMA)


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return payload metadata per response and revisit, resolving revisits to their responses.

    Columns are ``page_id`` and ``refers_to`` as strings, ``payload_bytes``, the hex SHA-1
    ``payload_digest`` and ``record_type``. A revisit whose response is missing gets nulls.
    """
    headers = F.col("headers")
    is_response = F.col("record_type") == RESPONSE
    response_id = F.when(is_response, headers["warc-record-id"]).otherwise(
        headers["warc-refers-to"]
    )
    index = storage.materialize(
        records.select(
            headers["page-id"].alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            response_id.alias("holder"),
        )
    )
    responses = index.filter(is_response)
    revisits = index.filter(index.record_type == REVISIT).select(
        "page_id", "record_type", "holder"
    )
    revisit_targets = (
        responses.join(revisits.select("holder").distinct(), "holder", "semi")
        .selectExpr("holder", "page_id as refers_to", "payload_bytes", "payload_digest")
        .dropDuplicates(["holder"])
    )
    resolved = join_lookup(
        revisits, revisit_targets, ["holder"], "left", spread_by=["page_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Prepare the input rows for ``_build_record``, shuffling only digests to find duplicates."""
    payload = whole_text("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    originals = (
        hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_lookup(
        hashed, originals, ["digest"], "left", spread_by=["page_id", "url"]
    ).selectExpr(
        "string(page_id) as page_id",
        "nvl(make_valid_utf8(url), 'about:blank') as url",
        "payload",
        "digest",
        "string(nullif(original, page_id)) as original",
    )


def _write_file(output_dir: str, records: Iterator[bytes]) -> int:
    """Write this task's records to a hidden temp file and rename it, so retries are idempotent."""
    if (first_record := next(records, None)) is None:
        return 0
    task = TaskContext.get()
    file_system, fs_path = resolve_file_system(output_dir)
    temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for record in chain([first_record], records):
            file.write(compress_record(record))
            record_count += 1
    file_system.move(temp_path, f"{fs_path}/part-{task.partitionId():06}.warc.gz")
    return record_count


def _build_record(
    date: str,
    page_id: str | None,
    url: str,
    payload: bytes,
    digest: str,
    original: str | None,
) -> bytes:
    """Build a response record, or a revisit record if the payload duplicates page ``original``."""

    def build_record_id(target_page_id: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode() + (payload if original is None else b"")
    headers = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
        }
    if page_id is not None:
        headers["Page-ID"] = quote(page_id, safe=punctuation)
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _parse_member(member: GzipMember) -> dict:
    """Parse a member, marking it damaged unless it is exactly one record of the declared length."""
    header, _, body = (member.content or b"").partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = headers.get("content-length", "")
    if not length.isdecimal() or int(length) > len(body) or body[int(length) :].strip():
        return {"record_type": DAMAGED}
    payload = body[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }
