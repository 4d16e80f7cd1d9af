"""Web archives: writing pages as WARC transactions, reading records, and assembling them into captures."""

from __future__ import annotations

import base64
import io
import json
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    make_valid_utf8,
    octet_length,
    sha1,
    sha2,
    struct,
    to_json,
    try_to_timestamp,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mastwatch.llm.storage import create_file, open_file, require_empty
from mastwatch.llm.warc_records import encode_record, parse_records
from mastwatch.session import MaterializationScope, materialize
from mastwatch.sources import files

# Maps record columns to the WARC headers they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# The standard WARC profile for a revisit record that omits a payload stored elsewhere.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20
_PAGES_PER_STEP = 256


def _record_id(capture_hash: str, role: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_hash}/{role}')}>"


def _encode_transaction(page: dict, date: str) -> bytes:
    """Encode a page as a response or revisit record, followed by its concurrent request and metadata records."""
    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    host, _, path = uri.partition("#")[0].split("://", 1)[-1].partition("/")
    main_id = _record_id(page["capture"], "main")
    original = page["original"]

    def build_record(
        record_type: str,
        content_type: str,
        block: bytes,
        extra_headers: dict[str, str | None],
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return encode_record({**common_headers, **extra_headers}, block)

    def build_concurrent_record(
        record_type: str, content_type: str, text: str
    ) -> bytes:
        id_headers = {
            "WARC-Record-ID": _record_id(page["capture"], record_type),
            "WARC-Concurrent-To": main_id,
        }
        return build_record(record_type, content_type, text.encode(), id_headers)

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    main_headers = {
        "WARC-Record-ID": main_id,
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _record_id(original, "main"),
    }
    record_type = "revisit" if original else "response"
    return (
        build_record(
            record_type,
            "application/http; msgtype=response",
            http_head.encode() + page["payload"],
            main_headers,
        )
        + build_concurrent_record(
            "request",
            "application/http; msgtype=request",
            f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        )
        + build_concurrent_record(
            "metadata",
            "application/json",
            json.dumps({"page_id": page["page_id"], "url": page["url"]}),
        )
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    n_pages = 0
    with create_file(
        f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    ) as archive:
        for batch in chain([first_batch], batches):
            n_pages += len(batch)
            for start in range(0, len(batch), _PAGES_PER_STEP):
                archive.writelines(
                    _encode_transaction(page, date)
                    for page in batch.slice(start, _PAGES_PER_STEP).to_pylist()
                )
    yield pa.record_batch({"n_pages": [n_pages]})


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write each (``page_id``, ``url``, ``html``) row as a WARC transaction to a new ``folder``; return the page count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ``page_id``
    stores the payload in its response, and the others become revisits of it. Null ids sort lowest, and a
    hash breaks ties. Null html becomes an empty payload and a null URL becomes ``about:blank``; the metadata
    record preserves the id and the exact URL. Record ids are derived from row content, so duplicate rows
    produce duplicate records. ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    require_empty(spark, folder)
    files.make_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    hashed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "binary(coalesce(html, '')) AS payload",
        )
        .withColumns(
            {"size": octet_length("payload"), "content": unhex(sha2("payload", 256))}
        )
        .withColumn("capture", sha2(to_json(struct("page_id", "url", "content")), 256))
    )
    original_capture = F.max(struct("page_id", "capture")).capture.alias("holder")
    large_pages = hashed_pages.where(col("size") >= min_revisit_bytes)
    with MaterializationScope(spark) as scope:
        duplicates = scope.table(
            large_pages.groupBy("content")
            .agg(original_capture, count("*").alias("n"))
            .where("n > 1")
            .drop("n")
        )
        transactions = hashed_pages.join(duplicates, "content", "left").selectExpr(
            "page_id",
            "url",
            "capture",
            "size",
            "sha1(payload) AS sha1",
            "nullif(holder, capture) AS original",
            "if(holder <> capture, X'', payload) AS payload",
        )
        page_counts = transactions.mapInArrow(
            partial(_write_archive, folder, date), "n_pages bigint"
        )
        return page_counts.agg(F.sum("n_pages")).first()[0] or 0


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(open_file(path), 2**20) as stream:
            for record in parse_records(stream, path):
                row = {
                    column: record.header(name)
                    for column, name in _HEADER_COLUMNS.items()
                }
                row["http_head"], row["payload"] = record.split_block()
                rows.append(
                    {
                        **row,
                        "file": path,
                        "concurrent_to": record.headers.get("warc-concurrent-to", []),
                    }
                )
                buffered_bytes += len(record.block) + 1024
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` as one row per record, streaming each file in one task.

    ``payload_bytes`` and ``payload_sha1`` are computed from the stored ``payload``, not taken from headers.
    ``text`` is the decoded payload of a metadata record.
    """
    archive_files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return (
        archive_files.select("path")
        .mapInArrow(_read_archives, from_arrow_schema(_RECORD_SCHEMA))
        .withColumns(
            {
                "date": try_to_timestamp("date"),
                "payload_bytes": octet_length("payload").cast("long"),
                "payload_sha1": sha1("payload"),
                "text": when(
                    col("record_type") == "metadata",
                    make_valid_utf8(col("payload").cast("string")),
                ),
            }
        )
    )


def _find_concurrent_records(
    records: DataFrame, responses: DataFrame, record_type: str
) -> DataFrame:
    """Return one ``record_type`` record per ``capture_id`` that references, or is referenced by, the capture's response."""
    candidates = records.where(col("record_type") == record_type).select(
        struct("*").alias("record")
    )
    referencing = candidates.select(
        explode("record.concurrent_to").alias("capture_id"), "record"
    )
    referenced = responses.select(
        "capture_id", explode("response.concurrent_to").alias("named_id")
    ).join(candidates, col("named_id") == col("record.record_id"))
    return (
        referencing.union(referenced.select("capture_id", "record"))
        .groupBy("capture_id")
        .agg(F.min("record").alias(record_type))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response, resource or revisit record, using its record id as ``capture_id``.

    ``response``, ``request`` and ``metadata`` are structs with the columns of ``records``; drop ``payload``
    first if only its digest is needed. They are joined on ``WARC-Concurrent-To`` in either direction, so they
    may appear in any order and in different files. For a revisit, ``original`` holds the ``response`` and
    ``metadata`` it refers to. Missing records are null; if several match, the first by file and record id
    is used. Duplicate responses produce duplicate rows.
    """
    materialized = materialize(records)
    responses = materialized.where(
        "record_type IN ('response', 'resource', 'revisit')"
    ).select(col("record_id").alias("capture_id"), struct("*").alias("response"))
    with_metadata = responses.join(
        materialize(_find_concurrent_records(materialized, responses, "metadata")),
        "capture_id",
        "left",
    )
    revisited_ids = materialize(
        materialized.where("record_type = 'revisit'")
        .selectExpr("refers_to AS capture_id")
        .distinct()
    )
    # Materialize so Spark can split skewed partitions in the final join when many revisits refer to one response.
    originals = materialize(
        with_metadata.join(revisited_ids, "capture_id")
        .groupBy(col("capture_id").alias("original_id"))
        .agg(F.min(struct("response", "metadata")).alias("original"))
    )
    # Non-revisits use their own id as the join key, since null keys would all go to one partition.
    matches_original = expr(
        "coalesce(response.refers_to, capture_id) = original_id AND response.record_type = 'revisit'"
    )
    return (
        with_metadata.join(
            _find_concurrent_records(materialized, responses, "request"),
            "capture_id",
            "left",
        )
        .join(originals, matches_original, "left")
        .select("capture_id", "response", "request", "metadata", "original")
    )
