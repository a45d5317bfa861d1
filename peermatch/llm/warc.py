"""Write pages to WARC archives, deduplicating payloads with revisit records, and read archives sequentially.

Each task streams its own files through Arrow's file systems (a shared mount, HDFS, S3, GCS or Azure),
so memory usage is independent of archive size.
"""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peermatch.llm.arrays import SLICE_BYTES, slices_by_bytes
from peermatch.llm.documents import null_to_empty
from peermatch.llm.warc_format import Record, encode_record, labelled_sha1, read_records
from peermatch.operators.joins import join_lookup
from peermatch.storage.files import SharedPath
from peermatch.storage.scratch import stage, staged_result

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Maps column names to WARC header fields. Page-ID is a custom field defined by this library.
FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_id": "warc-refers-to",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
}
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(FIELD_COLUMNS, pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


@staged_result
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each file's `path` and `n_records`.

    For duplicate payloads of at least `min_revisit_bytes`, the page with the largest id is the response and
    the rest are revisits; null ids sort lowest. Null HTML becomes an empty payload, a null id or URL is omitted
    from the header, spaces and control characters in URLs are percent-encoded, and duplicate rows are kept.
    Other columns are ignored, and empty input writes no files. `folder` must be new or empty.

    Each task writes to a hidden temporary file and then renames it, so retries overwrite rather than duplicate output.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_dir.mkdirs()
    folder_uri = output_dir.uri()
    timestamp = (
        (date or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slices_by_bytes(batch["payload"])
        )
        members = (
            _member(row, timestamp, level)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        if first := next(members, None):
            path = f"{folder_uri}/part-{TaskContext.get().partitionId():06d}.warc.gz"
            yield pa.record_batch(
                {
                    "path": [path],
                    "n_records": [_write_file(path, chain([first], members))],
                }
            )

    return _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, n_records long"
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in a directory or glob into a DataFrame with the columns of `RECORD_SCHEMA`.

    Lengths and digests are verified. A corrupt record or byte range yields a row with an `offset` and
    `error` but no payload; subsequent records are still read. Empty files yield no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, file_path = _resolve_filesystem(uri)
            with file_system.open_input_file(file_path) as stream:
                yield from _record_batches(uri, read_records(stream))

    # Spark lists the files and assigns them to partitions by size; the content column is never read.
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    paths = files.select(F.col("_metadata.file_path").alias("path"))
    records = paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame, *payload_cols: str) -> DataFrame:
    """Fill each revisit's `payload_cols` from its response, and set `refers_to` to the response's `page_id`.

    If the response is missing, corrupt or has a different digest, these columns are null and `error` is set.
    """
    records = stage(records)
    is_valid_revisit = (
        F.col("record_type").eqNullSafe("revisit") & F.col("error").isNull()
    )
    join_keys = ["refers_to_id", "payload_digest"]
    revisit_counts = (
        records.where(is_valid_revisit)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_revisits"))
    )
    responses = (
        records.where(~is_valid_revisit & F.col("error").isNull())
        .groupBy(F.col("record_id").alias("refers_to_id"), "payload_digest")
        .agg(F.max(F.struct("page_id", *payload_cols)).alias("response"))
        .join(revisit_counts, join_keys)
    )
    joined = join_lookup(
        records.where(is_valid_revisit),
        responses,
        join_keys,
        ["path", "offset"],
        "left",
        key_size="n_revisits",
    )
    resolved = joined.withColumns(
        {
            **{name: F.col("response")[name] for name in payload_cols},
            "refers_to": F.col("response.page_id"),
            "error": F.when(
                F.col("response").isNull(), "the revisited record is missing"
            ),
        }
    )
    other_records = records.where(~is_valid_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return other_records.unionByName(resolved.select(other_records.columns))


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and the page it `revisits`, if any."""
    df = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    # Deduplicate payloads by SHA-256, since SHA-1 collisions can be crafted.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "content"))).alias(
        "record"
    )
    df = df.select(
        F.struct("page_id", "url", record_hash).alias("page"), "content", "payload"
    )
    responses = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("response"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    revisit_target = F.when(
        F.col("response") != F.col("page"), F.col("response")
    ).alias("revisits")
    joined = join_lookup(
        df, responses, ["content"], ["page"], "left", key_size="n_pages"
    )
    return joined.select("page", "payload", revisit_target)


def _member(row: dict[str, Any], date: str, level: int) -> bytes:
    page = row["page"]
    payload = row["payload"]
    revisit_target = row["revisits"]
    fields = {
        "WARC-Type": "revisit" if revisit_target else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": labelled_sha1(hashlib.sha1(payload).digest()),
    }
    if revisit_target:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(revisit_target)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(revisit_target)
        fields["WARC-Refers-To-Date"] = date
    return encode_record(
        fields, HTTP_HEADER % len(payload) + (b"" if revisit_target else payload), level
    )


def _record_id(page: dict[str, Any]) -> str:
    return f"<{uuid.UUID(page['record'], version=3).urn}>"


def _target_uri(page: dict[str, Any]) -> str | None:
    return page["url"] and re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"]
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _write_file(uri: str, members: Iterable[bytes]) -> int:
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.part"
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        for n_records, member in enumerate(members, 1):
            stream.write(member)
    file_system.move(temp_path, path)
    return n_records


def _record_batches(path: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        header_values = {
            column: record.fields.get(field) for column, field in FIELD_COLUMNS.items()
        }
        rows.append({"path": path, **header_values, **record._asdict()})
        n_bytes += 1024 + len(record.payload or b"")
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
