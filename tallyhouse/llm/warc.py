"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses
it once, rewrites each record as a separate gzip member and stores the member offsets in a sidecar
index. Any task can then seek directly to any record.
"""

import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import warc_records
from tallyhouse.llm.files import (
    ReadAheadBuffer,
    write_manifest,
    new_file,
    open_file,
    require_empty_folder,
)
from tallyhouse.llm.tasks import (
    SLICE_BYTES,
    map_batches,
    repartition_file_list,
    slice_by_bytes,
)
from tallyhouse.operators.joins import filter_by_keys, lookup_join
from tallyhouse.sources.folders import StorageDirectory, materialise
from tallyhouse.sources.shaping import union_by_name

_PAGE_URN_PREFIX = "urn:page:"
_INDEX_SUFFIX = ".idx"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC records in single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. A new archive is started
    after ``archive_bytes`` of uncompressed records. Returns the ``path`` of each archive and saves
    this manifest in ``output_dir``, which must be empty.

    Null html becomes an empty payload, and a null url falls back to the page's URN. A page with a
    null id is always a response. Duplicate rows produce duplicate records, pages are never
    truncated, other columns are ignored, and an empty input produces no archives.
    """
    folder = require_empty_folder(pages.sparkSession, output_dir)
    records_df = plan_records(pages, min_revisit_bytes)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span].to_pylist()
            for batch in batches
            for span in slice_by_bytes(batch["payload"])
        )
        records = (
            _format_page_record(page, warc_date) for chunk in chunks for page in chunk
        )
        for first_record in records:
            path = f"{folder}/archives/pages-{uuid.uuid4().hex}.warc.gz"
            with new_file(path) as archive:
                archive_records = _take_until_byte_limit(
                    archive_bytes, chain([first_record], records)
                )
                warc_records.write_gzip_member(
                    archive, archive_records, compression_level
                )
            yield pa.record_batch({"path": [path]})

    return write_manifest(
        map_batches(records_df, write_partition, "path string"), folder
    )


def plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one record row per page. Revisits have an empty ``payload`` and set ``refers_to``.

    Duplicate detection and revisit rows use only the digests. Responses are then filtered from the
    pages in their input partitions, which avoids shuffling the payloads.
    """
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
    )
    can_deduplicate = f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    payloads_df = payloads_df.selectExpr(
        "*", f"if({can_deduplicate}, unhex(sha2(payload, 256)), NULL) AS content"
    )
    metadata_exprs = (
        "page_id",
        "url",
        "sha1(payload) AS digest",
        "length(payload) AS size",
    )
    digests_df = materialise(
        payloads_df.selectExpr(*metadata_exprs, "content"), "page-digests"
    )
    duplicates_df = (
        digests_df.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("count"))
        .where("count > 1 AND content IS NOT NULL")
    )
    duplicates_df = materialise(duplicates_df, "repeated-payloads")
    joined_df = materialise(
        lookup_join(digests_df, duplicates_df, ["content"], counts=duplicates_df),
        "page-records",
    )

    is_revisit = F.expr("(page_id < refers_to) IS TRUE")
    key = F.struct("page_id", "content")
    revisits_df = joined_df.where(is_revisit)
    responses_df = joined_df.where(~is_revisit)
    response_payloads_df = filter_by_keys(
        payloads_df, key, responses_df.select(key), revisits_df.select(key)
    )
    return union_by_name(
        response_payloads_df.selectExpr(*metadata_exprs, "payload"),
        revisits_df.selectExpr("* EXCEPT (content, count)", "binary('') AS payload"),
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a ``write_archives`` record id, or return null for any other id."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN_PREFIX}(-?\d+):", 1).try_cast(
        "long"
    )


def _format_page_record(page: dict, warc_date: str) -> bytes:
    warc_headers = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<{_PAGE_URN_PREFIX}{page['page_id']}:{page['digest']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": warc_records.escape_uri(
            page["url"] or f"{_PAGE_URN_PREFIX}{page['page_id']}"
        ),
        "WARC-Payload-Digest": warc_records.format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        warc_headers["WARC-Profile"] = warc_records.REVISIT_PROFILE
        warc_headers["WARC-Refers-To"] = (
            f"<{_PAGE_URN_PREFIX}{page['refers_to']}:{page['digest']}>"
        )
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    )
    return warc_records.format_record(
        warc_headers, http_header.encode() + page["payload"]
    )


def _take_until_byte_limit(limit: int, records: Iterator[bytes]) -> Iterator[bytes]:
    for record in records:
        yield record
        if (limit := limit - len(record)) <= 0:
            return


def normalise_archives(
    archives: DataFrame,
    output_dir: str,
    *,
    compression_level: int = 6,
    head_bytes: int = warc_records.MAX_HEADER_BYTES,
) -> DataFrame:
    """Rewrite the gzip archives at ``path`` with one member per record, and index each archive.

    Record contents and order are preserved. The index has one JSON line per record, with
    ``archive``, ``offset``, ``length``, ``record_id``, ``record_type`` and ``target_uri``. Returns
    one row per archive with its ``source``, new ``path``, ``records`` and ``bytes``.
    ``output_dir`` must be empty.

    Each archive is streamed by one task in constant memory, regardless of its gzip member
    boundaries. Null and duplicate paths are skipped, and other columns are ignored. The job fails
    on a corrupt archive or a record header longer than ``head_bytes``.
    """
    folder = require_empty_folder(archives.sparkSession, output_dir)
    paths_df = materialise(archives.select("path").dropna().distinct(), "archives")

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source_path in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            try:
                yield pa.RecordBatch.from_pylist(
                    [
                        _normalise_archive(
                            source_path, folder, compression_level, head_bytes
                        )
                    ]
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{source_path} is damaged: {error}") from error

    schema = "source string, path string, records long, bytes long"
    return write_manifest(
        map_batches(
            repartition_file_list(paths_df, "path"), normalise_partition, schema
        ),
        folder,
    )


def _normalise_archive(
    source_path: str, folder: str, compression_level: int, head_bytes: int
) -> dict:
    # The name depends only on the source path, so a retried task overwrites its own output.
    archive_name = f"{hashlib.sha256(source_path.encode()).hexdigest()[:16]}-{posixpath.basename(source_path)}"
    path = f"{folder}/archives/{archive_name}"
    record_count = offset = 0
    with (
        open_file(source_path) as compressed,
        gzip.open(compressed) as stream,
        new_file(path + _INDEX_SUFFIX) as index,
        new_file(path) as archive,
    ):
        for headers, chunks in warc_records.iter_records(stream, head_bytes):
            length = warc_records.write_gzip_member(archive, chunks, compression_level)
            entry = {
                "archive": archive_name,
                "offset": offset,
                "length": length,
            } | _extract_record_identifiers(headers)
            index.write(json.dumps(entry).encode() + b"\n")
            record_count, offset = record_count + 1, offset + length
    return {
        "source": source_path,
        "path": path,
        "records": record_count,
        "bytes": offset,
    }


def _extract_record_identifiers(headers: dict[str, str]) -> dict:
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
    }


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all index files in a folder of normalised archives into one DataFrame."""
    schema = (
        "archive string, offset long, length long, "
        "record_id string, record_type string, target_uri string"
    )
    return spark.read.json(
        folder, schema, recursiveFileLookup=True, pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    predicate: Column | str = "true",
    *,
    range_bytes: int = 32 << 20,
) -> DataFrame:
    """Read only the records of normalised archives whose index entries match ``predicate``.

    ``payload`` is the record's content block without any HTTP headers. ``payload_bytes`` and
    ``payload_digest`` (SHA-1) are computed from it; for a revisit they come from its headers and
    describe the original payload. Archives are split across tasks in ranges of ``range_bytes``.
    The job fails if a gzip member fails its CRC check.
    """
    index_df = read_index(spark, folder).where(predicate)
    index_df = index_df.selectExpr(
        "archive", "offset", "length", f"offset div {range_bytes} AS part"
    )
    index_df = materialise(index_df, "index")
    range_count = index_df.select("archive", "part").distinct().count()
    index_df = index_df.repartition(max(range_count, 1), "archive", "part")
    return map_batches(
        index_df.sortWithinPartitions("archive", "offset"),
        partial(_read_members, StorageDirectory(spark, folder).uri),
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _read_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive_name, archive_entries in groupby(entries, itemgetter("archive")):
        with open_file(f"{folder}/archives/{archive_name}") as archive:
            reader = ReadAheadBuffer(archive)
            for entry in archive_entries:
                member = reader.read_at(entry["offset"], entry["length"])
                record = zlib.decompress(member, warc_records.GZIP_WBITS)
                records.append(entry | _described(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _described(record: bytes) -> dict:
    warc_headers, payload = warc_records.parse_headers(
        record[: -len(warc_records.RECORD_END)]
    )
    http_headers = {}
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_records.parse_headers(payload)
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if warc_headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = warc_records.parse_sha1_digest(
            warc_headers.get("warc-payload-digest", "")
        )
    return _extract_record_identifiers(warc_headers) | {
        "date": warc_headers.get("warc-date"),
        "refers_to": warc_headers.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
