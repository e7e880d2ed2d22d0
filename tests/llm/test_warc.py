import gzip
import hashlib
import io
import json
import zlib
from collections import Counter

import pytest

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc import (
    normalise_archives,
    parse_page_id,
    plan_records,
    read_archives,
    write_archives,
)
from tallyhouse.llm.warc_records import format_record, iter_records
from tallyhouse.operators.joins import PREFILTER_BYTES_CONF
from tests.comparison import measure_shuffle_bytes
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

# Synthetic page content that mimics WARC record framing.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_pages_round_trip_as_response_and_revisit_records(spark, source_of, as_if_huge):
    pages = [
        *EDGE_CASE_TEXTS,
        None,
        WARC_LIKE_PAYLOAD,
        generate_text(500_000, 0),
        *["é" * 500] * 40,
        *["x" * 999] * 2,
    ]
    rows = [(n - 3, f"http://example.org/{n}", html) for n, html in enumerate(pages)]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert sorted(archived_pages(spark, source_of(pages=rows)).collect()) == expected


@pytest.mark.parametrize("sieve_bytes, pages_shuffled", [("4m", 1), ("64", 30)])
def test_avoids_shuffling_payloads_when_broadcast_is_unavailable(
    frame_of, as_if_huge, configure, sieve_bytes, pages_shuffled
):
    configure({PREFILTER_BYTES_CONF: sieve_bytes})
    rows = [(n, None, f"{max(n, 100)} " * 10_000) for n in range(300)]
    records_df = plan_records(
        frame_of(pages=[*rows, (7, None, "other"), rows[9], rows[200]]), 1000
    )
    assert measure_shuffle_bytes(records_df) < pages_shuffled * 40_000
    actual = Counter(
        (row.page_id, row.refers_to, len(row.payload)) for row in records_df.collect()
    )
    expected = [
        (n, 100, 0) if n < 100 else (n, None, 40_000) for n in [*range(300), 9, 200]
    ]
    assert actual == Counter([*expected, (7, None, 5)])


def test_normalise_splits_single_stream_into_one_gzip_member_per_record(
    spark, frame_of, tmp_path
):
    rows = [(n, f"http://example.org/{n}", generate_text(50, n)) for n in range(40)]
    rows += [
        (None, None, None),
        (7, "a b\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    ] + [rows[0]]
    raw_dir = tmp_path / "whole files"
    indexed_dir = tmp_path / "indexed"
    written_df = write_archives(frame_of(pages=rows), str(raw_dir), archive_bytes=8000)
    manifest = normalise_archives(
        written_df.union(written_df), str(indexed_dir)
    ).collect()
    assert len(manifest) > 2 and sum(archive.records for archive in manifest) == len(
        rows
    )

    for source_path in (raw_dir / "archives").iterdir():
        (decompressed,) = iter_gzip_members(source_path.read_bytes())
        archive_path, index_path = sorted(
            (indexed_dir / "archives").glob(f"*{source_path.name}*")
        )
        data = archive_path.read_bytes()
        entries = map(json.loads, index_path.read_text().splitlines())
        records = [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in entries
        ]
        assert (
            records == list(iter_gzip_members(data))
            and b"".join(records) == decompressed
        )

    records = read_archives(spark, str(indexed_dir), range_bytes=2000)
    actual = records.select(
        parse_page_id("record_id"), "record_type", "payload"
    ).collect()
    assert Counter(
        (id_, record_type, bytes(payload)) for id_, record_type, payload in actual
    ) == Counter(
        (page_id, "response", (html or "").encode()) for page_id, _, html in rows
    )
    (record,) = read_archives(
        spark, str(indexed_dir), "target_uri = 'http://example.org/9'"
    ).collect()
    assert record.payload.decode() == generate_text(50, 9)


def test_preserves_external_records_regardless_of_gzip_member_boundaries(
    spark, tmp_path
):
    info_record = format_record(
        {"WARC-Type": "warcinfo", "X-Folded": "a\r\n b"}, b"software: x\r\n"
    )
    resource_record = format_record({"warc-type": "resource"}, bytes(range(256)) * 9000)
    data = info_record + resource_record
    (tmp_path / "in.warc.gz").write_bytes(
        gzip.compress(data[:30]) + gzip.compress(data[30:])
    )
    paths_df = spark.createDataFrame(
        [(str(tmp_path / "in.warc.gz"),), (None,)], "path string"
    )
    normalise_archives(paths_df, str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out" / "archives").glob("*.gz")
    assert list(iter_gzip_members(archive_path.read_bytes())) == [
        info_record,
        resource_record,
    ]
    with pytest.raises(FileExistsError):
        normalise_archives(paths_df, str(tmp_path / "out"))


# These archives are deliberately corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        b"<html>",
        b"WARC/1.1\r\nA: b",
        b"WARC/1.1\r\n\r\n",
        format_record({}, b"0123456789")[:-8],
    ],
)
def test_rejects_corrupted_archive(damaged):
    with pytest.raises(ValueError):
        [list(chunks) for _, chunks in iter_records(io.BytesIO(damaged))]


def test_max_header_size_is_configurable():
    record = format_record({"X-Long": "x" * 500}, b"")
    assert (
        next(iter_records(io.BytesIO(record), head_bytes=600))[0]["x-long"] == "x" * 500
    )
    with pytest.raises(ValueError, match="within 400 bytes"):
        next(iter_records(io.BytesIO(record), head_bytes=400))


def test_empty_input_returns_no_rows(spark, source_of):
    assert archived_pages(spark, source_of(pages=[])).collect() == []
