"""Round-trip and byte-level tests for WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest

from sensorlake.llm import queries
from sensorlake.llm.inputs import table
from sensorlake.llm.task_files import AtomicFileWriter
from sensorlake.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import make_df, prose

PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (9, "http://b.example/ä ?x=%20", "<p>é</p>"),
    (4, "http://c.example/\r\nWARC-Type: forged", "<p>é</p>"),
    (4, "http://c.example/\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://d.example/", "<p>é</p>"),
    (None, "http://e.example/", "only here"),
    (-2, None, None),
    (-3, "", ""),
    (1, "http://f.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (6, "http://g.example/", prose(1, 20_000) * 12),
]


def make_pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def reference_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (
                row[0]
                for row in rows
                if (row[2] or "") == (html or "") and row[0] is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        yield page_id, len(payload), digest, *record_fields


def make_external_record(record_id, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return f"{header}content-length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, at_any_size):
    raw_dir = str(tmp_path / "whole archives")
    seekable_dir = str(tmp_path / "seekable archives")
    archives_df = write_archives(make_pages(spark, PAGES), raw_dir)
    assert normalise_archives(archives_df, seekable_dir).groupBy("error").sum(
        "n_records"
    ).collect() == [(None, len(PAGES))]
    records_df = read_records(read_index(spark, seekable_dir), seekable_dir)
    assert_same_rows(records_df.drop("url"), list(reference_records(PAGES)))
    assert {"about:blank", "http://b.example/%C3%A4%20?x=%20"} <= {
        row.url for row in records_df.select("url").collect()
    }


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_external_record(i, random.Random(i).randbytes(900 * i)) for i in range(20)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    normalise_archives(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )

    (archive,) = tmp_path.glob("out/*.warc.gz")
    entries = list(
        map(json.loads, Path(f"{archive}.idx.jsonl").read_text().splitlines())
    )
    members = [
        archive.read_bytes()[entry["offset"] :][: entry["length"]] for entry in entries
    ]
    assert (
        list(map(gzip.decompress, members)) == records
        and b"".join(members) == archive.read_bytes()
    )

    index_df = read_index(spark, str(tmp_path / "out")).filter(
        "record_id = '<urn:test:7>'"
    )
    result_df = read_records(index_df, str(tmp_path / "out")).select(
        "page_id", "record_type", "payload"
    )
    assert collect_tuples(result_df) == [
        (None, "resource", random.Random(7).randbytes(6300))
    ]


def test_corrupt_archives_keep_complete_records_and_report_errors(spark, tmp_path):
    valid_record = make_external_record(1, b"kept")
    contents = {
        "cut_stream": gzip.compress(
            valid_record + make_external_record(2, random.Random(0).randbytes(500_000))
        )[:-100_000],
        "cut_record": gzip.compress(
            valid_record + make_external_record(2, b"x" * 100)[:-50]
        ),
        "stray_text": gzip.compress(valid_record + b"no record\r\n"),
        "no_gzip": valid_record,
        "members": gzip.compress(valid_record) * 2,
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)
    report = normalise_archives(
        list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    ).collect()
    actual = {
        Path(row.source).name.split(".")[0]: (row.n_records, bool(row.error))
        for row in report
    }
    expected_corrupt = {
        "cut_stream": (1, True),
        "cut_record": (1, True),
        "stray_text": (1, True),
        "no_gzip": (0, True),
    }
    assert actual == expected_corrupt | {"members": (2, False)}
    assert read_index(spark, str(tmp_path / "out")).count() == 5


def test_archive_rolls_over_at_size_limit(spark, tmp_path):
    rows = [
        (page_id, "http://a.example/", prose(page_id, 30_000)) for page_id in range(4)
    ]
    assert (
        write_archives(
            make_pages(spark, rows).coalesce(1), str(tmp_path), archive_bytes=1000
        ).count()
        == 4
    )
    assert (
        sum(
            gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
            for path in tmp_path.iterdir()
        )
        == 4
    )


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), AtomicFileWriter(str(tmp_path)) as writer:
        writer.write(b"half")
        raise ZeroDivisionError
    assert not list(tmp_path.iterdir())


def test_empty_table_produces_no_records(spark, tmp_path):
    make_pages(spark, []).select("page_id", "url", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.warc_round_trip(spark, str(tmp_path)).count() == 0


def test_query_returns_record_metadata_for_every_page(spark, tiny_data):
    rows = collect_tuples(
        table(spark, tiny_data, "pages").select("page_id", "url", "html")
    )
    assert_same_rows(
        queries.warc_round_trip(spark, tiny_data).drop("url"),
        [row[:-1] for row in reference_records(rows)],
    )
