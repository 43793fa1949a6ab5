import base64
import gzip
import hashlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakehaul.llm import warc
from lakehaul.llm.warc_records import Gap, Record, format_record, recover_records
from tests.llm.support import create_docs_df, sort_rows, generate_text
from tests.support import to_sorted_tuples, write_tree

PAGES_SCHEMA = "page_id bigint, url string, html string"


def records(gzip_level):
    blocks = [generate_text(seed, 40).encode() for seed in range(5)]
    return blocks, [
        format_record({"WARC-Type": "resource"}, block, gzip_level) for block in blocks
    ]


def parse_warc_entries(data, max_record_bytes=10**6):
    return list(recover_records(pa.BufferReader(data), max_record_bytes))


@pytest.mark.parametrize("level", [3, None])
def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path, level):
    nested_record = format_record(
        {"WARC-Type": "resource"}, b"a record inside a page", None
    ).decode()
    url = "https://example.test/é"
    long_page = generate_text("long", 100_000)
    responses = [
        (2, url, "<p>é</p>"),
        (4, None, None),
        (6, "a b\r\nX: y", nested_record),
        (7, "", long_page),
    ]
    responses += [(7, url, "same id"), (None, url, "no id")]
    revisits = {
        (10, url, "<p>é</p>"): "2",
        (None, url, "<p>é</p>"): "2",
        (5, url, ""): "4",
    }
    archive_dir = str(tmp_path / "web archive 100%")
    pages_df = create_docs_df(
        spark, [*revisits, *responses, responses[0]], PAGES_SCHEMA
    )
    written_files = warc.write_archives(
        pages_df, archive_dir, gzip_level=level
    ).collect()
    assert sum(file.records for file in written_files) == 9

    def build_expected_row(page, refers_to):
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        return (
            page[0] and str(page[0]),
            record_type,
            refers_to,
            len(payload),
            digest,
            stored_payload,
        )

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, archive_dir))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    expected = [
        build_expected_row(page, revisits.get(page)) for page in [*responses, *revisits]
    ]
    assert sort_rows(to_sorted_tuples(resolved_df, *columns)) == sort_rows(expected)
    assert set(to_sorted_tuples(resolved_df, "url")) == {
        (url,),
        ("about:blank",),
        ("a%20b%0D%0AX:%20y",),
    }
    with (gzip.open if level else open)(written_files[0].path, "rb") as file:
        assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: re")
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


# The following tests deliberately inject synthetic corruption.
@settings(deadline=None, max_examples=400)
@given(
    st.sampled_from([0, 6, None]),
    st.integers(0, 2500),
    st.integers(0, 600),
    st.binary(max_size=30),
)
def test_recovers_all_records_outside_corrupted_range(
    level, start, deleted_bytes, noise
):
    blocks, serialized_records = records(level)
    data = b"".join(serialized_records)
    offsets = list(accumulate(map(len, serialized_records), initial=0))
    corrupted = data[:start] + noise + data[start + deleted_bytes :]
    entries = parse_warc_entries(corrupted)

    intact_blocks = [
        block
        for block, begin, end in zip(blocks, offsets, offsets[1:])
        if end <= start or begin >= start + deleted_bytes
    ]
    recovered_blocks = [entry.block for entry in entries if isinstance(entry, Record)]
    assert set(intact_blocks) <= set(recovered_blocks) <= set(blocks)
    assert [0] + [entry.end for entry in entries] == [
        entry.start for entry in entries
    ] + [len(corrupted)]


@pytest.mark.parametrize(
    ("level", "damage", "problem"),
    [
        (6, lambda data: data[:-6] + b"??" + data[-4:], "corrupt gzip member"),
        (6, lambda data: gzip.compress(b"no record"), "no version line"),
        (6, lambda data: gzip.compress(bytes(10**7)), "record too large"),
        (None, lambda data: data[:-10] + b"#" + data[-9:], "wrong digest"),
        (None, lambda data: data[:-10], "wrong length"),
        (None, lambda data: data[:25], "malformed header"),
        (
            None,
            lambda data: data.replace(b"Length: ", b"Length: 9999"),
            "truncated record",
        ),
        (
            None,
            lambda data: data.replace(b"Length: ", b"Length: -"),
            "missing type or length",
        ),
        (None, lambda data: bytes(8_190), "no version line"),
    ],
)
def test_gap_spans_exactly_the_corrupted_record(level, damage, problem):
    blocks, (first, second, third, *_) = records(level)
    before, gap, after = parse_warc_entries(first + damage(second) + third)
    assert (before.block, after.block) == (blocks[0], blocks[2])
    assert gap == Gap(len(first), len(first) + len(damage(second)), problem)


def test_reads_directory_with_corrupted_hidden_and_empty_archives(spark, tmp_path):
    (_, uncompressed_records), (_, gzip_members) = records(None), records(6)
    orphan_revisit = format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:lost>"}, b"", None
    )
    files = {
        "_cut.warc.gz": gzip_members[0] + gzip_members[1][:-3],
        "deep/.one-member.warc.gz": gzip.compress(b"".join(uncompressed_records)),
        "orphan.warc": orphan_revisit,
        "empty.warc": b"",
        "notes.txt": b"no archive",
    }
    archive_dir = write_tree(tmp_path, files)
    entries_df = warc.read_archives(spark, archive_dir)
    assert to_sorted_tuples(warc.get_quarantined_gaps(entries_df)) == [
        (
            f"{archive_dir}/_cut.warc.gz",
            len(gzip_members[0]),
            len(files["_cut.warc.gz"]),
            "truncated gzip member",
        )
    ]
    resolved_df = warc.resolve_revisits(entries_df).selectExpr(
        "record_type", "payload_digest IS NULL"
    )
    assert to_sorted_tuples(resolved_df) == [("resource", False)] * 6 + [
        ("revisit", True)
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert (
        warc.write_archives(
            create_docs_df(spark, [], PAGES_SCHEMA), archive_dir
        ).collect()
        == []
    )
    assert warc.resolve_revisits(warc.read_archives(spark, archive_dir)).collect() == []
