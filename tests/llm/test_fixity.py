"""Tests of WARC I/O and the fixity audit, using synthetic pages and injected corruption."""

import gzip
import tracemalloc
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate
from os.path import commonprefix
from pathlib import Path
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepflow.llm.fixity import FixityTrees
from stepflow.llm.tables import SCHEMAS
from stepflow.llm.warc import (
    archive_pages,
    parse_record_chunks,
    read_warc,
    split_records,
    write_warc,
)
from stepflow.sources.tables import literal_table
from tests.support import rows_of


def make_warc_record(page_number: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Target-URI: page{page_number}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record(number, f"text {number} ".encode() * 20) for number in range(60)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def offsets(parts: list[bytes]) -> list[int]:
    return list(accumulate(map(len, parts), initial=0))


def corrupt_byte(parts: list[bytes], part_index: int, offset: int) -> bytes:
    content = bytearray(b"".join(parts))
    content[offsets(parts)[part_index] + offset] ^= 1
    return bytes(content)


def collect_findings(audit_df) -> set[tuple]:
    return set(
        map(tuple, audit_df.select("archive", "offset", "replica", "finding").collect())
    )


def test_warc_round_trip_preserves_pages(spark, tmp_path):
    nested_warc = (RECORDS[0] * 2).decode()
    rows = [
        (1, "http://a.test/é", "<p>😀</p>\r\n\r\n"),
        (2, "http://b.test/", nested_warc),
    ]
    rows += [
        (None, None, None),
        (3, "", ""),
        (3, "", ""),
        (4, "x\r\ny", "long " * 300_000),
    ]
    pages_df = literal_table(spark, rows, SCHEMAS["pages"]).withColumn(
        "record", F.lit("junk")
    )
    write_warc(
        archive_pages(pages_df.coalesce(1), "2024-01-01T00:00:00Z", 4),
        f"{tmp_path}/my files",
    )

    records = rows_of(read_warc(spark, f"{tmp_path}/my files"))
    assert {row["archive"].split("/")[0] for row in records} == {
        "archive=0",
        "archive=1",
    }
    assert all(row["is_well_formed"] for row in records)
    actual = [
        (row["url"], row["record"].split(b"\r\n\r\n", 2)[2][:-4].decode())
        for row in records
    ]
    expected = [
        ((url or "").replace("\r\n", "%0D%0A"), html or "") for _, url, html in rows
    ]
    assert Counter(actual) == Counter(expected)


@given(st.lists(st.sampled_from(RECORDS[:3]) | st.binary() | st.just(RECORDS[0][:70])))
def test_split_records_covers_each_byte_of_corrupt_file_exactly_once(parts):
    records = list(split_records(b"".join([RECORDS[0], *parts])))
    contents = [record.content for record in records]
    assert b"".join(contents) == b"".join([RECORDS[0], *parts])
    assert [record.offset for record in records] == offsets(contents)[:-1]


@given(
    st.lists(
        st.sampled_from([*RECORDS[:3], RECORDS[0][:30], RECORDS[0][:70]]) | st.binary()
    ),
    st.integers(1, 300),
)
def test_parsing_is_independent_of_chunk_size(parts, chunk_size):
    content = b"".join(parts)
    chunks = [
        content[start : start + chunk_size]
        for start in range(0, len(content), chunk_size)
    ]
    assert list(parse_record_chunks(chunks)) == list(parse_record_chunks([content]))


def test_single_member_gzip_is_decompressed_incrementally():
    content = b"".join(make_warc_record(n, b"%d " % n**3 * 100) for n in range(40_000))
    compressed = gzip.compress(content, compresslevel=1)
    tracemalloc.start()
    try:
        n_intact = sum(record.is_well_formed for record in split_records(compressed))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_intact == 40_000 and peak_bytes < len(content) / 3


@pytest.mark.parametrize("at", [0, 30, len(GZIP_MEMBERS[5]) - 6])
def test_corrupt_gzip_member_does_not_affect_other_members(at):
    records = list(split_records(corrupt_byte(GZIP_MEMBERS, 5, at)))
    assert [record.offset for record in records] == offsets(GZIP_MEMBERS)[:-1]
    intact = [record.content for record in records if record.is_well_formed]
    assert intact == RECORDS[:5] + RECORDS[6:]


def test_audit_reports_each_damaged_record_and_its_replica(spark, tmp_path, as_if_huge):
    plain = b"".join(RECORDS)
    gzipped = b"".join(GZIP_MEMBERS)
    intact = {
        "same.warc": plain,
        "x.warc": plain,
        "deep/y.warc.gz": gzipped,
        "z.warc": RECORDS[0],
    }
    replicas = {
        "a": intact | {"x.warc": plain + RECORDS[0], "same.warc": gzip.compress(plain)},
        "b": intact | {"x.warc": corrupt_byte(RECORDS, 41, 99), "z.warc": b""},
        "c": intact
        | {
            "x.warc": b"".join(RECORDS[:-1]),
            "deep/y.warc.gz": corrupt_byte(GZIP_MEMBERS, 7, 40),
        },
    }
    for replica, files in replicas.items():
        (tmp_path / replica / "deep").mkdir(parents=True)
        for name, content in files.items():
            Path(tmp_path, replica, name).write_bytes(content)
    replica_dfs = {name: read_warc(spark, str(tmp_path / name)) for name in replicas}
    trees = FixityTrees.build(replica_dfs, range_bytes=1000, fan_out=4)

    assert len(trees.levels) == 4
    roots = dict(
        trees.roots.filter("archive = 'same.warc'")
        .select("replica", "digest")
        .collect()
    )
    assert roots["a"] != roots["b"] == roots["c"]
    assert collect_findings(trees.audit()) == {
        ("same.warc", offsets(RECORDS)[59], "a", "container"),
        ("x.warc", len(plain), "a", "extra"),
        ("x.warc", offsets(RECORDS)[41], "b", "corrupt"),
        ("z.warc", 0, "b", "missing"),
        ("x.warc", offsets(RECORDS)[59], "c", "missing"),
        ("deep/y.warc.gz", offsets(GZIP_MEMBERS)[7], "c", "corrupt"),
    }


def run_audit(
    spark, base_dir: Path, files: dict[str, tuple[bytes, bytes]]
) -> dict[str, list[dict]]:
    """Return findings by file, with its first version in two replicas and its second in one."""
    for replica, version in {"a": 0, "b": 1, "c": 0}.items():
        for name, versions in files.items():
            Path(base_dir, replica, name).parent.mkdir(parents=True, exist_ok=True)
            Path(base_dir, replica, name).write_bytes(versions[version])
    trees = FixityTrees.of_folders(
        spark, {replica: str(base_dir / replica) for replica in "abc"}
    )
    findings = defaultdict(list)
    for row in rows_of(trees.audit()):
        assert row["replica"] == "b" or row["finding"] == "unread"
        findings[row["archive"]].append(row)
    return findings


def test_audit_distinguishes_corrupt_containers_hidden_files_and_shifts(
    spark, tmp_path
):
    plain = b"".join(RECORDS)
    gzipped = b"".join(GZIP_MEMBERS)
    single_member = gzip.compress(plain)
    cut_offset = offsets(RECORDS)[10] + 99
    files = {
        "cut.warc.gz": (gzipped, gzipped[:-8]),
        "checksum.warc.gz": (
            single_member,
            corrupt_byte([single_member], 0, len(single_member) - 6),
        ),
        "deep/_hidden.warc": (plain, plain[:5000]),
        "lost byte.warc": (plain, plain[:cut_offset] + plain[cut_offset + 1 :]),
        "lost record.warc": (plain, b"".join(RECORDS[:20] + RECORDS[21:])),
        "lost twin.warc": (RECORDS[0] * 3, RECORDS[0] * 2),
        "_SUCCESS": (b"", b""),
    }
    findings = run_audit(spark, tmp_path, files)
    assert {
        name: Counter(row["finding"] for row in rows) for name, rows in findings.items()
    } == {
        "cut.warc.gz": {"container": 1},
        "checksum.warc.gz": {"container": 1},
        "deep/_hidden.warc": {"unread": 3},
        "lost byte.warc": {"corrupt": 1, "shifted": 49},
        "lost record.warc": {"missing": 1, "shifted": 39},
        "lost twin.warc": {"missing": 1},
    }
    shifts = Counter(
        row["offset"] - row["found_offset"] for row in findings["lost byte.warc"]
    )
    assert shifts == {0: 1, 1: 49}


def test_audit_locates_single_byte_edits_consistently_with_bytewise_comparison(
    spark, tmp_path
):
    rng, files, starts = Random(0), {}, {}
    for i in range(300):
        parts = (RECORDS, GZIP_MEMBERS)[i % 2][:4]
        intact, edit_type = b"".join(parts), i % 3
        pos = rng.randrange(len(intact))
        replacements = [
            bytes([intact[pos] ^ 1 << rng.randrange(8)]),
            b"",
            b"?" + intact[pos : pos + 1],
        ]
        files[str(i)] = (
            intact,
            intact[:pos] + replacements[edit_type] + intact[pos + 1 :],
        )
        starts[str(i)] = offsets(parts)[:-1]
    findings = run_audit(
        spark, tmp_path, files | {"intact": (GZIP_MEMBERS[0], GZIP_MEMBERS[0])}
    )
    assert findings.keys() == files.keys()
    for name, versions in files.items():
        expected_offset = starts[name][
            bisect_right(starts[name], len(commonprefix(versions))) - 1
        ]
        damaged = [row for row in findings[name] if row["finding"] != "shifted"]
        assert (
            min(row["member" if int(name) % 2 else "offset"] for row in damaged)
            == expected_offset
        )
        assert {row["offset"] for row in damaged if row["finding"] != "extra"} <= {
            expected_offset
        }


def test_two_replica_audit_needs_trusted_replica_and_handles_edge_cases(spark):
    schema = "archive STRING, offset BIGINT, record BINARY, url STRING, digest INT"
    shared = [(None, None, None, None, 1), ("f", 9, b"", "u", 2)]
    trusted_df = literal_table(
        spark, [*shared, *shared, ("f", 0, b"A"), ("f", 1, b"B")], schema
    )
    other_df = literal_table(spark, [*shared, ("f", 0, b"B"), ("f", 1, b"A")], schema)
    trees = FixityTrees.build({"one": trusted_df, "other": other_df})
    assert collect_findings(trees.audit("one")) == {
        ("f", offset, "other", "shifted") for offset in (0, 1)
    }
    assert Counter(row[3] for row in collect_findings(trees.audit())) == {"disputed": 4}
    assert not collect_findings(
        FixityTrees.build(
            {"one": trusted_df.limit(0), "other": trusted_df.limit(0)}
        ).audit()
    )
