"""CLI tests for queries and the audit. The WARC record is synthetic and deliberately corrupted."""

import pyarrow.parquet as pq

from stepflow.llm.cli import main
from tests.llm.corpus import read_stored_rows

WARC_RECORD = b"WARC/1.1\r\nContent-Length: 4\r\n\r\ngood\r\n\r\n"


def test_query_writes_parquet_output(spark, small_tables, tmp_path):
    main(["token_counts", "--tables", small_tables, "--out", f"{tmp_path}/out"])
    documents = read_stored_rows(small_tables, "documents", "doc_id")
    assert len(pq.read_table(tmp_path / "out")) == len(documents)


def test_audit_detects_corrupt_replica(spark, tmp_path):
    for name, content in {
        "disk": WARC_RECORD,
        "tape": WARC_RECORD.replace(b"good", b"g00d"),
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc").write_bytes(content)
    replicas = [f"{name}={tmp_path}/{name}" for name in ("disk", "tape")]
    main(["audit", *replicas, "--trusted", "disk", "--out", f"{tmp_path}/out"])
    (row,) = pq.read_table(tmp_path / "out").to_pylist()
    assert (row["replica"], row["finding"], row["repair_from"]) == (
        "tape",
        "corrupt",
        "disk",
    )
