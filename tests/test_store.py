"""Test the versioned output store and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stepflow.sources import store as store_module
from stepflow.sources.scratch import materialize, scratch_folder
from stepflow.sources.tables import fingerprint, literal_table
from tests.support import settings


def create_key_value_df(spark, mapping: dict):
    return literal_table(spark, mapping.items(), "key INT, value STRING").coalesce(1)


def test_rerun_overwrites_entire_output(spark, store):
    with store.replace("out") as draft:
        draft.write("old", create_key_value_df(spark, {1: "a"}))
    with store.replace("out") as draft:
        draft.write("new", create_key_value_df(spark, {2: "b"}), partition_by=["key"])
        draft.write_document("names", ["𠮷"])
    latest = store.open("out")
    assert not latest.has_table("old")
    assert dict(latest.table("new").collect()) == {2: "b"}
    assert latest.document("names") == ["𠮷"]


def test_interrupted_run_preserves_previous_version(spark, store):
    def simulate_interrupted_write():
        with pytest.raises(KeyboardInterrupt), store.update("out") as draft:
            draft.upsert(
                "rows", create_key_value_df(spark, {1: "half written"}), ["key"]
            )
            raise KeyboardInterrupt

    simulate_interrupted_write()
    with pytest.raises(FileNotFoundError):
        store.open("out")
    with store.update("out") as draft:
        draft.upsert("rows", create_key_value_df(spark, {1: "whole"}), ["key"])
    simulate_interrupted_write()
    assert dict(store.open("out").table("rows").collect()) == {1: "whole"}


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.replace("out"), store.replace(
        "out"
    ) as committed:
        pass
    assert store.open("out").run_id == committed.run_id


def test_compaction_preserves_data_and_skips_large_base_part(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_PARTS", 4)
    expected = {key: f"first {key**3}" for key in range(5000)}
    with store.replace("out") as base:
        base.write("keyed", create_key_value_df(spark, expected))
    for update_no in range(11):
        updates = {update_no % 3: f"change {update_no}", 5000 + update_no: "new"}
        expected |= updates
        with store.update("out") as draft:
            draft.upsert("keyed", create_key_value_df(spark, updates), ["key"])
            draft.append("log", create_key_value_df(spark, {update_no % 3: "again"}))
    latest = store.open("out")
    assert sorted(map(tuple, latest.table("keyed").collect())) == sorted(
        expected.items()
    )
    assert latest.table("log").count() == 11
    parts = latest.manifest["tables"]["keyed"]["parts"]
    assert len(parts) <= 4 and parts[0].startswith(base.run_id)


def test_expires_only_paths_unreferenced_by_retained_versions(spark, store):
    with store.replace("out") as replaced:
        replaced.write("rows", create_key_value_df(spark, {0: "gone"}))
    with store.replace("out") as base:
        base.write("rows", create_key_value_df(spark, {1: "a"}))
    with store.update("out") as draft:
        draft.upsert("rows", create_key_value_df(spark, {2: "b"}), ["key"])
    assert store.expired_paths("out", 1) == [replaced.path]
    assert store.expired_paths("out", 3) == []


def test_output_is_rebuilt_only_when_inputs_change(store):
    build_calls = []
    for inputs in ({"share": "2/3"}, {"share": "2/3"}, {"share": "1/2"}):
        store.read_or_build(
            "out",
            inputs,
            lambda draft: build_calls.append(draft.notes["inputs"]["share"]),
        )
    assert build_calls == ["2/3", "1/2"]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    fingerprints = [
        fingerprint(spark, str(tmp_path)),
        fingerprint(spark, str(tmp_path)),
    ]
    for name in "ab":
        (tmp_path / name).write_text("22")
        fingerprints.append(fingerprint(spark, str(tmp_path)))
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 3


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        df = materialize(spark.range(3))
    assert df.count() == 3
    assert list(Path(tmp_path).glob("stepflow-*/rows/*.parquet"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)
