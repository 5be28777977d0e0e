"""Versioned storage that publishes a job's tables atomically.

Each run writes to its own directory, then commits a numbered manifest that lists its files::

    <root>/<output>/<run id>/<table>/part-*.parquet
    <root>/<output>/manifests/<n>.json

Readers use the highest-numbered manifest. An interrupted run has no manifest, so it is never
visible and the previous version stays readable. Nothing is overwritten or deleted. Each output
supports one writer at a time.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepflow.functions.columns import quoted
from stepflow.sources import files
from stepflow.sources.buckets import Buckets
from stepflow.sources.scratch import scratch_folder

# UTF-8 CSV with a header and quotes escaped by doubling, so values round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": CSV_OPTIONS}
_MAX_PARTS = 16

log = logging.getLogger(__name__)


class Version:
    """A snapshot of an output: named tables, JSON documents, and run metadata."""

    def __init__(self, spark: SparkSession, folder: str, manifest: dict[str, Any]):
        self.spark = spark
        self.folder = folder
        self.manifest = manifest

    @property
    def run_id(self) -> str:
        return self.manifest["run_id"]

    @property
    def notes(self) -> dict[str, Any]:
        return self.manifest["notes"]

    @property
    def path(self) -> str:
        """The directory containing the files added by this version."""
        return f"{self.folder}/{self.run_id}"

    def has_table(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def table(self, name: str) -> DataFrame:
        """Read a table with all appends and upserts applied."""
        return _merge_by_key(
            self._read_parts(name), self.manifest["tables"][name]["key"]
        )

    def buckets(self, name: str) -> Buckets:
        """Return the bucket spec of a table written with ``write_buckets``."""
        return Buckets(*self.manifest["tables"][name]["buckets"])

    def bucketed_table(self, name: str) -> DataFrame:
        """Read a bucketed table so that joins with identically bucketed tables avoid a shuffle.

        Falls back to a regular read if the table was not last written with ``write_buckets``.
        """
        entry = self.manifest["tables"][name]
        if "buckets" not in entry:
            return self.table(name)
        (part,), schema = entry["parts"], StructType.fromJson(entry["schema"])
        return self.buckets(name).read(self.spark, f"{self.folder}/{part}", schema)

    def last_change(self, name: str) -> DataFrame:
        """Read a table's latest part: the last rows written, plus any compacted with them."""
        return self._read_parts(name)[-1]

    def document(self, name: str) -> Any:
        return files.read_json(
            self.spark, f"{self.folder}/{self.manifest['documents'][name]}"
        )

    def _read_parts(self, name: str) -> list[DataFrame]:
        entry = self.manifest["tables"][name]
        schema = StructType.fromJson(entry["schema"])
        reader = self.spark.read.schema(schema).options(
            **_FORMAT_OPTIONS[entry["format"]]
        )
        return [
            reader.load(f"{self.folder}/{part}", entry["format"]).select(
                *map(quoted, schema.names)
            )
            for part in entry["parts"]
        ]


class Draft(Version):
    """An uncommitted version that can read back its own writes."""

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create or replace a table with the contents of ``df``."""
        writer = df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(f"{self.path}/{name}")
        self._enter(name, df, format=file_format)

    def write_buckets(self, name: str, df: DataFrame, buckets: Buckets) -> None:
        """Create or replace a bucketed table with the contents of ``df``."""
        buckets.write(df, f"{self.path}/{name}")
        self._enter(name, df, format="parquet", buckets=list(buckets))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        self._extend(name, df, key=None)

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> None:
        """Upsert ``df``, which must have one row per key, into a table.

        Files are sorted by the key, so filters on its first column can skip most of the data.
        """
        self._extend(name, df, key)

    def write_document(self, name: str, content: Any) -> None:
        """Write a JSON document."""
        files.create_json_atomically(self.spark, f"{self.path}/{name}.json", content)
        self.manifest["documents"][name] = f"{self.run_id}/{name}.json"

    def _enter(self, name: str, df: DataFrame, **layout: Any) -> None:
        entry = {
            "schema": df.schema.jsonValue(),
            "parts": [f"{self.run_id}/{name}"],
            "key": None,
        }
        self.manifest["tables"][name] = layout | entry

    def _extend(self, name: str, df: DataFrame, key: list[str] | None) -> None:
        """Write ``df`` as a new part of a table without modifying existing files.

        To keep reads cheap, parts are compacted once there are ``_MAX_PARTS`` of them. Compaction
        avoids rewriting a large old part just to merge in smaller new ones.
        """
        parts = self.manifest["tables"][name]["parts"] if self.has_table(name) else []
        if len(parts) >= _MAX_PARTS:
            sizes = [
                files.count_files_and_bytes(self.spark, f"{self.folder}/{part}")[1]
                for part in parts
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), -1
            )
            df, parts = (
                _merge_by_key([*self._read_parts(name)[start:], df], key),
                parts[:start],
            )
        self.write(name, df.sortWithinPartitions(*key) if key else df)
        entry = self.manifest["tables"][name]
        entry.update(key=key, parts=parts + entry["parts"])


class Store:
    """A directory of named, versioned outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, scratch_folder(spark))

    def latest(self, output: str) -> Version | None:
        """Return the latest published version of an output, or None if there is none."""
        return self._version(output, self._last_number(output))

    def open(self, output: str) -> Version:
        """Return the latest published version of an output, or raise ``FileNotFoundError``."""
        version = self.latest(output)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} holds no finished output named '{output}'"
            )
        return version

    @contextmanager
    def replace(self, output: str) -> Iterator[Draft]:
        """Yield an empty draft of an output and publish it if the block exits without an error."""
        number = self._last_number(output)
        draft = self._draft(output, {"tables": {}, "documents": {}, "notes": {}})
        yield draft
        self.publish(output, number + 1, draft)

    @contextmanager
    def update(self, output: str) -> Iterator[Draft]:
        """Like ``replace``, but initialize the draft from the latest version."""
        with self.replace(output) as draft:
            if current := self.latest(output):
                draft.manifest = current.manifest | {"run_id": draft.run_id}
            yield draft

    def read_or_build(
        self, output: str, inputs: dict[str, Any], build: Callable[[Draft], None]
    ) -> Version:
        """Reuse the latest version if its ``inputs`` (plain JSON values) match, else build one."""
        current = self.latest(output)
        if current and current.notes.get("inputs") == inputs:
            log.info("reusing %s at %s", output, current.path)
            return current
        with self.replace(output) as draft:
            draft.notes["inputs"] = inputs
            build(draft)
        return draft

    def publish(self, output: str, number: int, draft: Draft) -> None:
        """Commit a completed draft. Fails if another writer already used this version number."""
        files.create_json_atomically(
            self.spark, self._manifest_path(output, number), draft.manifest
        )
        log.info("published %s at %s", output, draft.path)

    def expired_paths(self, output: str, n_retained: int) -> list[str]:
        """List directories that are safe to delete, keeping the latest ``n_retained`` versions."""
        if n_retained < 1:
            raise ValueError("the newest version must be kept")
        numbers = range(1, self._last_number(output) + 1)
        versions = [self._version(output, number) for number in numbers]
        in_use = set()
        for retained in versions[-n_retained:]:
            parts = [
                part
                for table in retained.manifest["tables"].values()
                for part in table["parts"]
            ]
            paths = [*parts, *retained.manifest["documents"].values()]
            in_use.update(path.split("/")[0] for path in paths)
        return [
            version.path
            for version in versions[:-n_retained]
            if version.run_id not in in_use
        ]

    def _draft(self, output: str, contents: dict[str, Any]) -> Draft:
        return Draft(
            self.spark, f"{self.root}/{output}", {"run_id": uuid4().hex} | contents
        )

    def _manifest_path(self, output: str, number: int) -> str:
        return f"{self.root}/{output}/manifests/{number}.json"

    def _version(self, output: str, number: int) -> Version | None:
        if number == 0:
            return None
        manifest = files.read_json(self.spark, self._manifest_path(output, number))
        return Version(self.spark, f"{self.root}/{output}", manifest)

    def _last_number(self, output: str) -> int:
        """Find the latest version number by exponential search; numbers are consecutive from 1."""
        number, stride = 0, 1
        while stride:
            if files.exists(self.spark, self._manifest_path(output, number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number


def _merge_by_key(parts: list[DataFrame], key: list[str] | None) -> DataFrame:
    """Union the parts, keeping the latest row per key if ``key`` is given.

    The first part is usually by far the largest, so it is never aggregated.
    """
    base_df, *deltas = parts
    if key is None or not deltas:
        return reduce(DataFrame.unionByName, parts)
    latest_df = deltas[0]
    if len(deltas) > 1:
        indexed_deltas = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(deltas)
        ]
        latest_df = (
            reduce(DataFrame.unionByName, indexed_deltas)
            .groupBy(*key)
            .agg(F.max_by(F.struct(*base_df.columns), "_part").alias("_row"))
            .select("_row.*")
        )
    return (
        base_df.join(latest_df, key, "left_anti")
        .select(*base_df.columns)
        .unionByName(latest_df)
    )
