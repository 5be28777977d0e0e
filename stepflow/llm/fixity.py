"""Locate corruption across WARC file replicas using Merkle trees.

Record hashes are combined in order within each offset range, then over progressively wider ranges,
up to one root per file and replica. Files with matching roots need no further checks. Otherwise,
only mismatched branches are traversed, so comparison cost scales with the amount of corruption. The
trees are small tables that each site can build and store independently.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepflow.llm.warc import read_warc
from stepflow.sizing import broadcast_if_small
from stepflow.sources.files import list_hidden_entries
from stepflow.sources.scratch import materialize
from stepflow.sources.tables import literal_table

_REPLICA_KEY = ["archive", "replica", "repair_from"]


@dataclass(frozen=True)
class FixityTrees:
    """Merkle trees for every file in ``replicas``, with one DataFrame per level, leaves first.

    Every level has ``replica``, ``archive``, ``node``, ``digest`` and ``parent`` columns. A leaf's
    node id is its record's offset.
    """

    replicas: Sequence[str]
    levels: list[DataFrame]
    unread: Sequence[tuple[str, str, int]] = ()
    """The replica, path and size of each non-empty file or folder hidden from Spark's readers."""

    @classmethod
    def of_folders(
        cls, spark: SparkSession, folders: Mapping[str, str]
    ) -> "FixityTrees":
        """Build trees from the files in each replica's folder."""
        trees = cls.build(
            {name: read_warc(spark, folder) for name, folder in folders.items()}
        )
        hidden_entries = [
            (name, path, size)
            for name, folder in folders.items()
            for path, size in list_hidden_entries(spark, folder).items()
            if size
        ]
        return replace(trees, unread=hidden_entries)

    @classmethod
    def build(
        cls,
        records: Mapping[str, DataFrame],
        range_bytes: int = 1 << 16,
        fan_out: int = 16,
    ) -> "FixityTrees":
        """Build trees from each replica's ``archive``, ``offset``, ``record`` and ``url`` columns.

        The ``member`` and ``member_sha256`` columns from ``read_warc`` are included if present.
        Null archive names and records are treated as empty, and null offsets as 0. Duplicate rows
        count once, distinct rows at one offset are hashed together, and empty input gives no trees.
        """
        if range_bytes < 1 or fan_out < 2:
            raise ValueError("range_bytes must be positive and fan_out at least 2")
        hashed = reduce(
            DataFrame.union, (_hash_records(*item) for item in records.items())
        )
        leaves = hashed.groupBy("replica", "archive", "node").agg(
            F.struct(
                F.col("node").alias("offset"),
                F.array_join(F.sort_array(F.collect_set("sha256")), "+").alias(
                    "sha256"
                ),
                F.max("length").alias("length"),
                F.min("url").alias("url"),
                F.min("member").alias("member"),
            ).alias("record"),
            F.sort_array(F.collect_set("member_sha256")).alias("stored"),
        )
        tree_columns = {
            "digest": F.concat_ws("/", "record.sha256", "stored"),
            "parent": F.expr(f"node div {range_bytes}"),
        }
        levels = [materialize(leaves.withColumns(tree_columns).drop("stored"))]
        max_node = levels[0].agg(F.max(F.abs("parent"))).first()[0] or 0
        levels.append(materialize(_build_parent_level(levels[0], fan_out)))
        while max_node:
            levels.append(materialize(_build_parent_level(levels[-1], fan_out)))
            max_node //= fan_out
        return cls(list(records), levels)

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``archive`` in each ``replica``."""
        return self.levels[-1].select("replica", "archive", "digest")

    def audit(self, trusted: str | None = None) -> DataFrame:
        """Return one row per replica and record that differs from ``trusted`` or the majority.

        The ``finding`` column is one of:

        - ``corrupt``, ``missing`` or ``extra``: the record at ``offset`` is altered, absent or
          unexpected.
        - ``shifted``: intact but located at ``found_offset``, e.g. after corruption changed a length.
        - ``container``: all records in a gzip member are intact but its stored bytes differ, e.g.
          due to truncation or a bad checksum. Reported on the member's last record.
        - ``disputed``: there is no majority. Reported for all replicas.
        - ``unread``: a hidden file or folder that could not be compared.

        Each row also has ``archive``, ``replica``, the record's ``url``, ``length`` and gzip
        ``member``, both digests, and the replica to restore from in ``repair_from``.
        """
        if trusted is not None and trusted not in self.replicas:
            raise ValueError(f"{trusted!r} is none of the replicas")
        nodes = self.levels[-1]
        for children in reversed(self.levels[:-1]):
            branches = materialize(self._disagreeing(nodes)).withColumnRenamed(
                "node", "parent"
            )
            # Estimate the size of a file name at 32 cells.
            branches = broadcast_if_small(branches, 33 * branches.count())
            nodes = children.join(branches, ["archive", "parent"], "left_semi")
        version = F.struct("replica", F.struct("digest", "record"))
        versions = F.map_from_entries(F.collect_list(version)).alias("versions")
        mismatches = materialize(
            self._departures(self._disagreeing(nodes, versions), trusted)
        )
        unread = literal_table(
            mismatches.sparkSession,
            [(*entry, "unread") for entry in self.unread],
            "replica STRING, archive STRING, length BIGINT, finding STRING",
        )
        return _build_findings(mismatches).unionByName(unread, allowMissingColumns=True)

    def _disagreeing(self, nodes: DataFrame, *extra_aggs: Column) -> DataFrame:
        differs = (F.count("*") < len(self.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        compared = nodes.groupBy("archive", "node").agg(
            differs.alias("differs"), *extra_aggs
        )
        return compared.filter("differs").drop("differs")

    def _departures(self, records: DataFrame, trusted: str | None) -> DataFrame:
        """Return the ``found`` and ``expected`` records for each mismatched offset and replica."""
        names = F.lit(list(self.replicas))
        versions = F.col("versions")

        def digests_match(left: Column, right: Column) -> Column:
            return versions[left]["digest"].eqNullSafe(versions[right]["digest"])

        def is_in_majority(name: Column) -> Column:
            return 2 * F.size(
                F.filter(names, lambda other: digests_match(name, other))
            ) > F.size(names)

        reference = (
            F.get(F.filter(names, is_in_majority), 0)
            if trusted is None
            else F.lit(trusted)
        )
        replica = F.col("replica")
        source = F.col("repair_from")
        return (
            records.select(
                "*", reference.alias("repair_from"), F.explode(names).alias("replica")
            )
            .filter(source.isNull() | ~digests_match(replica, source))
            .select(
                *_REPLICA_KEY,
                versions[replica]["record"],
                versions[source]["record"],
                "node",
            )
            .toDF(*_REPLICA_KEY, "found", "expected", "offset")
        )


def _build_findings(mismatches: DataFrame) -> DataFrame:
    disputed = mismatches.filter("repair_from IS NULL").withColumn(
        "finding", F.lit("disputed")
    )
    repairable = mismatches.filter("repair_from IS NOT NULL")
    is_intact = F.expr("found.sha256 <=> expected.sha256")
    member = F.coalesce("found.member", "expected.member")
    content_mismatches = repairable.filter(~is_intact).withColumn("member", member)
    container_mismatches = (
        repairable.filter(is_intact)
        .withColumns({"member": member, "finding": F.lit("container")})
        .join(content_mismatches, ["archive", "replica", "member"], "left_anti")
    )
    findings = (disputed, container_mismatches, _match_records(content_mismatches))
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), findings
    ).selectExpr(
        "archive",
        "offset",
        "replica",
        "finding",
        "found.offset AS found_offset",
        "coalesce(expected.url, found.url) AS url",
        "coalesce(expected.length, found.length) AS length",
        "coalesce(found.member, expected.member) AS member",
        "found.sha256 AS found_sha256",
        "expected.sha256 AS expected_sha256",
        "repair_from",
    )


def _match_records(mismatches: DataFrame) -> DataFrame:
    """Match each file's expected and found records one-to-one, first by content, then by offset."""
    sides = ("found", "expected")
    file_key = ["archive", "replica"]
    records = mismatches.unpivot(_REPLICA_KEY, sides, "side", "record").filter(
        "record IS NOT NULL"
    )
    content_window = Window.partitionBy(*file_key, "record.sha256", "side").orderBy(
        "record.offset"
    )
    numbered = records.withColumn(
        "nth", F.row_number().over(content_window)
    ).withColumns(
        {side: F.when(F.col("side") == side, F.col("record")) for side in sides}
    )
    pair_aggs = [F.min(name).alias(name) for name in (*sides, "repair_from")]
    is_shifted = F.expr("found IS NOT NULL AND expected IS NOT NULL AS is_shifted")
    finding = F.expr(
        """CASE WHEN is_shifted THEN 'shifted' WHEN found IS NULL THEN 'missing'
        WHEN expected IS NULL THEN 'extra' ELSE 'corrupt' END"""
    )
    return (
        numbered.groupBy(*file_key, "record.sha256", "nth")
        .agg(*pair_aggs)
        .groupBy(
            *file_key,
            F.expr("coalesce(expected.offset, found.offset) AS offset"),
            is_shifted,
        )
        .agg(*pair_aggs)
        .withColumn("finding", finding)
    )


def _hash_records(replica: str, records: DataFrame) -> DataFrame:
    record = F.coalesce("record", F.lit(b""))
    has_members = "member_sha256" in records.columns
    return records.select(
        F.lit(replica).alias("replica"),
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce("offset", F.lit(0)).cast("long").alias("node"),
        F.sha2(record, 256).alias("sha256"),
        F.length(record).cast("long").alias("length"),
        "url",
        F.expr("member" if has_members else "0L AS member"),
        F.expr("member_sha256" if has_members else "string(NULL) AS member_sha256"),
    )


def _build_parent_level(children: DataFrame, fan_out: int) -> DataFrame:
    """Build the parent level. Digests include child positions, so moved records are detected."""
    sorted_children = F.sort_array(F.collect_list(F.struct("node", "digest")))
    return (
        children.groupBy("replica", "archive", "parent")
        .agg(F.sha2(F.to_json(sorted_children), 256).alias("digest"))
        .withColumnRenamed("parent", "node")
        .withColumn("parent", F.expr(f"node div {fan_out}"))
    )
