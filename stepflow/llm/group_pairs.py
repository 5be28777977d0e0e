"""Generate candidate pairs of token groups for the Jaccard join.

``groups`` has one row per group, with its ``group_id``, ``members``, shared sort ``key`` and
``family``. Sets in the same family are already known to be connected. Each pair is a row of
``query_id`` and ``target_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.operators.joins import salted_lookup, get_shuffle_partitions
from stepflow.operators.ordering import OrderedRows, previous_value
from stepflow.sizing import hint_shuffle_join
from stepflow.sources.scratch import materialize

NO_FAMILY = 0


def candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return distinct pairs where a probe token of one group is in the other's token union."""
    return _distinct_pairs(
        _probe_tokens(groups).join(hint_shuffle_join(_target_tokens(groups)), "token")
    )


def cross_family_pairs(groups: DataFrame) -> DataFrame:
    """Return ``candidate_pairs`` across families, without ever generating same-family pairs."""
    target_tokens = _target_tokens(groups)
    query_family = F.col("query_family")
    token_families = target_tokens.select("token", "target_family").distinct()
    cross_family_probes = (
        _probe_tokens(groups)
        .join(hint_shuffle_join(token_families), "token")
        .filter((query_family == NO_FAMILY) | (query_family != F.col("target_family")))
    )
    return _distinct_pairs(
        cross_family_probes.join(
            hint_shuffle_join(target_tokens), ["token", "target_family"]
        )
    )


def neighbouring_pairs(groups: DataFrame) -> DataFrame:
    """Return a small set of pairs likely to connect large clusters of near-duplicates.

    Each group is paired with the previous group that has the same key. For each key with multiple
    groups, one representative is used to find candidate pairs across those keys.
    """
    sort_keys = groups.select(
        "key", F.col("members.sizes")[0].alias("size"), "group_id"
    )
    ordered = OrderedRows.of(sort_keys, sort_keys.columns).scan_groups(
        before=previous_value("group_id")
    )
    adjacent_pairs = materialize(ordered.rows.filter(F.isnotnull("before")))
    representatives = adjacent_pairs.groupBy("key").agg(
        F.max("group_id").alias("group_id")
    )
    cross_key_pairs = candidate_pairs(
        groups.join(representatives, "group_id", "left_semi")
    )
    return cross_key_pairs.union(adjacent_pairs.select("before", "group_id"))


def join_group_members(
    pairs: DataFrame, groups: DataFrame, salted: bool = False
) -> DataFrame:
    """Look up each pair's members as ``query`` and ``target``, and repartition evenly.

    Set ``salted`` when a few groups may appear in most pairs; it adds one shuffle of the members.
    """
    for side, other_side in (("query", "target"), ("target", "query")):
        members = hint_shuffle_join(
            groups.select("group_id", "members").toDF(f"{side}_id", side)
        )
        if salted:
            pairs = salted_lookup(
                pairs, members, [f"{side}_id"], F.col(f"{other_side}_id")
            )
        else:
            pairs = pairs.join(members, f"{side}_id")
    n_partitions = get_shuffle_partitions(groups.sparkSession)
    return pairs.repartition(n_partitions, "query_id", "target_id").select(
        "query", "target"
    )


def _target_tokens(groups: DataFrame) -> DataFrame:
    tokens = groups.select("group_id", "family", F.explode("members.tokens"))
    return tokens.toDF("target_id", "target_family", "token")


def _probe_tokens(groups: DataFrame) -> DataFrame:
    probes = groups.select("group_id", "family", F.explode("members.probes"))
    return probes.toDF("query_id", "query_family", "token")


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    return (
        matches.filter("query_id <= target_id")
        .select("query_id", "target_id")
        .distinct()
    )
