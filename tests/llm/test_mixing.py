"""Tests of per-source targets, quota splitting across shards and source mixing."""

import re
from collections import Counter, defaultdict
from math import comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.llm.mixing import Mixture, compute_capped_targets, cyclic_weights
from stepflow.llm.queries import source_mix
from stepflow.llm.splitting_tree import hypergeometric, split_quotas
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, keyed, rows_of

MIXTURE = Mixture(cyclic_weights(5, 2, 1), block_words=50, shard_blocks=16)


def assert_near_targets(plan: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
        assert row["taken"] == len(row["shards"]) * row["size"] <= 3 * row["size"]
    for rows in by_source.values():
        sizes = [row["size"] for row in rows]
        copy_counts = [len(row["shards"]) for row in rows]
        assert (
            rows[0]["source_size"] == sum(sizes)
            and max(copy_counts) - min(copy_counts) <= 1
        )
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(sizes) / 2
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    sources = ["B"] * 6 + ["a"] * 150 + ["é"] * 40 + ["😀"] * 60 + [None] * 30
    base_rows = [
        (n, generate_prose(rng, rng.randint(1, 40)), "en", s)
        for n, s in enumerate(sources)
    ]
    edge_cases = [(None, text, None, "a") for text in EDGE_CASE_TEXTS]
    return [
        *base_rows,
        *edge_cases,
        base_rows[0],
        base_rows[0],
        (1, None, "en", "｡"),
        (2, "long " * 900, "en", "a"),
    ]


def test_capped_targets_redistribute_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 100, 890], [5, 2, 1], 1000, 3) == [30, 300, 670]
    assert compute_capped_targets([400, 400, 0, 9], [3, 1, 1, 0], 800, 3) == [
        600,
        200,
        0,
        0,
    ]
    assert compute_capped_targets([1, 2], [1, 1], 100, 3) == [3, 6]


@pytest.mark.parametrize(
    ("total", "marked", "drawn"), [(20, 7, 9), (900, 880, 450), (5, 5, 2)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, drawn):
    sizes = (F.lit(n).cast("long") for n in (total, marked, drawn))
    sample_col = hypergeometric(*sizes, (F.col("id") + 0.5) / 2000)
    observed = Counter(row[0] for row in spark.range(2000).select(sample_col).collect())
    for k in range(drawn + 1):
        probability = (
            comb(marked, k) * comb(total - marked, drawn - k) / comb(total, drawn)
        )
        assert abs(observed[k] - 2000 * probability) <= 1


def test_shard_ranges_partition_quotas_with_full_shuffle_variance(spark):
    quotas, n_shards = [30_000, 0, 1, 10_002], 333
    ranges = rows_of(split_quotas(spark, quotas, n_shards, seed=0))
    counts = np.zeros((n_shards, len(quotas)))
    allocated = [0] * len(quotas)
    for row in sorted(ranges, key=lambda row: row["first"]):
        assert row["first"] == allocated[row["source_no"]]
        allocated[row["source_no"]] += row["count"]
        counts[row["shard"], row["source_no"]] = row["count"]
    assert allocated == quotas and set(counts.sum(axis=1)) == {120, 121}
    assert counts[:, 0].var() == pytest.approx(120 * 0.75 * 0.25, rel=0.25)


def test_plan_meets_targets_regardless_of_partitioning(spark, rows, as_if_huge):
    documents_df = make_documents_df(spark, rows, "size", "target", "shard")
    plan = rows_of(MIXTURE.plan(documents_df))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_near_targets(plan)

    sizes = {row["source"]: row["source_size"] for row in plan}
    share = (sum(sizes.values()) - 3 * sizes["B"]) / 6
    expected = {
        "B": 3 * sizes["B"],
        "a": 2 * share,
        "é": share,
        "｡": 0,
        "😀": 2 * share,
    }
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(
        expected | {None: share}
    )
    for source in ("é", "😀", None):
        n_sampled_words = sum(row["taken"] for row in plan if row["source"] == source)
        assert n_sampled_words == pytest.approx(expected.get(source, share), abs=3)
    assert len({shard for row in plan for shard in row["shards"]}) > 5
    assert_same_rows(rows_of(MIXTURE.plan(documents_df.repartition(7))), plan)


def test_apply_emits_planned_copies_in_shuffled_shards(spark, rows):
    documents_df = make_documents_df(spark, rows, "row_key", "shard", "turn", "luck")
    mixed = rows_of(MIXTURE.apply(documents_df, shard_column="part"))
    plan = rows_of(MIXTURE.plan(documents_df))
    assert (
        list(mixed[0]) == [*documents_df.columns, "part"]
        and mixed[0]["shard"] == "junk"
    )
    assert Counter(
        (row["doc_id"], row["source"], row["part"]) for row in mixed
    ) == Counter(
        (row["doc_id"], row["source"], shard) for row in plan for shard in row["shards"]
    )
    assert np.mean([a["source"] != b["source"] for a, b in zip(mixed, mixed[1:])]) > 0.5


def test_document_larger_than_shard_is_upsampled_without_splitting(spark):
    long_text = "long " * 200_000
    shorter_rows = [(n, "w " * 20_000, "en", "b") for n in range(1, 21)]
    documents_df = make_documents_df(spark, [(0, long_text, "en", "a"), *shorter_rows])
    mixed = rows_of(Mixture({"a": 2, "b": 1}, shard_blocks=16).apply(documents_df))
    assert Counter(row["source"] for row in mixed) == {"a": 2, "b": 10}
    assert {row["text"] for row in mixed if row["doc_id"] == 0} == {long_text}


def test_excludes_sources_without_weights(spark, rows):
    mixed_df = Mixture({"é": 1}, budget_share=0.1).apply(make_documents_df(spark, rows))
    assert {row["source"] for row in rows_of(mixed_df)} == {"é"}


@pytest.mark.parametrize("wordless", [[], [(1, None), (2, " ")]])
def test_samples_nothing_when_input_has_no_words(spark, wordless):
    plan = rows_of(MIXTURE.plan(make_documents_df(spark, wordless)))
    assert [(row["target"], row["taken"]) for row in plan] == [(0, 0)] * len(wordless)


def test_query_covers_every_document_without_python_udfs(spark, small_tables, capsys):
    result_df = source_mix(spark, small_tables)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    plan = keyed(result_df, "doc_id")
    stored_rows = read_stored_rows(small_tables, "documents", "doc_id", "text")
    assert {n: row["size"] for n, row in plan.items()} == {
        n: len(split_words(t)) for n, t in stored_rows
    }
    assert_near_targets(list(plan.values()))

    sizes = Counter()
    for source, text in read_stored_rows(small_tables, "documents", "source", "text"):
        sizes[source] += len(split_words(text))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    low, high = 0, 3 * sizes.total()
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weights[source], 3 * sizes[source]) for source in sizes
        }
        low, high = (
            (scale, high) if sum(targets.values()) < sizes.total() else (low, scale)
        )
    assert {row["source"]: row["target"] for row in plan.values()} == pytest.approx(
        targets
    )
