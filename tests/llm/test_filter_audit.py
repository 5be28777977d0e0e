"""Tests of the filter audit against sequential filtering. All texts are synthetic."""

import re
from bisect import bisect_right
from collections import Counter
from itertools import permutations
from math import inf
from os.path import commonprefix
from random import Random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stepflow.llm.exact_copies import flag_exact_duplicates, compute_range_bounds
from stepflow.llm.filter_audit import FilterAudit
from stepflow.llm.queries import filter_order_audit
from stepflow.llm.queries_sql import FILTER_ORDER_AUDIT
from stepflow.llm.radix_trie import RadixTrie, common_prefix_length
from stepflow.llm.tables import SCHEMAS
from stepflow.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, keyed, rows_of, settings

SHORT_TEXTS = st.text("ab\x00é", max_size=5).map(str.encode)
CONFLICTING_COLUMNS = (
    "part",
    "mask",
    "lot",
    "times",
    "range_no",
    "is_copy",
    "count",
    "quality",
)


def flag_duplicates(rows: list[tuple]) -> list[bool]:
    ranked = [
        (inf if doc_id is None else doc_id, text or "") for doc_id, text, *_ in rows
    ]
    min_rank_by_text = {text: rank for rank, text in sorted(ranked, reverse=True)}
    return [rank > min_rank_by_text[text] for rank, text in ranked]


def get_failed_filters(text: str, is_duplicate: bool) -> set[str]:
    words = split_words(text)
    failure_flags = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 50 * len(re.findall("[A-Z]", text)) > len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": is_duplicate,
    }
    return {name for name, failed in failure_flags.items() if failed}


def reference_audit(
    rows: list[tuple], good_ids: set[int], toxic_ids: set[int]
) -> list[dict]:
    filter_results = [
        (source or "", doc_id, get_failed_filters(text or "", is_duplicate))
        for (doc_id, text, _, source), is_duplicate in zip(rows, flag_duplicates(rows))
    ]
    report, shapley = [], Counter()
    for part in {part for part, _, _ in filter_results}:
        part_docs = [
            (doc_id, failed) for name, doc_id, failed in filter_results if name == part
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                shapley[part, name] += len(removed)
                metrics = {
                    "kept": len(remaining),
                    "removed": len(removed),
                    "redundant": sum(name in failed for _, failed in part_docs)
                    - len(removed),
                    "unique_fails": sum(failed == {name} for _, failed in part_docs),
                    "good_lost": sum(doc_id in good_ids for doc_id in removed),
                    "toxic_lost": sum(doc_id in toxic_ids for doc_id in removed),
                }
                report.append(
                    {"part": part, "filter_order": order, "step": step} | metrics
                )
    return [
        row | {"shapley": shapley[row["part"], row["filter_order"][row["step"] - 1]]}
        for row in report
    ]


@given(SHORT_TEXTS, SHORT_TEXTS)
def test_common_prefix_length(left, right):
    assert common_prefix_length(left, right) == len(commonprefix([left, right]))


@given(st.lists(st.tuples(st.none() | st.integers(-2, 3), SHORT_TEXTS), max_size=40))
def test_trie_keeps_min_id_per_text_and_returns_duplicates(rows):
    trie = RadixTrie()
    duplicates = Counter()
    retained = Counter()
    for doc_id, text in rows:
        duplicates.update(trie.offer(text, doc_id, (doc_id, text), 1))
    for text, stored_rows in trie:
        assert {row[1] for row in stored_rows} == {text}
        retained.update(stored_rows)
    flags = flag_duplicates([(doc_id, text.decode()) for doc_id, text in rows])
    assert duplicates == Counter(
        row for row, is_duplicate in zip(rows, flags) if is_duplicate
    )
    assert retained == Counter(rows) - duplicates


@pytest.mark.parametrize("trie_bytes", [150_000, 48 << 20])
def test_flags_duplicates_across_tasks_regardless_of_trie_size_limit(spark, trie_bytes):
    rng, long_text = Random(0), "long " * 40_000
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 40)[:length] for length in range(150)),
        "é",
        "é",
    ]
    rows = [(rng.choice([None, *range(60)]), rng.choice(texts)) for _ in range(600)]
    rows += [
        (7, long_text),
        (5, long_text + "x"),
        (9, long_text),
        (2**63 - 1, "top"),
        (2**63 - 2, "top"),
    ]
    rows += rows[:50]
    flagged_df = flag_exact_duplicates(
        make_documents_df(spark, rows, *CONFLICTING_COLUMNS), ["n_chars"], trie_bytes
    )
    expected = [
        (row[0], len(row[1] or ""), flag)
        for row, flag in zip(rows, flag_duplicates(rows))
    ]
    assert Counter(map(tuple, flagged_df.collect())) == Counter(expected)


def test_range_bounds_are_long_only_for_shared_prefixes(spark):
    rng = Random(1)
    prefix = "Terms and conditions of this site: "
    texts = [(prefix * (n % 2) + generate_prose(rng, 30)).encode() for n in range(3000)]
    with settings(spark, {"spark.sql.shuffle.partitions": 12}):
        bounds = compute_range_bounds(
            literal_table(spark, zip(texts), "text BINARY"), 1 << 30
        )
    lengths = {len(bound.removeprefix(prefix.encode())) for bound in bounds}
    assert max(lengths) <= 12 and sum(len(bound) > len(prefix) for bound in bounds) >= 5
    partition_sizes = Counter(bisect_right(bounds, text) for text in texts)
    assert (
        len(partition_sizes) == 12 and max(partition_sizes.values()) < 1.3 * 3000 / 12
    )


def test_hot_key_and_long_shared_prefix_do_not_skew_partitions(spark):
    rng = Random(2)
    hot_text = generate_prose(rng, 60)
    prefix = generate_prose(rng, 200)
    texts = [
        (hot_text, f"{prefix} {n}", generate_prose(rng, 200))[n % 3]
        for n in range(3000)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": 12}):
        flagged_df = flag_exact_duplicates(
            make_documents_df(spark, list(enumerate(texts)))
        )
        actual = rows_of(flagged_df.withColumn("task", F.spark_partition_id()))
    assert {row["doc_id"] for row in actual if row["is_copy"]} == set(range(3, 3000, 3))
    assert max(Counter(row["task"] for row in actual).values()) < 1.4 * 3000 / 12


def test_query_matches_sequential_filtering(spark, tmp_path):
    rng = Random(3)
    clean = [generate_prose(rng, n_words) for n_words in (199, 200, 260, 30_000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *clean[:3],
        clean[2].upper(),
        f"{clean[2]} 5%",
        "a A " * 150,
        "x y x y",
    ]
    texts += ["A" + "é" * 49, "A" + "é" * 48]
    sources = [None, "", "web", "books"]
    rows = [(n, rng.choice(texts), "en", rng.choice(sources)) for n in range(50)]
    rows += [rows[0], (None, clean[2], None, "web"), (-1, clean[3], "en", "spotless")]
    labels = [(n, n % 2, rng.choice([0, 1, None])) for n in range(10, 70)]
    labels += [(11, 1, 0), (12, 1, None), (None, 1, 1)]
    make_documents_df(spark, rows, *CONFLICTING_COLUMNS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    literal_table(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    actual = rows_of(filter_order_audit(spark, str(tmp_path)))
    assert len(actual) == 4 * 600
    assert_same_rows(actual, reference_audit(rows, good_ids, toxic_ids))


def test_audit_supports_custom_filters_and_empty_input(spark):
    audit = FilterAudit(
        {"foreign": F.col("lang") != "en"}, copy_filter="copy", separator=" > "
    )
    documents_df = make_documents_df(
        spark, [(1, "x", "de"), (2, "x", "de"), (3, "x", None)], *CONFLICTING_COLUMNS
    )
    labels_df = literal_table(spark, [], SCHEMAS["labels"])
    actual = keyed(
        audit.report(documents_df, labels_df, F.lit("all")), "filter_order", "step"
    )
    assert {key: row["removed"] for key, row in actual.items()} == {
        ("foreign > copy", 1): 2,
        ("foreign > copy", 2): 1,
        ("copy > foreign", 1): 2,
        ("copy > foreign", 2): 1,
    }
    assert audit.report(documents_df.limit(0), labels_df, F.col("source")).isEmpty()
    with pytest.raises(ValueError, match="different names"):
        FilterAudit({"copy": F.lit(True)}, copy_filter="copy")


def test_query_matches_duckdb_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_tables}/{name}.parquet'"
            )
        expected = connection.sql(FILTER_ORDER_AUDIT).to_arrow_table()
    actual = filter_order_audit(spark, medium_tables).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(rows_of(actual), rows_of(expected))
