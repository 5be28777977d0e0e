"""Tests of the Jaccard join and connected components against a brute-force reference."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from stepflow.llm import shingles
from stepflow.llm.components import connected_components
from stepflow.llm.group_pairs import NO_FAMILY, neighbouring_pairs, cross_family_pairs
from stepflow.llm.jaccard_join import JaccardJoin
from stepflow.llm.queries import near_duplicate_components
from stepflow.sources.tables import literal_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def shingle_set(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(
    rows: list[tuple], width: int, min_percent: int
) -> list[dict]:
    sets = [shingle_set(text, width) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= min_percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        {
            "doc_id": rows[n][0],
            "n_shingles": len(sets[n]),
            "component_id": min(
                {rows[member][0] for member in components[n]} - {None}, default=None
            ),
            "n_links": n_links[n],
        }
        for n in range(len(rows))
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build clustered and chained near-duplicates, exact duplicates and shared boilerplate."""
    rng = Random(1)

    def apply_random_edits(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [generate_prose(rng, 1)]
        return " ".join(words)

    base_text = generate_prose(rng, 120)
    chain = [generate_prose(rng, 150)]
    boilerplate = generate_prose(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2))
    long_text = generate_prose(rng, 12_000)
    texts = [
        *(apply_random_edits(base_text, rng.randint(0, 5)) for _ in range(70)),
        *chain,
        *(
            f"{boilerplate} {generate_prose(rng, rng.randint(1, 40))}"
            for _ in range(50)
        ),
        *[generate_prose(rng, 30)] * 60,
        *(" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(40)),
        *(
            long_text,
            apply_random_edits(long_text, 20),
            long_text.upper(),
            "two WORDS",
            "É",
            "é",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (7, texts[7]),
        (8, base_text),
        (None, base_text),
        (None, "all alone"),
    ]


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(3, 60, group_members=5, group_tokens=400)],
    ids=str,
)
def test_components_and_links_match_brute_force(spark, rows, join):
    documents_df = make_documents_df(spark, rows, "set_id", "n_shingles", "first")
    actual_df = join.components(documents_df, count_links=True)
    assert_same_rows(
        rows_of(actual_df), brute_force_jaccard_join(rows, join.width, join.min_percent)
    )


def test_similarity_threshold_is_inclusive(spark, as_if_huge):
    words = [f"w{n}" for n in range(100)]
    texts = [words, words[:85], words[16:]]
    documents_df = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    actual_df = JaccardJoin(1, 85).components(documents_df, count_links=True)
    assert sorted(map(tuple, actual_df.collect())) == [
        (0, 100, 0, 1),
        (1, 85, 0, 1),
        (2, 84, 2, 0),
    ]


def test_partial_digest_collision_does_not_merge_distinct_sets(
    spark, rows, monkeypatch
):
    def weak_digest(tokens) -> bytes:
        return bytes(7) + xxhash.xxh3_128_digest(tokens.tobytes())[7:]

    monkeypatch.setattr(shingles, "_digest", weak_digest)
    documents_df = make_documents_df(spark, rows)
    digests = (
        shingles.fingerprint_shingle_sets(documents_df, 5)
        .select("set_id", "spare_id")
        .distinct()
        .collect()
    )
    assert len({row.set_id for row in digests}) < len(digests)
    actual_df = JaccardJoin().components(documents_df, count_links=True)
    assert_same_rows(rows_of(actual_df), brute_force_jaccard_join(rows, 5, 80))


def test_deduplicate_keeps_first_row_per_component_and_all_columns(spark):
    text = generate_prose(Random(2), 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (None, "other"),
    ]
    rows += [(8, None), (9, None), (10, ""), (5, "same id, other text")]
    documents_df = make_documents_df(spark, rows, "fingerprint", "text_hash")
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        rows_of(deduplicated_df), [rows_of(documents_df)[n] for n in (1, 4, 5, 6, 7, 8)]
    )


def test_deduplicate_matches_brute_force_when_hot_keys_are_linked_first(spark, rows):
    indexed_rows = list(enumerate(text for _, text in rows))
    join = JaccardJoin(3, 80, group_members=5, flood_groups=2)
    deduplicated_df = join.deduplicate(
        make_documents_df(spark, indexed_rows, "family", "key")
    )
    expected_ids = {
        row["component_id"] for row in brute_force_jaccard_join(indexed_rows, 3, 80)
    }
    assert sorted(row["doc_id"] for row in rows_of(deduplicated_df)) == sorted(
        expected_ids
    )


def test_hot_key_pair_count_is_linear_in_group_count(spark):
    members = {"sizes": [9], "tokens": [1, 2], "probes": [1]}
    hot_key_groups = [(n, 7, 1, members) for n in range(50)]
    groups_df = literal_table(
        spark,
        [*hot_key_groups, (50, NO_FAMILY, 2, members)],
        "group_id BIGINT, family BIGINT, key BIGINT,"
        " members STRUCT<sizes ARRAY<BIGINT>, tokens ARRAY<BIGINT>, probes ARRAY<BIGINT>>",
    )
    chain = [*((n, n + 1) for n in range(49)), (49, 49)]
    assert sorted(neighbouring_pairs(groups_df).collect()) == chain
    assert sorted(cross_family_pairs(groups_df).collect()) == [
        (n, 50) for n in range(51)
    ]


def test_candidate_pairs_scale_linearly_with_near_duplicates(spark, monkeypatch):
    original_open = JaccardJoin._open
    pair_counts = []
    text = generate_prose(Random(4), 100)

    def count_and_open(join: JaccardJoin, pairs_df):
        pair_counts[-1] += pairs_df.count()
        return original_open(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_open", count_and_open)
    for n_duplicates in (100, 400):
        pair_counts.append(0)
        near_duplicates_df = make_documents_df(
            spark, [(n, f"{text} {n}") for n in range(n_duplicates)]
        )
        actual_df = JaccardJoin(group_members=5, flood_groups=2).components(
            near_duplicates_df
        )
        assert {row["component_id"] for row in rows_of(actual_df)} == {0}
    assert pair_counts[1] < 4.5 * pair_counts[0]


def test_empty_input_returns_no_components(spark):
    assert not rows_of(JaccardJoin().components(make_documents_df(spark, [])))


def test_path_and_star_graphs_resolve_to_min_node_id(spark, as_if_huge):
    path = Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((150, n) for n in range(100, 200)),
        (300, 300),
        (5, None),
    ]
    actual_df = connected_components(literal_table(spark, edges, "a BIGINT, b BIGINT"))
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.items())


def test_query_matches_brute_force(spark, small_tables):
    expected = brute_force_jaccard_join(
        read_stored_rows(small_tables, "documents", "doc_id", "text"), 4, 85
    )
    for row in expected:
        del row["n_links"]
    assert_same_rows(rows_of(near_duplicate_components(spark, small_tables)), expected)
