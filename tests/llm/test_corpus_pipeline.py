"""End-to-end tests of the pipeline stages. All texts and the password are synthetic."""

from collections import Counter
from random import Random

import numpy as np

from corpus_pipeline import STAGES, run
from stepflow.llm.tokenizer import ID_TYPE
from stepflow.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose
from tests.support import keyed, rows_of

CONFLICTING_COLUMNS = ("kept", "profile", "fingerprint", "secrets", "shard", "length")


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    rng = Random(0)
    clean_rows = [(n, generate_prose(rng, 150), "en", "ab"[n >= 8]) for n in range(40)]
    dirty_rows = [
        (40, f"{generate_prose(rng, 1500)} password=made-up-1", "en", "a"),
        (41, clean_rows[0][1], "en", "b"),
        (42, f"{clean_rows[1][1]} and more", None, None),
        (43, generate_prose(rng, 150).replace(" ", " ### "), "en", "a"),
        clean_rows[2],
    ]
    documents_df = make_documents_df(
        spark,
        [*clean_rows, *dirty_rows, *enumerate(EDGE_CASE_TEXTS, 50)],
        *CONFLICTING_COLUMNS,
    )
    stage_dfs = [documents_df]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    _, filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = stage_dfs
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])

    assert sorted(row["doc_id"] for row in rows_of(filtered_df)) == sorted(
        [*range(43), 2]
    )
    before = keyed(deduplicated_df, "doc_id")
    after = keyed(redacted_df, "doc_id")
    assert before.keys() == after.keys() == set(range(41))
    assert [doc_id for doc_id in before if before[doc_id] != after[doc_id]] == [40]
    assert after[40]["text"].endswith(" [REDACTED]")
    assert after[40]["n_chars"] == len(after[40]["text"])

    copy_counts = Counter(row["doc_id"] for row in rows_of(mixed_df))
    assert max(copy_counts.values()) > 1 and len(copy_counts) < 41
    token_counts = Counter(
        n for row in rows_of(packed_df) for n in np.frombuffer(row["ids"], ID_TYPE)
    )
    texts = (after[doc_id]["text"] for doc_id in copy_counts.elements())
    assert token_counts == Counter(
        n for text in texts for n in [*tokenizer.encode(text).ids, 0]
    )


def test_pipeline_preserves_all_tokens_for_long_text_and_null_ids(spark, tokenizer):
    rng = Random(1)
    rows = [(n, generate_prose(rng, 150)) for n in [*range(12), None, None]]
    rows.append((12, generate_prose(rng, 60_000)))
    df = make_documents_df(spark, [*rows, (None, rows[0][1])])
    for _, stage in STAGES:
        df = materialize(stage(spark, df, ""))

    actual, expected = Counter(), Counter()
    for sequence in rows_of(df):
        token_doc_ids = np.repeat(sequence["doc_ids"], sequence["lengths"]).tolist()
        actual.update(
            zip(token_doc_ids, np.frombuffer(sequence["ids"], ID_TYPE).tolist())
        )
    for doc_id, text in rows:
        expected.update((doc_id, token) for token in [*tokenizer.encode(text).ids, 0])
    assert actual == expected


def test_every_stage_handles_empty_input(spark):
    for _, stage in STAGES:
        assert not rows_of(stage(spark, materialize(make_documents_df(spark, [])), ""))


def test_run_packs_sequences_near_capacity(spark, small_tables):
    sequences = rows_of(run(spark, small_tables))
    assert all(
        sum(row["lengths"]) == row["n_tokens"] == len(row["ids"]) / 4
        for row in sequences
    )
    assert 0.95 * 2048 < np.mean([row["n_tokens"] for row in sequences]) <= 2048
