"""Tests for quality rules, comparing counts with a Python reference and verdicts with labels."""

from collections import Counter
from math import log, log2, sqrt
from random import Random

import pytest
from pyspark.sql import functions as F

from stepflow.llm.quality import QualityRules, bias_corrected_js_distance
from stepflow.llm.queries import quality_verdicts
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_stored_rows,
    split_words,
)
from tests.support import assert_same_rows, keyed, rows_of


def reference_quality_counts(text: str | None) -> dict:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": sum(line in lines[:n] for n, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.fixture(scope="module")
def rules(spark) -> QualityRules:
    """Return rules fitted on a two-language corpus where 20% of documents are all-caps spam."""
    rng = Random(0)
    rows = [
        (n, generate_prose(rng, 200, lang), lang)
        for n in range(40)
        for lang in COMMON_WORDS
    ]
    rows += [(n, text.upper().replace(" ", "!! "), lang) for n, text, lang in rows[:20]]
    return QualityRules().fit(
        make_documents_df(spark, [*rows, (0, generate_prose(rng, 99), "rare")])
    )


def test_reference_distributions_exclude_low_quality_documents(rules):
    assert {lang: set(words) for lang, words in rules.common_words.items()} == {
        lang: set(words) for lang, words in COMMON_WORDS.items()
    }
    assert rules.shares["char_counts"]["en"][2] < 0.02


def test_counts_match_reference_implementation(spark, rules, as_if_huge):
    rng = Random(1)
    repeated_span = " ".join(f"w{n}" for n in range(13))
    boundary_text = (
        f"{repeated_span} {' '.join(f'x{n}' for n in range(26))} {repeated_span}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b",
        "c a b",
        "c <d> #e|",
        generate_prose(rng, 60_000),
    ]
    texts += [
        boundary_text,
        f"{boundary_text} w0 w1 w2",
        generate_prose(rng, 49),
        generate_prose(rng, 50),
    ]
    rows = [*enumerate(texts), (None, texts[-1], None, None), (1, "")]
    actual = rows_of(
        rules.assess(make_documents_df(spark, rows, "profile", "n_words", "kept"))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row == row | reference_quality_counts(row["text"]) | {"profile": "junk"}
        assert not (row["base_failed"] and row["kept"])


def test_fit_and_assess_matches_separate_fit_then_assess(spark):
    rng = Random(6)
    texts = [
        *(generate_prose(rng, 120) for _ in range(20)),
        generate_prose(rng, 120).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1], None, None)]
    documents_df = make_documents_df(spark, rows, "profile", "kept")
    actual_df = QualityRules().fit_and_assess(documents_df)
    expected_df = (
        QualityRules().fit(documents_df).assess(documents_df).select(*actual_df.columns)
    )
    assert_same_rows(rows_of(actual_df), rows_of(expected_df))
    assert actual_df.filter("kept").count() == 22


def test_drops_low_quality_documents_and_keeps_prose(spark, rules):
    rng = Random(2)
    text = generate_prose(rng, 150)
    clean_rows = [(generate_prose(rng, n), "en") for n in (50, 60, 80, 5000)]
    clean_rows += [
        (generate_prose(rng, 90, "de"), None),
        (text, "rare"),
        (f"{text} 555-0100 12.5%", "en"),
    ]
    low_quality_rows = [(text.upper(), "en"), (text.replace(" ", "### "), None)]
    low_quality_rows += [(text.replace(" ", " | "), "de")]
    low_quality_rows += [
        (" ".join(map(str, range(200))), "en"),
        (generate_prose(rng, 400, "de"), "en"),
        (None, "en"),
    ]
    documents_df = make_documents_df(
        spark,
        [(n, *row) for n, row in enumerate(clean_rows + low_quality_rows)],
        "kept",
    )
    assert_same_rows(
        rows_of(rules.keep(documents_df)), rows_of(documents_df)[: len(clean_rows)]
    )


@pytest.mark.parametrize("usual_tag", ["en", None])
def test_quality_filter_handles_rare_and_null_language_tags(spark, usual_tag):
    rng = Random(3)
    tags = [usual_tag and tag for tag in ("pt", "EN", "")]
    clean_rows = [(generate_prose(rng, 200), usual_tag) for _ in range(60)]
    clean_rows += [
        (generate_prose(rng, n, "de"), tag) for tag in tags for n in (50, 300, 4000)
    ]
    low_quality_texts = [
        " ".join(f"#{n}$%" for n in range(300)),
        generate_prose(rng, 300).upper(),
        " ".join("".join(rng.choices("aeinorstl", k=6)) for _ in range(900)),
    ]
    rows = clean_rows + [(text, tag) for text in low_quality_texts for tag in tags]
    documents_df = make_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    actual = keyed(QualityRules().fit(documents_df).assess(documents_df), "doc_id")
    assert [actual[n]["kept"] for n in range(len(rows))] == [True] * len(clean_rows) + [
        False
    ] * 9
    assert all(row["word_distance"] is not None for row in actual.values())


def test_word_distance_is_weighted_mean_of_language_and_pooled_distances(spark, rules):
    def compute_js_distance(counts: list[int], n: int, reference: list[float]) -> float:
        pairs = zip(
            [count / n for count in [*counts, n - sum(counts)]], reference, strict=True
        )
        divergence = sum(
            p * log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
        )
        return sqrt(max(divergence - len(counts) / (8 * n * log(2)), 0))

    text = f"{generate_prose(Random(4), 900)} {generate_prose(Random(5), 600, 'de')}"
    word_counts = Counter(word.lower().strip(".") for word in text.split())
    common_counts = [word_counts[word] for word in rules.common_words["en"]]
    lang_distance = compute_js_distance(
        common_counts, 1500, rules.shares["word_counts"]["en"]
    )
    pooled_distance = compute_js_distance(
        [n for _, n in word_counts.most_common(16)], 1500, rules.pooled["rank_counts"]
    )
    actual = rows_of(
        rules.assess(make_documents_df(spark, [(0, text, "en"), (1, text, "rare")]))
    )
    assert rules.n_documents["en"] == 40
    expected = [0.75 * lang_distance + 0.25 * pooled_distance, pooled_distance]
    assert [row["word_distance"] for row in actual] == pytest.approx(expected)


def test_js_distance_corrects_for_sampling_bias(spark):
    cases = [
        ([1000, 0], [0.0, 1.0]),
        ([3, 1], [0.75, 0.25]),
        ([2, 1], [0.5, 0.5]),
        ([0], [1.0]),
    ]
    actual = (
        spark.range(1)
        .select(*(bias_corrected_js_distance(F.lit(c), F.lit(r)) for c, r in cases))
        .first()
    )
    assert tuple(actual) == (pytest.approx(sqrt(1 - 1 / 8000 / log(2))), 0, 0, None)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_no_reference_distributions(spark, rows):
    documents_df = make_documents_df(spark, rows)
    actual = rows_of(QualityRules().fit(documents_df).assess(documents_df))
    assert [(row["kept"], row["char_distance"]) for row in actual] == [
        (False, None)
    ] * len(rows)


def test_quality_verdicts_agree_with_labels(spark, medium_tables):
    actual = keyed(quality_verdicts(spark, medium_tables), "doc_id")
    for doc_id, text in read_stored_rows(medium_tables, "documents", "doc_id", "text"):
        assert actual[doc_id] == actual[doc_id] | reference_quality_counts(text)
    confusion_matrix = Counter(
        (quality, actual[doc_id]["kept"])
        for doc_id, quality in read_stored_rows(
            medium_tables, "labels", "doc_id", "quality"
        )
        if not actual[doc_id]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
