"""Tests for URL rules, and for character models against a reference. All hosts are synthetic."""

import re
from collections import Counter, defaultdict
from dataclasses import astuple
from math import exp, log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.llm.queries import URL_RULES, url_verdicts
from stepflow.llm.url_filter import UrlRule, apply_rules, classify_urls
from stepflow.llm.url_model import UrlModel, address_key, fit_sigmoid
from stepflow.sources.tables import literal_table
from tests.llm.corpus import read_stored_rows
from tests.support import keyed, rows_of

URL_PARSE_CASES = {
    "https://WWW.Example.ORG/es/1?x#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://anexample.org/es/": ("anexample.org", "/es/", "org/", "allow"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "a://É.com/de/\n://b": ("É.com", "/de/\n://b", "com/de/", "block"),
    "http://example.org": ("example.org", "", None, None),
    "http://a.org?q=/es/": ("a.org", "", None, None),
    "http://a.org:80/😀": ("a.org:80", "/😀", None, None),
    "http://a.net/" + "x" * 50_000: ("a.net", "/" + "x" * 50_000, None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, urls):
    return literal_table(spark, enumerate(urls), "page_id BIGINT, url STRING").coalesce(
        2
    )


def mean_log_likelihood(
    examples: list[str], address: str, order: int, min_context: int
) -> float:
    def iter_transitions(text: str):
        padded = "\x02" * order + text + "\x03"
        for i in range(order, len(padded)):
            yield [padded[i - n : i] for n in range(order + 1)], padded[i]

    transition_counts = defaultdict(Counter)
    for contexts, character in (
        transition for example in examples for transition in iter_transitions(example)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    log_probs = []
    for contexts, character in iter_transitions(address):
        p = 1 / 256
        for counts in (transition_counts[context] for context in contexts):
            if counts.total() >= min_context:
                p = (counts[character] + len(counts) * p) / (
                    counts.total() + len(counts)
                )
        log_probs.append(log(p))
    return np.mean(log_probs)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    actual = (
        apply_rules(make_pages_df(spark, URL_PARSE_CASES), URL_RULES)
        .drop("page_id")
        .collect()
    )
    assert {row[0]: row[1:] for row in actual} == URL_PARSE_CASES


def test_scores_match_reference_markov_model(spark, as_if_huge):
    rng = Random(0)
    accepted, rejected = (
        sorted({"".join(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(40)})
        for alphabet in ("aab/😀", "bcc/")
    )
    examples = [
        *((a, True) for a in accepted * 2),
        *((a, False) for a in rejected),
        (None, True),
    ]
    labelled_df = literal_table(spark, examples, "address STRING, accepted BOOLEAN")
    model = UrlModel.fit(labelled_df, max_order=3, min_context=2, calibration_share=0)
    test_df = literal_table(
        spark, zip(["", "aab", "cc/b", "unseen", "😀a😀\n"]), "address STRING"
    )
    scores_df = test_df.join(
        model.score(test_df), address_key(F.col("address")) == F.col("address_key")
    )
    actual = dict(scores_df.select("address", "score").collect())
    assert len(actual) == 5
    for address, score in actual.items():
        accepted_loglik, rejected_loglik = (
            mean_log_likelihood(corpus, address, 3, 2)
            for corpus in (accepted, rejected)
        )
        assert score == pytest.approx(accepted_loglik - rejected_loglik, abs=1e-8)


def test_fit_sigmoid_recovers_known_parameters_and_handles_separable_scores():
    probabilities = {x / 4: 1 / (1 + exp(1 - 3 * x / 4)) for x in range(-8, 9)}
    histogram = [
        (x, round(1e5 * p), round(1e5 * (1 - p))) for x, p in probabilities.items()
    ]
    assert fit_sigmoid(histogram) == pytest.approx((3, -1), abs=0.01)
    assert fit_sigmoid([(-1, 0, 98), (1, 98, 0)]) == pytest.approx(
        (log(99), 0), abs=1e-6
    )
    assert np.isfinite(fit_sigmoid([(0.5, 3, 1)])).all()


def test_model_generalizes_to_urls_without_matching_rule(spark):
    rng = Random(1)
    topics = {
        "allow": ["news", "science", "library"],
        "block": ["casino", "pills", "jackpot"],
    }

    def make_url(verdict: str, suffix: str) -> str:
        host, path = rng.choices(topics[verdict], k=2)
        return f"http://{host}{rng.randrange(99)}.{suffix}/{path}/{rng.randrange(999)}"

    matched_urls = [
        make_url(*case)
        for case in [("allow", "good.test"), ("block", "bad.test")] * 150
    ]
    unmatched_urls = {
        make_url(verdict, "other.example"): verdict for verdict in list(topics) * 50
    }
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    actual = rows_of(
        classify_urls(make_pages_df(spark, [*matched_urls, *unmatched_urls]), rules)
    )
    assert (
        np.mean(
            [
                r["verdict"] == unmatched_urls[r["url"]]
                for r in actual
                if r["rule"] is None
            ]
        )
        >= 0.95
    )


def test_classifies_malformed_and_duplicate_rows(spark):
    conflicting_columns = dict.fromkeys(
        ["host", "verdict", "score", "address_key", "_salt"], F.lit("junk")
    )
    pages_df = make_pages_df(spark, URL_PARSE_CASES).withColumns(conflicting_columns)
    null_id_df = pages_df.withColumn("page_id", F.lit(None).cast("long"))
    actual = rows_of(
        classify_urls(pages_df.union(pages_df).union(null_id_df), URL_RULES)
    )
    assert len(actual) == 3 * len(URL_PARSE_CASES)
    for row in actual:
        model_verdict = "allow" if row["host"] and row["p_accept"] >= 0.5 else "block"
        assert row["verdict"] == (URL_PARSE_CASES[row["url"]][3] or model_verdict)
        assert row["address_key"] == row["_salt"] == "junk"


@pytest.mark.parametrize("urls", [[], ["http://a.org/", "http://b.net/"]])
def test_allows_all_urls_when_there_are_no_rejected_examples(spark, urls):
    actual = rows_of(classify_urls(make_pages_df(spark, urls), URL_RULES))
    assert [row["verdict"] for row in actual] == ["allow"] * len(urls)


def test_url_verdicts_classifies_all_pages_without_python_udfs(
    spark, medium_tables, capsys
):
    result_df = url_verdicts(spark, medium_tables)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    actual = keyed(result_df, "page_id")
    for page_id, url in read_stored_rows(medium_tables, "pages", "page_id", "url"):
        row, (host, path) = (
            actual[page_id],
            re.search("://([^/?#]*)([^?#]*)", url).groups(),
        )
        assert (row["host"], row["path"]) == (host, path)
        matching_rules = [
            (domain + path_prefix, verdict)
            for verdict, domain, path_prefix in map(astuple, URL_RULES)
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: len(rule[0]),
            default=(None, row["verdict"]),
        )
        assert (row["rule"], row["verdict"]) == longest_match
    assert {row["verdict"] for row in actual.values() if row["rule"] is None} == {
        "allow",
        "block",
    }
