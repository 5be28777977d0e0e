"""Document quality filtering based on distribution divergence.

A document's character-class and common-word histograms are compared, by Jensen-Shannon distance,
with the reference distributions of its language and of the whole corpus. The rarer the language,
the more weight the corpus-wide reference gets. References are fitted on the corpus itself, so no
word lists or labels are needed; the only assumption is that most documents in a language are prose.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.llm.batches import Words, text_slices
from stepflow.llm.expressions import let
from stepflow.llm.text_profile import (
    normalize_words,
    text_profile,
    count_term_frequencies,
)
from stepflow.sizing import collect_model_part
from stepflow.sources.scratch import materialize

# Maps each per-language histogram to the histogram used for cross-language comparison.
_POOLED_COLUMNS = {"char_counts": "char_counts", "word_counts": "rank_counts"}
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and, after ``fit``, the reference distributions for each language.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. It is an outlier if either distance
    exceeds ``max_distance`` or both exceed ``max_joint_distance``; prose containing some numbers
    or a foreign-language passage scores high on only one of the two.

    Two corrections limit the effect of sampling noise. First, the divergence expected from
    sampling alone at the document's length is subtracted. Second, since small samples give
    unreliable references, a language with ``n`` documents gets weight ``1 - min_documents / n``.
    The remaining weight goes to the reference pooled across all languages, which is used alone
    for unknown languages and those with at most ``min_documents`` documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_distance: float = 0.3
    max_joint_distance: float = 0.16
    n_common_words: int = 16
    min_documents: int = 10
    common_words: dict[str, list[str]] = field(default_factory=dict)
    shares: dict[str, dict[str, list[float]]] = field(default_factory=dict)
    """Reference distributions, keyed by histogram and language."""
    pooled: dict[str, list[float]] = field(default_factory=dict)
    n_documents: dict[str, int] = field(default_factory=dict)
    """Number of documents used to fit each language's reference."""

    def fit(self, documents: DataFrame) -> "QualityRules":
        """Fit the reference distributions on the ``text`` and ``lang`` of all documents.

        Documents are weighted equally. The mean histograms are computed in two passes; the second
        excludes outliers from the first, so low-quality documents don't skew the reference.
        """
        return self._fit(documents)[0]

    def fit_and_assess(self, documents: DataFrame) -> DataFrame:
        """Fit on ``documents`` and return their ``doc_id`` with the columns added by ``assess``.

        Reuses the profiles materialized during fitting, which avoids another scan of the texts.
        """
        rules, profiles = self._fit(documents, "doc_id")
        return rules._with_results(profiles, "profile")

    def assess(self, documents: DataFrame) -> DataFrame:
        """Add the ``text_profile`` counts, ``base_failed``, ``kept`` and the two distances.

        Rows are evaluated independently, without a shuffle. A null or empty text fails the base
        rules, and a null ``lang`` is inferred from the common words. A distance is null only if
        the text has no words or no document passed the base rules. Duplicate rows are preserved,
        empty input gives empty output, and existing columns with the same names are overwritten.
        """
        profile_col = unique_column_name(documents, "profile")
        return self._with_results(
            documents.withColumn(profile_col, self._profile()), profile_col
        )

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass the quality rules, unchanged."""
        return documents.filter(
            let(self._profile(), lambda profile: self._verdict(profile)["kept"])
        )

    def _fit(
        self, documents: DataFrame, *extra_cols: str
    ) -> tuple["QualityRules", DataFrame]:
        """Return the fitted rules and a DataFrame of ``extra_cols`` and ``profile``."""
        unfitted = replace(self, shares={}, pooled={}, n_documents={})
        rules = replace(unfitted, common_words=self._find_common_words(documents))
        profiles = materialize(
            documents.select(*extra_cols, rules._profile().alias("profile"))
        )
        for _ in range(2):
            inliers = profiles.filter(rules._verdict(F.col("profile"))["kept"])
            rules = rules._with_references(inliers.select("profile.*"))
        return rules, profiles

    def _with_results(self, df: DataFrame, profile_col: str) -> DataFrame:
        counts = {name: F.col(profile_col)[name] for name in _COUNT_COLUMNS}
        return df.withColumns(counts | self._verdict(F.col(profile_col))).drop(
            profile_col
        )

    def _profile(self) -> Column:
        return text_profile(
            F.col("text"), F.col("lang"), self.common_words, self.n_common_words
        )

    def _with_references(self, profiles: DataFrame) -> "QualityRules":
        shares = {name: {} for name in _POOLED_COLUMNS}
        pooled = {}
        n_documents = {}
        means = collect_model_part(
            _mean_distributions(profiles), "the language references"
        )
        for histogram, lang, _, share, n in sorted(means, key=lambda row: row.bin):
            if lang is None:
                pooled.setdefault(histogram, []).append(share)
            else:
                shares[histogram].setdefault(lang, []).append(share)
                n_documents[lang] = n
        return replace(
            self, shares=shares, pooled=pooled or self.pooled, n_documents=n_documents
        )

    def _verdict(self, profile: Column) -> dict[str, Column]:
        n_words = profile["n_words"]
        base_failed = (n_words < self.min_words) | (
            100 * profile["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        char_dist, word_dist = (
            self._distance(profile, histogram) for histogram in _POOLED_COLUMNS
        )
        is_outlier = (F.greatest(char_dist, word_dist) > self.max_distance) | (
            F.least(char_dist, word_dist) > self.max_joint_distance
        )
        return {
            "base_failed": base_failed,
            "kept": ~base_failed & ~F.coalesce(is_outlier, F.lit(False)),
            "char_distance": char_dist,
            "word_distance": word_dist,
        }

    def _distance(self, profile: Column, histogram: str) -> Column:
        def map_literal(mapping: object, value_type: str) -> Column:
            return F.from_json(F.lit(json.dumps(mapping)), f"MAP<STRING, {value_type}>")

        lang = profile["reference"]
        pooled_col = _POOLED_COLUMNS[histogram]
        lang_ref = map_literal(self.shares.get(histogram, {}), "ARRAY<DOUBLE>")[lang]
        pooled_ref = map_literal(self.pooled, "ARRAY<DOUBLE>")[pooled_col]
        n_documents = map_literal(self.n_documents, "BIGINT")[lang]
        weight = F.greatest(1 - self.min_documents / n_documents, F.lit(0))
        lang_dist = F.coalesce(
            bias_corrected_js_distance(profile[histogram], lang_ref), F.lit(0)
        )
        return weight * lang_dist + (1 - weight) * bias_corrected_js_distance(
            profile[pooled_col], pooled_ref
        )

    def _find_common_words(self, documents: DataFrame) -> dict[str, list[str]]:
        """Return the alphabetic words with the highest document frequency in each language."""
        doc_freqs = (
            documents.filter(F.isnotnull("lang"))
            .select("lang", "text")
            .mapInArrow(_document_frequencies, "lang STRING, word STRING, n BIGINT")
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= self.min_documents)
        )
        # Spark applies the rank limit before the shuffle, so no task receives an entire language.
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "word")
        )
        top_words = doc_freqs.withColumn("rank", rank).filter(
            F.col("rank") <= self.n_common_words
        )
        common_words = defaultdict(list)
        for row in sorted(
            collect_model_part(top_words, "the common words"), key=lambda row: row.rank
        ):
            common_words[row.lang].append(row.word)
        return dict(common_words)


def bias_corrected_js_distance(counts: Column, reference: Column) -> Column:
    """Return the bias-corrected, base-2 Jensen-Shannon distance from a histogram to a distribution.

    A sample of ``n`` draws from the reference has an expected divergence of about
    ``(bins - 1) / (8 n)`` nats, which is subtracted before taking the square root. Returns null
    for an empty histogram or a null argument.
    """

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            F.when(s > 0, s * F.log(2 * s / (p + q))).otherwise(0.0) for s in (p, q)
        )
        return sum(kl_terms) / 2

    def corrected_distance(n: Column) -> Column:
        terms = F.zip_with(
            counts, reference, lambda count, share: divergence(count / n, share)
        )
        nats = _total(terms) - (F.size(counts) - 1) / (8 * n)
        return F.when(
            (n > 0) & F.isnotnull(reference),
            F.sqrt(F.greatest(nats, F.lit(0)) / log(2)),
        )

    return let(_total(counts), corrected_distance)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies per text slice, so that only counts are shuffled."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for text_slice in text_slices(texts):
                words = Words.of(texts[text_slice])
                terms = normalize_words(words).dictionary_encode()
                counts = np.bincount(
                    count_term_frequencies(words, terms)[1],
                    minlength=len(terms.dictionary),
                )
                doc_freqs = pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": terms.dictionary,
                        "n": counts,
                    }
                )
                yield doc_freqs.filter(counts > 0)


def _mean_distributions(profiles: DataFrame) -> DataFrame:
    """Average the normalized histograms per language, rounding for reproducibility.

    Rows with a null ``lang`` hold the mean pooled across all languages.
    """

    def build_entry(histogram: str, lang: Column) -> Column:
        shares = let(
            _total(F.col(histogram)), lambda n: F.transform(histogram, lambda c: c / n)
        )
        return F.struct(
            F.lit(histogram).alias("histogram"), lang.alias("lang"), shares.alias("of")
        )

    per_lang = (
        F.when(F.isnotnull("reference"), build_entry(name, F.col("reference")))
        for name in _POOLED_COLUMNS
    )
    pooled = (
        build_entry(name, F.lit(None).cast("string"))
        for name in _POOLED_COLUMNS.values()
    )
    return (
        profiles.filter("n_words > 0")
        .select(F.inline(F.array(*per_lang, *pooled)))
        .select("histogram", "lang", F.posexplode("of").alias("bin", "share"))
        .groupBy("histogram", "lang", "bin")
        .agg(F.round(F.avg("share"), 9), F.count("*"))
    )
