"""Secret detection and redaction with a trigram index, using only Spark SQL functions.

Each rule's regex is compiled to a Boolean trigram query. The postings for those trigrams are
intersected per document, and the regex runs only on documents that satisfy its query. A rule
with no required trigrams runs on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.llm.expressions import let, prefix_scan
from stepflow.llm.trigram_query import TrigramQuery, query_trigrams, build_trigram_query
from stepflow.sizing import broadcast_if_small
from stepflow.sources.scratch import materialize

_BITS_PER_WORD = 63


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret and the Java regex that detects it.

    The pattern must never match the empty string. Its leftmost, non-overlapping matches are
    reported if ``group`` captures at least ``min_length`` characters. The span is the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{4,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build an inverted index of distinct ``trigram`` and ``doc_key`` (hashed ``doc_id``) pairs.

    A trigram is three bytes of the lowercased text. A single scan needs only the ``trigrams`` its
    rules use. To try new rules without rescanning every text, build and persist the full index.
    """
    lowercased = documents.select(
        F.xxhash64("doc_id").alias("doc_key"),
        F.lower("text").cast("binary").alias("bytes"),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    postings = lowercased.select("*", F.explode(starts).alias("start")).select(
        F.substring("bytes", F.col("start"), 3).alias("trigram"), "doc_key"
    )
    if trigrams is None:
        return postings.filter(F.length("trigram") == 3).distinct()
    return postings.filter(
        F.col("trigram").cast("string").isin(sorted(trigrams))
    ).distinct()


def find_candidate_documents(
    postings: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return ``doc_key`` and ``satisfies`` (one flag per query) for documents matching any query.

    Each trigram is assigned a bit, so a document's postings are aggregated into a few integer
    bitmasks before the shuffle. Every query must have at least one clause.
    """
    trigrams = sorted(set().union(*map(query_trigrams, queries)))
    bit_pos = {
        trigram: divmod(idx, _BITS_PER_WORD) for idx, trigram in enumerate(trigrams)
    }
    word_ids = sorted({word_id for word_id, _ in bit_pos.values()})
    trigram_idx = F.array_position(F.lit(trigrams), F.col("trigram").cast("string")) - 1
    bit = F.expr(f"shiftleft(1L, int(number % {_BITS_PER_WORD}))")
    word_idx = F.floor(F.col("number") / _BITS_PER_WORD)
    bitmaps = (
        postings.filter(F.col("trigram").cast("string").isin(trigrams))
        .select("doc_key", trigram_idx.alias("number"))
        .groupBy("doc_key")
        .agg(
            *(
                F.bit_or(F.when(word_idx == w, bit).otherwise(0)).alias(f"held_{w}")
                for w in word_ids
            )
        )
    )

    def contains_all(term: frozenset[str]) -> Column:
        masks = {
            w: sum(1 << bit_pos[t][1] for t in term if bit_pos[t][0] == w)
            for w in word_ids
        }
        checks = (
            F.col(f"held_{w}").bitwiseAND(mask) == mask
            for w, mask in masks.items()
            if mask
        )
        return reduce(and_, checks)

    flags = [
        reduce(and_, (reduce(or_, map(contains_all, clause)) for clause in query))
        for query in queries
    ]
    flagged = bitmaps.select("doc_key", F.array(*flags).alias("satisfies"))
    return flagged.filter(F.array_contains("satisfies", True))


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start and then
    by rule, and spans of different kinds may overlap. A null or empty text has no spans. Rows with
    the same ``doc_id``, including null, share postings but are verified individually. All rows and
    columns are preserved, except that an existing ``output`` column is overwritten. Empty input
    gives empty output. Pass ``postings`` to reuse a persisted index.
    """
    queries = {
        i: query
        for i, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    key_col = unique_column_name(documents, "doc_key")
    flags_col = unique_column_name(documents, "satisfies")
    df = documents
    if queries:
        if postings is None:
            trigrams = set().union(*map(query_trigrams, queries.values()))
            postings = build_trigram_index(documents, trigrams)
        candidates = materialize(
            find_candidate_documents(postings, list(queries.values()))
        ).toDF(key_col, flags_col)
        candidates = broadcast_if_small(
            candidates, candidates.count() * (len(queries) + 1)
        )
        df = documents.withColumn(key_col, F.xxhash64("doc_id")).join(
            candidates, key_col, "left"
        )

    is_candidate = {i: F.col(flags_col)[position] for position, i in enumerate(queries)}
    spans_by_rule = [
        F.when(
            is_candidate.get(i, F.lit(True)), _find_match_spans(F.col("text"), rule, i)
        )
        for i, rule in enumerate(rules)
    ]
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*spans_by_rule)))),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return df.withColumn(output, secrets).drop(key_col, flags_col)


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``marker``.

    All rows are preserved. Null texts and texts without secrets are unchanged.
    """
    secrets_col = unique_column_name(documents, "secrets")
    secrets, text = F.col(secrets_col), F.col("text")

    def split_on_secrets(characters: Column) -> Column:
        gap_starts = prefix_scan(secrets["end"], lambda a, b: F.greatest(a, b))
        gap_ends = F.array_append(secrets["start"], F.size(characters).cast("long"))
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.when(
                end >= start,
                F.array_join(F.slice(characters, start + 1, end - start), ""),
            ),
        )

    redacted = F.array_join(let(F.split(text, ""), split_on_secrets), marker)
    scanned = find_secrets(documents, rules, output=secrets_col)
    return scanned.withColumn(
        "text", F.when(F.size(secrets_col) > 0, redacted).otherwise(text)
    ).drop(secrets_col)


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return a rule's match spans, or null if its pattern doesn't match.

    Offsets are computed as a running sum of the lengths of the matches and the gaps between them.
    """

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string).cast("long"))

    def build_spans(match_lengths: Column) -> Column:
        gap_lengths = get_lengths(
            F.slice(F.split(text, rule.pattern), 1, F.size(match_lengths))
        )
        strides = F.zip_with(
            gap_lengths, match_lengths, lambda gap, length: gap + length
        )
        ends = F.slice(
            prefix_scan(strides, lambda a, b: a + b), 2, F.size(match_lengths)
        )
        spans = F.zip_with(
            ends,
            match_lengths,
            lambda end, length: F.struct(
                (end - length).alias("start"),
                F.lit(rule_idx).alias("rule"),
                end.alias("end"),
            ),
        )
        group_lengths = get_lengths(
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        )
        valid_spans = F.zip_with(
            spans, group_lengths, lambda span, n: F.when(n >= rule.min_length, span)
        )
        return F.when(F.size(match_lengths) > 0, F.array_compact(valid_spans))

    return let(
        get_lengths(F.regexp_extract_all(text, F.lit(rule.pattern), 0)), build_spans
    )
