"""Classify URLs with allow and block rules, falling back to a character-level model."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.llm.url_model import UrlModel, address_key
from stepflow.operators.joins import salted_lookup

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def apply_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, and the longest matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lowercased; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. Ties go to the earlier rule. If no
    rule matches, ``rule`` and ``verdict`` are null. Existing columns with these names are replaced.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = pages_df.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    return parsed_df.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add ``score`` and ``p_accept``, and fill in missing verdicts.

    A URL that matches no rule is allowed only if it has a host and ``p_accept`` is at least
    ``min_probability``. If ``model`` is omitted, one is trained on the host and path of all URLs
    that match a rule. The input must have a ``page_id`` column. All rows, including duplicates,
    keep their other columns. Empty input produces empty output.
    """
    verdicts_df = apply_rules(pages_df, rules)
    address = F.concat("host", "path")
    is_allowed = F.col("verdict") == "allow"
    labelled_df = verdicts_df.select(
        address.alias("address"), is_allowed.alias("accepted")
    )
    scores_df = (model or UrlModel.fit(labelled_df)).score(labelled_df)

    key = unique_column_name(verdicts_df, "address_key")
    keyed_df = verdicts_df.drop("score", "p_accept").withColumn(
        key, address_key(address)
    )
    scores_df = scores_df.withColumnRenamed("address_key", key)
    scored_df = salted_lookup(
        keyed_df, scores_df, [key], F.struct("page_id", "url")
    ).drop(key)
    model_allows = (F.col("p_accept") >= min_probability) & (F.col("host") != "")
    model_verdict = F.when(model_allows, "allow").otherwise("block")
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))
