"""URL filtering with a small set of host and path rules and a blocklist of any size.

The blocklist is summarized in a blocked Bloom filter of bounded size, which is sent to every task. Most URLs miss the
filter and are never shuffled. Candidate matches are hash-joined with the blocklist to remove false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmesh.llm.bloom import MAX_BLOCKS, with_might_contain
from tripmesh.llm.documents import unique_column_name
from tripmesh.llm.expressions import ascii_lower
from tripmesh.llm.workspace import materialize
from tripmesh.operators.columns import with_computed_once

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule that matches a path prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Drops the scheme, user info, ``www.``, default ports, trailing slashes, tracking parameters and fragment, and sorts
    the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?$", "")
    path = F.rtrim(url_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.when(
        host != "", F.rtrim(F.concat(host, path, F.lit("?"), query), F.lit("?"))
    )


def flag_listed_urls(
    pages: DataFrame, blocklist: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add a ``listed`` flag for pages whose ``url`` matches a blocklist ``url`` after canonicalization.

    If the blocklist is too large for ``max_blocks``, more false positives reach the join, but the result is the same.
    """
    blocked_urls = materialize(
        blocklist.select(canonical_url(F.col("url")).alias("url")).dropna().distinct()
    )
    canonical_col, candidate_col, match_col = (
        unique_column_name(pages, base_name)
        for base_name in ("canonical", "possible", "hit")
    )
    canonical_df = with_computed_once(
        pages, {canonical_col: canonical_url(F.col("url"))}
    )
    url = F.col(canonical_col)
    flagged_df = with_might_contain(
        canonical_df, url, blocked_urls, candidate_col, max_blocks
    )
    joined_df = flagged_df.where(F.col(candidate_col)).join(
        blocked_urls.toDF(match_col).hint("shuffle_hash"),
        url == F.col(match_col),
        "left",
    )
    non_candidate_df = flagged_df.where(~F.col(candidate_col)).withColumn(
        match_col, F.lit(None).cast("string")
    )
    return (
        joined_df.union(non_candidate_df)
        .withColumn("listed", F.col(match_col).isNotNull())
        .drop(canonical_col, candidate_col, match_col)
    )


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], blocklist: DataFrame
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the ``listed`` flag, the matching ``rule`` and a ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked if it
    is in the blocklist. URLs that are null, empty or lack ``://`` have an empty host and path and are allowed; such
    blocklist entries are ignored. URLs may have any length, and duplicates in either input do not affect verdicts.
    Empty ``pages`` returns no rows.
    """
    host, path = F.col("host"), F.col("path")

    def build_rule_cases(get_value: Callable[[UrlRule], str]) -> list[Column]:
        return [
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                get_value(rule),
            )
            for rule in sorted(rules, key=lambda rule: -len(str(rule)))
        ]

    parsed_df = flag_listed_urls(pages, blocklist).withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    matched_rule = F.coalesce(*build_rule_cases(str), F.lit(None).cast("string"))
    return parsed_df.withColumns(
        {
            "rule": matched_rule,
            "verdict": F.coalesce(
                *build_rule_cases(lambda rule: rule.verdict), blocklist_verdict
            ),
        }
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
