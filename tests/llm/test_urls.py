"""Tests for URL rules, canonicalisation and blocklist filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.rows import column, get_physical_plan, collect_tuples
from tripmesh.llm.bloom import MAX_BLOCKS, with_might_contain
from tripmesh.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonical_url,
    apply_url_rules,
    flag_listed_urls,
)
from tripmesh.sources.literals import create_local_df

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]
LONG_PATH = "/" * 200_000 + "x"

EXPECTED_BY_URL = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.com/en/1": ("", "", None, ALLOW),
    "http://example.com": ("example.com", "", None, ALLOW),
    "http://example.com?next=/en/": ("example.com", "", None, ALLOW),
    "HTTP://Blog.EXAMPLE.com/en/1?a#b": (
        "blog.example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://www.example.com/en/listed": (
        "www.example.com",
        "/en/listed",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://É.example/go\n/http://example.com/en/": (
        "É.example",
        "/go\n/http://example.com/en/",
        None,
        ALLOW,
    ),
    "https://example.org/listed/#top": ("example.org", "/listed/", None, BLOCK),
    f"http://example.org{LONG_PATH}": ("example.org", LONG_PATH, None, ALLOW),
}


def make_urls_df(spark, urls):
    return create_local_df(spark, {"url": "string"}, zip(urls))


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    blocklist_df = make_urls_df(
        spark,
        [
            None,
            "",
            *["http://www.example.org/listed"] * 2,
            "http://www.example.com/en/listed",
        ],
    )
    result_df = apply_url_rules(
        with_conflicting_columns(
            make_urls_df(spark, [*EXPECTED_BY_URL] * 2)
        ).withColumn("host", F.lit(1)),
        RULES,
        blocklist_df,
    )
    actual = collect_tuples(result_df, "url", "host", "path", "rule", "verdict")
    assert ({row[0]: row[1:] for row in actual}, len(actual)) == (
        EXPECTED_BY_URL,
        2 * len(EXPECTED_BY_URL),
    )
    assert_conflicting_columns_preserved(result_df)


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://example.org/a?x=1&y=2",
        "https://me@WWW.Example.org.:443/a/?y=2&utm_source=z&x=1#top",
    ]
    distinct_urls = [
        "http://example.org/A?x=1&y=2",
        "http://example.org:8080/a?x=1&y=2",
        "http://example.org/a?x=1",
    ]
    assert set(
        column(make_urls_df(spark, equivalent_urls), canonical_url(F.col("url")))
    ) == {"example.org/a?x=1&y=2"}
    assert (
        len(
            set(
                column(
                    make_urls_df(spark, equivalent_urls + distinct_urls),
                    canonical_url(F.col("url")),
                )
            )
        )
        == 4
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = with_might_contain(
        spark.range(100_000), F.col("id"), spark.range(10_000), "possible"
    ).where("possible")
    assert candidates_df.where("id < 10000").count() == 10_000
    assert 10_000 < candidates_df.count() < 10_300


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_exact_join_removes_false_positives_even_with_saturated_bloom_filter(
    spark, max_blocks
):
    pages_df = spark.range(20_000).selectExpr(
        "id", "'http://example.org/' || id AS url"
    )
    flagged_df = flag_listed_urls(
        pages_df, pages_df.where("id % 7 = 0"), max_blocks=max_blocks
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        flagged_df
    ) and "Python" not in get_physical_plan(flagged_df)
    assert collect_tuples(flagged_df, "id", "listed") == [
        (page_id, page_id % 7 == 0) for page_id in range(20_000)
    ]


def test_empty_inputs(spark):
    urls_df = make_urls_df(spark, ["http://example.org/"])
    empty_df = make_urls_df(spark, [])
    assert collect_tuples(apply_url_rules(empty_df, RULES, urls_df)) == []
    assert collect_tuples(
        apply_url_rules(urls_df, [], empty_df), "rule", "verdict"
    ) == [(None, ALLOW)]
