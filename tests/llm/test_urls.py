"""All URLs in this module are synthetic test data."""

import pytest

from tests.llm.corpus import generate_words, uses_python_udf, add_conflicting_columns
from tests.support import table
from wavetally.llm.urls import ALLOW, BLOCK, UrlRule, TreeSettings, classify_urls

SHALLOW_TREE_SETTINGS = TreeSettings(max_depth=2)


def collect_url_verdicts(
    spark, urls, labelled_urls=(), rules=(), settings=SHALLOW_TREE_SETTINGS
) -> dict:
    pages_df = table(spark, "url string", zip(urls))
    labels_df = table(spark, "url string, bad boolean", labelled_urls)
    return {
        row.url: row
        for row in classify_urls(pages_df, labels_df, rules, settings).collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
    ]
    expected = {
        "http://A.Example.COM/en/x?u=b://c/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "x://www.example.com/en/#/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://É.com:80/\n": ("É.com:80", "/\n", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert {
        url: row[1:5]
        for url, row in collect_url_verdicts(spark, expected, rules=rules).items()
    } == expected


def test_merges_similar_branches_and_blocks_bad_template(spark):
    labelled_urls = [
        *(
            (f"http://a.org/{lang}/news/{i}", False)
            for lang in ("cs", "de", "en")
            for i in range(20)
        ),
        *(
            (f"http://a.org/{lang}/tag/{slug}", True)
            for lang in ("cs", "de", "en")
            for slug in generate_words(lang, 8)
        ),
        *((f"http://b.org/en/tag/{slug}", False) for slug in generate_words("b", 20)),
    ]
    urls = [
        "http://a.org/fr/tag/unseen",
        "http://a.org/fr/news/777",
        "http://b.org/en/tag/unseen",
    ]
    results = collect_url_verdicts(spark, urls, labelled_urls, settings=TreeSettings())
    assert [(results[url].template, results[url].verdict) for url in urls] == [
        ("/*/tag/*", BLOCK),
        ("/*/news/{n}", ALLOW),
        ("/en/tag/*", ALLOW),
    ]


def test_similar_outlier_branches_share_template_and_rules_take_precedence(spark):
    labelled_urls = [
        (f"http://a.org/{segment}", segment != "read")
        for segment in ("ads", "buy", "read")
    ] * 30
    urls = ["http://a.org/ads", "http://a.org/buy"]
    results = collect_url_verdicts(
        spark, urls, labelled_urls, [UrlRule(ALLOW, "a.org", "/buy")]
    )
    assert [(results[url].template, results[url].verdict) for url in urls] == [
        ("/{ads..buy}", BLOCK),
        ("/{ads..buy}", ALLOW),
    ]


def test_purity_smoothing_prevents_blocking_on_single_bad_label(spark):
    url = "http://a.org/123e4567-e89b-12d3-a456-426614174000"
    result = collect_url_verdicts(
        spark, [url], [(url, True), (url, None), *[("http://b.org/", False)] * 9]
    )[url]
    host_purity = (1 + 3 * 0.1) / 4
    assert (result.template, result.verdict) == ("/{id}", ALLOW)
    assert result.purity == pytest.approx((1 + 3 * host_purity) / 4)


def test_unseen_host_is_allowed_despite_bad_labels_on_other_hosts(spark):
    results = collect_url_verdicts(
        spark, ["http://new.org/"], [("http://b.org/", True)] * 50
    )
    assert results["http://new.org/"].verdict == ALLOW


def test_classifies_every_edge_case_row(spark):
    urls = [None, "", "://", *["http://a.org/" + "x/1f" * 20_000] * 2]
    pages_df = add_conflicting_columns(table(spark, "url string", zip(urls)))
    classified_df = classify_urls(
        pages_df,
        table(spark, "url string, bad boolean", [(None, False)]),
        settings=SHALLOW_TREE_SETTINGS,
    )
    assert [(row.verdict, row.shape) for row in classified_df.collect()] == [
        (ALLOW, "extra")
    ] * 5
    assert not uses_python_udf(classified_df)
    assert collect_url_verdicts(spark, []) == {}
