"""Tests for URL filtering and host reputation. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmorrow.llm import queries
from gridmorrow.llm.url_filter import (
    ReputationPolicy,
    UrlRule,
    beta_lower_bound,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    collect_rows,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)


def make_page_outcomes(spark, counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of labeled URLs from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/{i}", i < bad_count)
        for host, (bad_count, page_count) in counts.items()
        for i in range(page_count)
    ]
    return spark.createDataFrame(rows, "url string, bad boolean")


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.com/en/1?x=/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://É.net/fr/"
        + "x" * 100_000: ("É.net", "/fr/" + "x" * 100_000, "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_rows(
        filter_urls(
            pages(spark, expected), make_page_outcomes(spark, {}), queries.URL_RULES
        ),
        "page_id",
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(expected.values())


def collect_host_results(
    spark, extra_counts: dict[str, tuple[int, int]], hosts: list[str]
) -> list[dict]:
    """Return filter results for `hosts`, given outcomes for six good domains, one spam domain and `extra_counts`."""
    counts = {
        f"h{host}.good{domain}.org": (host, 40)
        for host in range(5)
        for domain in range(6)
    }
    counts |= {f"h{host}.spam.org": (39 - host, 40) for host in range(5)}
    pages_df = pages(spark, [f"http://{host}/" for host in hosts])
    return collect_rows(
        filter_urls(
            pages_df,
            make_page_outcomes(spark, counts | extra_counts),
            [UrlRule("allow", "h1.spam.org")],
        ),
        "page_id",
    )


def test_hosts_with_few_pages_shrink_toward_domain_prior(spark):
    expected_verdicts = dict.fromkeys(
        ["lucky.spam.org", "new.spam.org", "h0.spam.org"], "block"
    )
    expected_verdicts |= dict.fromkeys(
        ["h1.spam.org", "unlucky.good0.org", "unknown.example"], "allow"
    )
    rows = collect_host_results(
        spark,
        {"unlucky.good0.org": (2, 2), "lucky.spam.org": (1, 2)},
        list(expected_verdicts),
    )
    assert [row["verdict"] for row in rows] == list(expected_verdicts.values())
    assert 0.5 < rows[0]["bad_rate"] < rows[1]["bad_rate"]
    assert all(0 <= row["bad_rate_bound"] <= row["bad_rate"] <= 1 for row in rows)


def test_blocks_large_bad_host_but_allows_sibling_hosts(spark):
    hacked, sibling = collect_host_results(
        spark,
        {"hacked.good1.org": (900, 1_000)},
        ["me@hacked.good1.org.:8080", "new.good1.org"],
    )
    assert (hacked["verdict"], sibling["verdict"]) == ("block", "allow") and sibling[
        "bad_rate"
    ] < 0.3


def test_estimated_bad_rates_approximate_true_posterior_means(spark):
    rng = np.random.default_rng(12)
    true_rates = {f"h{i}.one.org": rate for i, rate in enumerate(rng.beta(6, 14, 400))}
    counts = {
        host: (int(rng.binomial(12, rate)), 12) for host, rate in true_rates.items()
    }
    rows = collect_rows(compute_host_reputation(make_page_outcomes(spark, counts)))
    posterior_means = [(6 + row["bad"]) / (20 + row["pages"]) for row in rows]
    assert [row["bad_rate"] for row in rows] == pytest.approx(posterior_means, abs=0.05)


def test_extracts_registered_domains(spark):
    domains = {"a.b.co.uk": "b.co.uk", "a.b.c.de": "c.de"} | {
        host: host for host in ("me.pages.dev", "10.0.0.1", "x")
    }
    reputation_df = compute_host_reputation(
        make_page_outcomes(spark, dict.fromkeys(domains, (0, 1))),
        ReputationPolicy(suffixes=("pages.dev",)),
    )
    assert {
        row["site"]: row["domain"] for row in collect_rows(reputation_df)
    } == domains


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (a, b) for a in (0.01, 1.0, 3.0, 40.0, 1e9) for b in (0.1, 2.0, 30.0, 1e9)
    ]
    bounds_df = spark.createDataFrame(shape_params, "a double, b double").select(
        beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(13).beta(a, b, 100_000), 0.05)
        for a, b in shape_params
    ]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        sample_quantiles, abs=0.015
    )


def test_handles_edge_case_inputs_and_blocks_on_tied_rules(spark):
    unlabeled_df = spark.createDataFrame(
        [(None, None), ("http://a.org/", None)], "url string, bad boolean"
    )
    assert filter_urls(pages(spark, []), unlabeled_df).count() == 0
    tied_rules = [UrlRule("allow", "a.org"), UrlRule("block", "a.org")]
    rows = collect_rows(
        filter_urls(
            with_colliding_columns(pages(spark, ["http://a.org/"] * 2)),
            unlabeled_df,
            tied_rules,
        )
    )
    assert [row["verdict"] for row in rows] == ["block"] * 2 and get_preserved_columns(
        rows[0]
    ) == set(COLLIDING_COLUMNS)


def test_query_returns_verdict_for_every_page(spark, small_inputs):
    rows = collect_rows(queries.url_verdicts(spark, small_inputs), "page_id")
    assert [row["page_id"] for row in rows] == sorted(
        page["page_id"] for page in read_sample_table(small_inputs, "pages")
    )
    assert all(
        row["rule"] or (row["verdict"] == "block") == (row["bad_rate_bound"] > 0.5)
        for row in rows
    )
    assert {row["verdict"] for row in rows} == {"allow", "block"}
