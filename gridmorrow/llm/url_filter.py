"""URL filtering by explicit rules, falling back to the host's empirical-Bayes reputation.

A host's bad-page rate has a hierarchical beta prior: it shrinks toward the rate of its registered domain,
the domain toward its suffix, and the suffix toward the global rate. Each level's prior strength is
estimated from the variance between siblings. A host is blocked only when its posterior lower bound
exceeds the threshold, so a few bad pages do not block a host and a new host inherits from its domain.

Pages are first reduced to hosts with a partial aggregation. No host table is collected to the driver.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmorrow.llm.expressions import null_to_empty
from gridmorrow.llm.frames import (
    broadcast_if_small,
    restore_input_columns,
    stash_input_columns,
)
from gridmorrow.session import checkpointed

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
IP_ADDRESS_PATTERN = r"^([0-9.]*|\[.*)\z"
# Matches the top-level domain, including common second-level labels under country codes (e.g. co.uk).
PUBLIC_SUFFIX_PATTERN = (
    r"(?:^|\.)((?:(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2})|[^.]*)\z"
)
HIERARCHY_LEVELS = ("site", "domain", "suffix", "everything")
# Bounds on prior strength, as a page pseudo-count. The default applies when sibling data is insufficient.
LEAST_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MOST_STRENGTH = 200.0
# Offsets from the posterior mode: dense near the mode and sparse in the tails.
INTEGRATION_GRID = np.sinh(np.linspace(-7, 7, 200))
MIN_BETA_SHAPE = 1e-9


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationPolicy:
    """Block a host if its bad-page rate exceeds ``max_bad_rate`` with the given ``confidence``.

    ``suffixes`` lists additional public suffixes, such as those of hosting services.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: tuple[str, ...] = ()


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    policy: ReputationPolicy = ReputationPolicy(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``bad_rate`` and ``bad_rate_bound``.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per labelled page; null outcomes are ignored and
    duplicates are all counted. The longest matching rule wins, with ties going to the longer host and
    then to a block rule. A null URL, or one without ``://``, gets an empty host and path and the
    reputation of the empty host. Without any outcomes, only rules can block a URL.
    """
    urls = stash_input_columns(
        pages, host=url_host("url"), path=url_path("url")
    ).withColumn("site", _normalize_host(F.col("host")))
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    hosts = compute_host_reputation(
        outcomes.select("url", F.col("bad").cast("boolean")).union(unlabelled), policy
    )
    scored = urls.join(
        broadcast_if_small(hosts.select("site", "bad_rate", "bad_rate_bound")),
        "site",
        "left",
    )
    scored = scored.withColumn("fitting", _longest_matching_rule(rules))
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > policy.max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return restore_input_columns(
        scored,
        pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("fitting")[0],
        verdict=F.coalesce(F.col("fitting")[1], reputation_verdict),
        bad_rate=F.col("bad_rate"),
        bad_rate_bound=F.col("bad_rate_bound"),
    )


def compute_host_reputation(
    outcomes: DataFrame, policy: ReputationPolicy = ReputationPolicy()
) -> DataFrame:
    """Return counts, posterior mean and lower bound per ``site`` (host without userinfo, port or trailing dot)."""
    sites = outcomes.groupBy(_normalize_host(url_host("url")).alias("site"))
    sites = sites.agg(
        F.count("bad").cast("double").alias("pages"),
        F.count_if("bad").cast("double").alias("bad"),
    )
    counts = _with_domain_hierarchy(sites, policy.suffixes)
    stats_by_level = {}
    for level, parent in pairwise(HIERARCHY_LEVELS):
        counts = checkpointed(counts)
        strength = _estimate_prior_strength(counts, parent)
        # Cap the effective sample size that a child contributes to its parent at `strength + 1` pages.
        discount = (strength + 1) / (strength + F.col("pages"))
        stats_by_level[level] = counts.withColumns(
            {"strength": F.lit(strength), "discount": discount}
        )
        discounted_sums = [
            F.sum(F.col("discount") * F.col(name)).alias(name)
            for name in ("pages", "bad")
        ]
        counts = (
            stats_by_level[level]
            .groupBy(*HIERARCHY_LEVELS[HIERARCHY_LEVELS.index(parent) :])
            .agg(*discounted_sums)
        )

    pages, bad, strength, discount = map(
        F.col, ("pages", "bad", "strength", "discount")
    )
    posterior = counts.withColumns({"alpha": bad + 0.5, "mass": pages + 1})
    for level, parent in reversed(list(pairwise(HIERARCHY_LEVELS))):
        parent_posterior = checkpointed(
            posterior.select(parent, "alpha", "mass").toDF(
                parent, "alpha_above", "mass_above"
            )
        )
        # Exclude a child's own pages from its prior to avoid double counting.
        prior = (F.col("alpha_above") - discount * bad) / (
            F.col("mass_above") - discount * pages
        )
        update = {"alpha": strength * prior + bad, "mass": strength + pages}
        posterior = (
            stats_by_level[level].join(parent_posterior, parent).withColumns(update)
        )
    alpha, mass = F.col("alpha"), F.col("mass")
    rates = {
        "bad_rate": alpha / mass,
        "bad_rate_bound": beta_lower_bound(alpha, mass - alpha, policy.confidence),
    }
    return checkpointed(
        posterior.withColumns(rates).select(
            "site", "domain", "suffix", "pages", "bad", *rates
        )
    )


def url_host(url: str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    return F.regexp_extract(null_to_empty(url), HOST_AND_PATH_PATTERN, 2)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the lower bound that a beta-distributed variable exceeds with probability ``confidence``."""

    @F.arrow_udf("double")
    def quantiles(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        shapes = zip(alphas.to_pylist(), betas.to_pylist())
        return pa.array(
            [_beta_quantile(*shape, 1 - confidence) for shape in shapes], pa.float64()
        )

    return quantiles(alpha, beta)


def _beta_quantile(alpha: float, beta: float, level: float) -> float:
    """Compute a beta quantile by integrating over the log odds, where the density is smooth for any shape."""
    alpha = max(alpha, MIN_BETA_SHAPE)
    beta = max(beta, MIN_BETA_SHAPE)
    edges = (
        np.log(alpha / beta) + min(np.sqrt(1 / alpha + 1 / beta), 1) * INTEGRATION_GRID
    )
    log_odds = (edges[1:] + edges[:-1]) / 2
    log_density = -alpha * np.logaddexp(0, -log_odds) - beta * np.logaddexp(0, log_odds)
    cumulative_mass = np.cumsum(
        np.exp(log_density - log_density.max()) * np.diff(edges)
    )
    return (
        1
        + np.tanh(
            np.interp(level * cumulative_mass[-1], cumulative_mass, edges[1:]) / 2
        )
    ) / 2


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*+)?\z", "")


def _matches_domain(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith(f".{domain}")


def _with_domain_hierarchy(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add a column per hierarchy level above ``site``. An IP address is its own domain, with an empty suffix."""
    site = F.col("site")
    custom_suffixes = [
        F.when(_matches_domain(site, suffix), suffix)
        for suffix in sorted(suffixes, key=len, reverse=True)
    ]
    suffix = F.coalesce(
        F.when(site.rlike(IP_ADDRESS_PATTERN), ""),
        *custom_suffixes,
        F.regexp_extract(site, PUBLIC_SUFFIX_PATTERN, 1),
    )
    label_count = F.regexp_count("suffix", F.lit(r"\.")) + 2
    registered_domain = F.call_function(
        "substring_index", site, F.lit("."), -label_count
    )
    domain = F.when(F.col("suffix") == "", site).otherwise(registered_domain)
    return sites.withColumn("suffix", suffix).withColumns(
        {"domain": domain, "everything": F.lit("")}
    )


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate a level's beta-binomial concentration from the overdispersion among siblings (Kleinman, 1973).

    A child's weight saturates with its page count, so one very large host cannot dominate the estimate.
    """
    pages = F.col("pages")
    rate = F.col("bad") / F.col("pages")
    weight = pages / (pages + DEFAULT_STRENGTH)

    def expected_sum_of_squares(variance: Column) -> Column:
        return F.sum(weight * variance) - F.sum(weight**2 * variance) / F.sum(weight)

    parent_stats = children.filter(pages > 0).groupBy(parent)
    parent_stats = parent_stats.agg(
        (F.count("*") - 1).alias("siblings"),
        (F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight)).alias(
            "scatter"
        ),
        expected_sum_of_squares(F.lit(1)).alias("per_signal"),
        expected_sum_of_squares(1 / pages).alias("per_noise"),
        F.sum(weight * rate * (1 - rate)).alias("within"),
        F.sum(weight * (1 - 1 / pages)).alias("within_freedom"),
    )
    sums = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    if not sums.siblings or sums.within_freedom < 1:
        return DEFAULT_STRENGTH
    within_var = sums.within / sums.within_freedom
    between_var = (sums.scatter - sums.per_noise * within_var) / sums.per_signal
    return (
        min(max(within_var / between_var, LEAST_STRENGTH), MOST_STRENGTH)
        if between_var > 0
        else MOST_STRENGTH
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-precedence rule matching ``host`` and ``path``, or null."""
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}: {invalid_rules}.")
    match_exprs = [
        F.when(
            _matches_domain(F.col("host"), host) & F.col("path").startswith(path),
            F.lit([host + path, verdict]),
        )
        for verdict, host, path in sorted(rules, key=_precedence, reverse=True)
    ]
    return F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))


def _precedence(rule: UrlRule) -> tuple[int, int, bool]:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK
