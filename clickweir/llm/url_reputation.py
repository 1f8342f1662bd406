"""URL filtering with allow/block rules, falling back to host reputation.

Reputation is a hierarchical model of the share of bad pages. Each level has a beta prior centred on
its parent's share: host, registered domain, public suffix, global. The prior strength of each level
is estimated from the variance between siblings (empirical Bayes, method of moments). A host is
blocked only if the lower credible bound of its share exceeds a threshold, so two bad pages are not
enough to block a host, while an unseen host of a consistently bad domain is still blocked.

All steps aggregate before shuffling, so a hot host contributes only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.columns import ascii_lower, whole_text
from clickweir.llm.joins import join_lookup
from clickweir.storage import materialize

ALLOW, BLOCK = "allow", "block"

MAX_BAD_SHARE = 0.3
CONFIDENCE = 0.95
# Prior strength as a pseudo-count of pages. The default applies when it cannot be estimated.
MIN_STRENGTH = 1.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0

# Common second-level public suffixes under country-code TLDs, such as "co.uk".
_COUNTRY_SUFFIX_PATTERN = r"(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_LEVELS = ("site", "domain", "suffix")


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a ``host`` and its subdomains, on all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, text: str) -> "UrlRule":
        """Parse a rule such as ``example.com/ads/``. A bare host matches all of its URLs."""
        host, slash, path = text.partition("/")
        return cls(verdict, host.encode().lower().decode(), slash + path)

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per page.

    The longest matching rule sets the verdict, with ties going to the first listed. If no rule
    matches, a page is blocked when its host's ``bad_share_bound`` exceeds ``max_bad_share``. See
    ``host_reputation`` for the reputation columns, ``labels`` and ``suffixes``.

    A URL that is null or lacks ``://`` has an empty host and path, and all such pages share one
    reputation. Duplicate rows and null ids are preserved, and empty input gives an empty result.
    """
    parsed_urls = pages.select(
        "page_id", _extract_host(), _extract_url_part(2).alias("path")
    )
    reputation = host_reputation(parsed_urls, labels, confidence, suffixes)
    scored_urls = join_lookup(
        parsed_urls, reputation, ["host"], spread_by=["page_id", "path"]
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([str(rule), rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    fallback_verdict = F.when(
        F.col("bad_share_bound") > max_bad_share, BLOCK
    ).otherwise(ALLOW)
    decision = F.coalesce(*rule_matches, F.array(F.lit(None), fallback_verdict))
    return scored_urls.select(
        *parsed_urls.columns,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        *reputation.columns[1:],
    )


def host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = (),
) -> DataFrame:
    """Return ``domain``, ``n_labelled``, ``bad_share`` and ``bad_share_bound`` per ``host``.

    ``labels`` holds pages with a ``url`` and a ``bad`` flag; every row with a non-null flag counts.
    The share is the posterior mean, and the bound is its lower credible bound at ``confidence``.
    With no labels at all, the share is 0.5 and the bound is 0. ``suffixes`` lists additional
    public suffixes, such as those of hosting services.
    """
    labelled = labels.select(_extract_host(), F.col("bad").cast("double")).filter(
        "bad is not null"
    )
    observations = _with_host_levels(labelled, suffixes).withColumn("n", F.lit(1.0))
    counts_by_level, strengths = {}, {}
    for depth, level in enumerate(_HOST_LEVELS):
        sums = observations.groupBy(*_HOST_LEVELS[depth:]).agg(
            *(F.sum(c).alias(c) for c in ("n", "bad"))
        )
        counts = counts_by_level[level] = materialize(sums)
        strengths[level] = _estimate_prior_strength(counts, _HOST_LEVELS[depth + 1 :])
        discount = _discount_factor(counts.n, strengths[level])
        observations = counts.withColumns(
            {"n": counts.n * discount, "bad": counts.bad * discount}
        )
    total_n, total_bad = (
        total or 0.0 for total in observations.agg(F.sum("n"), F.sum("bad")).first()
    )

    host_stats = materialize(
        _with_host_levels(hosts.select("host").distinct(), suffixes)
    )
    for level, counts in counts_by_level.items():
        lookup = counts.selectExpr(level, f"n as {level}_n", f"bad as {level}_bad")
        host_stats = join_lookup(
            host_stats, lookup, [level], "left", spread_by=["host"]
        ).fillna(0.0)

    # Compute priors top-down, excluding each child's own contribution to avoid double counting.
    share = F.lit(0.5)
    strength = 1.0
    n = F.lit(total_n)
    bad = F.lit(total_bad)
    for level in reversed(_HOST_LEVELS):
        level_n = F.col(f"{level}_n")
        level_bad = F.col(f"{level}_bad")
        discount = _discount_factor(level_n, strengths[level])
        share = (strength * share + bad - discount * level_bad) / (
            strength + n - discount * level_n
        )
        strength = strengths[level]
        n = level_n
        bad = level_bad

    @F.arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - confidence)
        )

    alpha = strength * share + bad
    concentration = strength + n
    bound = lower_bound(alpha, concentration - alpha) if total_n else F.lit(0.0)
    return host_stats.select(
        "host",
        "domain",
        n.cast("long").alias("n_labelled"),
        F.round(alpha / concentration, 6).alias("bad_share"),
        F.round(bound, 6).alias("bad_share_bound"),
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles to about three digits, for parameters of any magnitude.

    Integrates the log-odds density over a grid that is fine near the mode and coarse in the tails.
    """
    alpha = np.maximum(alpha, 1e-4)[:, None]
    beta = np.maximum(beta, 1e-4)[:, None]
    scale = np.minimum(np.sqrt(1 / alpha + 1 / beta), 1)
    edges = np.log(alpha / beta) + scale * np.sinh(np.linspace(-13, 13, 521))
    midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
    log_density = -alpha * np.logaddexp(0, -midpoints) - beta * np.logaddexp(
        0, midpoints
    )
    mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(edges)
    excess = mass.cumsum(axis=1) - probability * mass.sum(axis=1, keepdims=True)
    cell = np.arange(len(mass)), (excess > 0).argmax(axis=1)
    log_odds = edges[:, 1:][cell] - np.diff(edges)[cell] * excess[cell] / mass[cell]
    return np.exp(-np.logaddexp(0, -log_odds))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(whole_text("url"), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return ascii_lower(_extract_url_part(1)).alias("host")


def _with_host_levels(df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``site`` (``host`` without user info or port), its registered ``domain`` and ``suffix``.

    An IP address or single-label host is its own domain and has an empty suffix.
    """
    suffix_pattern = "|".join(
        [
            *(rf"\Q{name}\E" for name in suffixes),
            _COUNTRY_SUFFIX_PATTERN,
            r"[^.\d][^.]*",
        ]
    )
    site = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(?::\d*)?\z", "")
    domain, suffix = (
        F.regexp_extract(site, rf"(?<![^.])([^.]++\.({suffix_pattern}))\z", group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "site": site,
            "domain": F.when(domain != "", domain).otherwise(site),
            "suffix": suffix,
        }
    )


def _discount_factor(n: Column, strength: float) -> Column:
    """Return the per-page weight that keeps a child with ``n`` pages from dominating its parent."""
    return (strength + 1) / (strength + n)


def _estimate_prior_strength(counts: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior strength from the variance of child shares around their parent's share.

    Children are weighted following Kleinman (1973), so that one very large host cannot dominate.
    """
    weighted = counts.withColumns(
        {
            "w": counts.n * _discount_factor(counts.n, DEFAULT_STRENGTH),
            "p": counts.bad / counts.n,
        }
    )
    parent_stats = weighted.groupBy(*parent_keys).agg(
        F.expr("sum(w / n) - sum(w * w / n) / sum(w) as freedom"),
        F.expr("sum(w * p) / sum(w) * (1 - sum(w * p) / sum(w)) as variance"),
        F.expr("sum(w * p * p) - sum(w * p) * sum(w * p) / sum(w) as scatter"),
        F.expr("sum(w) - sum(w * w) / sum(w) as reach"),
    )
    excess_variance, max_excess_variance = parent_stats.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (reach - freedom))"
    ).first()
    if not max_excess_variance or max_excess_variance < 1e-9:
        return DEFAULT_STRENGTH
    correlation = max(excess_variance / max_excess_variance, 1 / (1 + MAX_STRENGTH))
    return max(1 / correlation - 1, MIN_STRENGTH)
