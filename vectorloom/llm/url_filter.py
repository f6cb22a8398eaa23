"""Allow or block pages using URL rules and host scores derived from the link graph.

Trust propagates forward along links from trusted hosts, as in TrustRank (Gyongyi et al., 2004). Distrust propagates
backward from blocked hosts (Krishnan and Raj, 2006), because a host controls its outbound links but not its inbound
links. Both scores are personalised PageRanks over the host graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorloom.llm.scratch import Scratch
from vectorloom.operators.joins import skew_aware_join, union_all
from vectorloom.operators.staging import Staged, stage

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult content, drug sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    "casino bets betting poker adult porn xxx pills viagra ads adserver spam".split()
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = r"""(?i)<a\s(?![^<>]*\b(?:nofollow|sponsored)\b)[^<>]*?\bhref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, restricted to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and host blocking.

    Every seed starts with a score of 1, so the threshold is independent of graph size. In each iteration, a host
    multiplies its incoming score by `damping` and splits it evenly among its neighbours. Propagation stops when all
    incoming scores are below `tolerance`. A host is blocked if its distrust is at least both `threshold` and its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    threshold: float = 0.1


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule` and `verdict`, with its host's `trust` and `distrust`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the host's scores
    determine the verdict. `seeds` has the columns `host` and `trusted`, and defaults to the output of `seeds_from_rules`.

    A page whose URL is null or lacks `://` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML yields no links. Duplicate rows are preserved, while links are deduplicated. Empty input returns no rows.
    """
    parsed_urls = pages.select("page_id", *parse_host_and_path(F.col("url")))
    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(rule.fits(host, path), F.lit([rule.name, rule.verdict]))
        for rule in rules_by_priority
    ]
    rule_results = parsed_urls.withColumn(
        "match", F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )
    rule_results = rule_results.select(
        *parsed_urls.columns,
        F.col("match")[0].alias("rule"),
        F.col("match")[1].alias("verdict"),
    )

    scores = propagate_host_scores(
        extract_host_links(pages),
        seeds_from_rules(rule_results) if seeds is None else seeds,
        config,
    )
    scored = skew_aware_join(
        rule_results, scores, ["host"], "left", spread_by="page_id"
    ).fillna(0.0, ["trust", "distrust"])
    is_distrusted = F.col("distrust") >= F.greatest("trust", F.lit(config.threshold))
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path follows it, up to
    `?` or `#`.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct `(source, target)` links between different hosts.

    Links marked nofollow or sponsored are excluded because they are not endorsements.
    """
    source = parse_host_and_path(F.col("url"))[0].alias("source")
    links = pages.select(
        source,
        F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)).alias(
            "target"
        ),
    )
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def seeds_from_rules(
    rule_results: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Derive seed hosts from pages with a `host` and a rule-based `verdict`.

    A host is a blocked seed if its name contains one of `blocked_words` or the rules block most of its pages.
    Otherwise, it is a trusted seed if the rules allow more of its pages than they block.
    """
    verdict_counts = (
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = (
        rule_results.filter("host != ''")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), *verdict_counts)
    )
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(blocked_words)).cast("array<string>")
    )
    trusted = F.when(
        has_blocked_word | (2 * F.col(BLOCK) > F.col("pages")), False
    ).when(F.col(ALLOW) > F.col(BLOCK), True)
    return hosts.select("host", trusted.alias("trusted")).dropna()


def propagate_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> Staged:
    """Compute `trust` and `distrust` for every `host` reachable from the seeds over distinct `(source, target)` links.

    Both scores propagate in the same loop. Each iteration joins only the latest score deltas to the links, salts
    high-degree hosts across tasks, and partially aggregates the scores before the shuffle.
    """
    if not (0 <= config.damping < 1 and config.tolerance > 0):
        raise ValueError(
            "the damping must be below 1 and the tolerance above 0, or scores would never settle"
        )
    join_keys = ["host", "trusted"]
    with Scratch(links.sparkSession) as scratch:
        bidirectional = F.stack(
            F.lit(2), "source", F.lit(True), "target", "target", F.lit(False), "source"
        )
        edges = scratch.save(
            links.select(bidirectional.alias(*join_keys, "onward"))
        ).frame
        degrees = scratch.save(edges.groupBy(*join_keys).count()).frame
        deltas = [
            scratch.save(
                seeds.select(*join_keys)
                .dropna()
                .distinct()
                .withColumn("score", F.lit(1.0))
            ).frame
        ]
        while True:
            score_per_edge = (config.damping * F.col("score") / F.col("count")).alias(
                "score"
            )
            contributions = scratch.save(
                deltas[-1].join(degrees, join_keys).select(*join_keys, score_per_edge)
            )
            if not contributions.rows:
                break
            messages = skew_aware_join(
                edges, contributions, join_keys, spread_by="onward", counts=degrees
            )
            delta = messages.groupBy(F.col("onward").alias("host"), "trusted").agg(
                F.sum("score").alias("score")
            )
            delta = scratch.save(delta, most=F.max("score"))
            deltas.append(delta.frame)
            if delta.metrics["most"] < config.tolerance:
                break

        def sum_scores(trusted: bool) -> Column:
            """Sum the trust or distrust scores, rounding so that summation order cannot change a verdict."""
            return F.round(
                F.sum(
                    F.when(F.col("trusted") == trusted, F.col("score")).otherwise(0.0)
                ),
                9,
            )

        by_host = union_all(deltas).groupBy("host")
        return stage(
            by_host.agg(
                sum_scores(True).alias("trust"), sum_scores(False).alias("distrust")
            )
        )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
