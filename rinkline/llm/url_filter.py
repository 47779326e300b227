"""URL filtering with allow/block rules, falling back to host scores from the link graph when no rule matches.

Trust propagates forward along links from trusted hosts, as personalised PageRank. Distrust propagates backward from
blocked hosts, so it affects hosts that link to them rather than the hosts they link to. The implementation uses only
built-in Spark functions.

The graph is stored once as a bucketed table of size-bounded adjacency lists. Each iteration shuffles only the scores,
never the edges, and the lists of high-degree hosts (hubs) are distributed across tasks to avoid skew.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkline.operators.skew import salted_lookup
from rinkline.session import get_compute_partition_count
from rinkline.sources.storage import MAX_TABLE_BUCKETS, stage, stage_bucketed

# Each host has two graph nodes: one propagates trust, the other distrust.
NODE_KEY = ["trusted", "host"]
URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's absolute URL. HTML comments and scripts are matched only to skip them.
LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?![^<>]*\bnofollow\b)(?:\s[^<>]*?)?\shref\s*=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+))"""
)


@dataclass(frozen=True)
class Rule:
    """Assigns a `verdict` to pages on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation parameters and the threshold for blocking a host.

    Every seed starts with a mass of 1, so scores are comparable across graph sizes. A host retains `1 - damping` of its
    incoming mass and propagates the rest. Propagation converges when no host receives more than `tolerance` in an
    iteration. A host is blocked if its distrust is at least `min_distrust` and exceeds its trust.

    Hosts with more than `list_links` links are split across multiple adjacency lists, which does not affect scores.
    """

    damping: float = 0.85
    tolerance: float = 1e-4
    min_distrust: float = 0.01
    list_links: int = 2000

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Scores settle only with a damping below 1 and a positive tolerance."
            )
        if self.list_links < 1:
            raise ValueError("A list must hold at least one link.")


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` and its `verdict` (null if none matches).

    The host extends from the first `://` to the next `/`, `?`, `#` or the end of the URL, and is ASCII-lowercased. The
    path extends from there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`. If two rules
    have the same host and path, the block rule takes precedence.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, URL_PATTERN, 1))
    path = F.regexp_extract(url, URL_PATTERN, 2)
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(str(rule)),
                -len(rule.host),
                rule.verdict != "block",
            ),
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed_urls.withColumn("fit", best_match).select(
        "page_id", "host", "path", "fit.*"
    )


def select_seed_hosts(
    rule_results: DataFrame, blocked_words: Sequence[str] = ()
) -> DataFrame:
    """Select seed hosts (`host`, `trusted`) from the output of `apply_rules`.

    A host is blocked if rules block a majority of its pages or its name contains any of `blocked_words` as a whole
    word. Otherwise it is trusted if rules allow a majority of its pages.
    """
    words_pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        F.col("host").rlike(f"(?<![a-z])(?:{words_pattern})(?![a-z])")
        if words_pattern
        else F.lit(False)
    )
    is_majority = {
        verdict: 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")
        for verdict in ("allow", "block")
    }
    is_trusted = F.when(is_majority["block"] | has_blocked_word, False).when(
        is_majority["allow"], True
    )
    return (
        rule_results.groupBy("host")
        .agg(is_trusted.alias("trusted"))
        .filter("trusted IS NOT NULL")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct edges (`source`, `target`) between different hosts, ignoring nofollow links."""
    source = _ascii_lower(F.regexp_extract(F.col("url").cast("string"), URL_PATTERN, 1))
    targets = F.array_distinct(
        F.regexp_extract_all(F.col("html").cast("string"), F.lit(LINK_PATTERN), 1)
    )
    links = pages.select(source.alias("source"), F.explode(targets).alias("target"))
    links = links.withColumn("target", _ascii_lower(F.col("target")))
    return links.filter("source <> '' AND target <> '' AND source <> target").distinct()


def build_adjacency_lists(
    links: DataFrame, links_per_list: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the graph for `propagate_mass`, with forward edges for trust and reversed edges for distrust.

    Returns the adjacency lists and the hubs. Each list has a salted key (`slot`), its neighbours (`next`) and the
    host's total `degree`. Hubs are the hosts whose links are split into multiple `parts`.
    """
    bidirectional_edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
    )
    edges = stage(bidirectional_edges, "edges")
    hubs = (
        edges.groupBy(*NODE_KEY)
        .agg(F.count("*").alias("degree"))
        .filter(F.col("degree") > links_per_list)
    )
    hubs = stage(
        hubs.withColumn("parts", F.ceil(F.col("degree") / links_per_list)), "hubs"
    )
    salt = F.pmod(F.xxhash64("next"), F.coalesce("parts", F.lit(1)))
    edges = salted_lookup(edges, hubs, NODE_KEY, "next").select(
        _salted_key(salt), "next", "degree"
    )
    n_buckets = min(get_compute_partition_count(links.sparkSession), MAX_TABLE_BUCKETS)
    adjacency = edges.repartition(n_buckets, "slot").groupBy("slot")
    adjacency = adjacency.agg(
        F.collect_list("next").alias("next"),
        F.coalesce(F.max("degree"), F.count("*")).alias("degree"),
    )
    return stage_bucketed(adjacency, "lists", "slot", n_buckets), hubs.drop("degree")


def propagate_mass(
    incoming: DataFrame, adjacency: DataFrame, hubs: DataFrame, damping: float
) -> DataFrame:
    """Run one propagation iteration and return the `mass` each host receives.

    Every host distributes a `damping` fraction of its incoming mass evenly across its links.
    """
    salt = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    outgoing = (
        incoming.join(hubs, NODE_KEY, "left")
        .withColumn("part", salt)
        .select(_salted_key(F.col("part")), "trusted", "mass")
    )
    edge_mass = damping * F.col("mass") / F.col("degree")
    contribs = (
        adjacency.join(outgoing.hint("merge"), "slot")
        .withColumn("mass", edge_mass)
        .withColumn("host", F.explode("next"))
    )
    return contribs.groupBy(*NODE_KEY).agg(F.sum("mass").alias("mass"))


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from a seed. Dangling mass is not redistributed."""
    adjacency, hubs = build_adjacency_lists(links, config.list_links)
    seed_mass = (
        seeds.select(
            "trusted",
            _ascii_lower(F.col("host")).alias("host"),
            F.lit(1.0).alias("mass"),
        )
        .dropna()
        .distinct()
    )
    mass_history = [stage(seed_mass, "mass")]
    while not mass_history[-1].filter(F.col("mass") > config.tolerance).isEmpty():
        mass_history.append(
            stage(
                propagate_mass(mass_history[-1], adjacency, hubs, config.damping),
                "mass",
            )
        )
    retained_mass = (1 - config.damping) * F.col("mass")
    trust, distrust = (
        F.sum(F.when(F.col("trusted") == is_trusted, retained_mass).otherwise(0.0))
        for is_trusted in (True, False)
    )
    return (
        reduce(DataFrame.unionByName, mass_history)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`) as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`. The verdict comes from
    the matching rule, falling back to the host's scores. Scores propagate from the output of `select_seed_hosts` and
    any additional `seeds` (`host`, `trusted`).

    Hosts unreachable from any seed are allowed, as are pages with an unparseable URL or tied scores. Pages without HTML
    contribute no links, and HTML is never truncated. Duplicate rows and rows with a null id are classified like any
    other. Empty input produces an empty result.
    """
    rule_results = stage(apply_rules(pages, rules), "ruled")
    derived_seeds = select_seed_hosts(rule_results, blocked_words)
    seeds = (
        derived_seeds
        if seeds is None
        else derived_seeds.unionByName(seeds.select("host", "trusted"))
    )
    scored_pages = salted_lookup(
        rule_results,
        compute_host_scores(extract_host_links(pages), seeds, config),
        ["host"],
        "page_id",
    )
    is_blocked = (F.col("distrust") >= config.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("verdict", F.when(is_blocked, "block").otherwise("allow"))
    return scored_pages.fillna(0.0, ["trust", "distrust"]).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _salted_key(salt: Column) -> Column:
    return F.concat_ws(" ", F.col("trusted").cast("int"), salt, "host").alias("slot")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
