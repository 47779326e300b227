import numpy as np
import pytest

from rinkline.llm.queries import URL_RULES
from rinkline.llm.url_filter import (
    PropagationConfig,
    Rule,
    apply_rules,
    filter_urls,
    extract_host_links,
    compute_host_scores,
    build_adjacency_lists,
    propagate_mass,
)
from rinkline.sources.storage import create_local_dataframe
from tests.llm.made_up import collect_sorted, table

# All hosts and pages in this module are synthetic test data.
PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, trusted boolean"


def build_html_links(*hosts):
    return "".join(f'<a href="https://{host}/x">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.com/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        (
            "x://É.net/es/\nhttp://a.com/",
            "É.net",
            "/es/\nhttp://a.com/",
            "net/es/",
            "block",
        ),
        ("http://a.net/es", "a.net", "/es", None, None),
        ("example.com/en/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(
        spark,
        [(page_id, case[0], None) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert collect_sorted(apply_rules(pages_df, URL_RULES)) == [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]


def test_extracts_only_followable_cross_host_links(spark):
    html = (
        "<A class=x HREF='//One.org'>1</a> <a href = http://two.org?q>2</a> <a href='/local'>3</a>"
        f"<!-- {build_html_links('comment.org')} --><script>{build_html_links('script.org')}</script>{build_html_links('own.org', 'two.org')}"
        f"<a rel=nofollow href='http://paid.org'></a><a data-href='http://data.org'></a>{'<p>long' * 200_000}"
        f"{build_html_links('last.org')}"
    )
    pages_df = table(
        spark,
        [(1, "http://own.org/", html), (2, None, html), (3, "http://own.org/", None)],
        PAGES_SCHEMA,
    )
    assert collect_sorted(extract_host_links(pages_df)) == [
        ("own.org", "last.org"),
        ("own.org", "one.org"),
        ("own.org", "two.org"),
    ]


@pytest.mark.parametrize("list_links", [2, 2000])
def test_host_scores_match_direct_linear_solve(spark, list_links):
    adjacency = np.random.default_rng(1).random((14, 14)) < 0.2
    np.fill_diagonal(adjacency, False)
    links_df = create_local_dataframe(
        spark,
        [(f"h{a}", f"h{b}") for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = create_local_dataframe(
        spark, [("h0", True), ("H1", True), ("h1", True), ("h2", False)], SEEDS_SCHEMA
    )
    config = PropagationConfig(damping=0.4, tolerance=1e-4, list_links=list_links)
    actual = {
        row[0]: row[1:]
        for row in collect_sorted(compute_host_scores(links_df, seeds_df, config))
    }
    for column, (edges, seed_hosts) in enumerate(
        [(adjacency, [0, 1]), (adjacency.T, [2])]
    ):
        transition_matrix = edges / edges.sum(axis=1, keepdims=True).clip(1)
        expected = 0.6 * np.linalg.solve(
            np.eye(14) - 0.4 * transition_matrix.T, np.isin(np.arange(14), seed_hosts)
        )
        assert [
            actual.get(f"h{host}", (0, 0))[column] for host in range(14)
        ] == pytest.approx(expected, abs=1e-4)


def test_hub_adjacency_list_is_split_and_not_shuffled(spark):
    adjacency_df, hubs_df = build_adjacency_lists(
        spark.range(3000).selectExpr("'hub' AS source", "concat('h', id) AS target"),
        100,
    )
    assert collect_sorted(hubs_df) == [(True, "hub", 30)]
    assert adjacency_df.selectExpr("max(size(next))").first()[0] < 150
    propagated_df = propagate_mass(
        create_local_dataframe(
            spark, [("hub", True, 6000.0)], f"{SEEDS_SCHEMA}, mass double"
        ),
        adjacency_df,
        hubs_df,
        0.5,
    )
    assert collect_sorted(propagated_df.groupBy("trusted", "mass").count()) == [
        (True, 1.0, 3000)
    ]
    plan = propagated_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning(slot") == 1


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    cases = [
        ("http://casino-1.org/", build_html_links("victim.org"), "block"),
        ("http://victim.org/", None, "allow"),
        ("http://farm.org/", build_html_links("casino-1.org"), "block"),
        ("http://feeder.org/", build_html_links("farm.org"), "block"),
        ("http://farm.org/open/a", None, "allow"),
        ("http://portal.edu/", build_html_links("press.org"), "allow"),
        ("http://press.org/", build_html_links("casino-1.org"), "allow"),
        ("http://casinos-history.org/", "", "allow"),
        ("http://listed.org/", "", "block"),
        (None, build_html_links("casino-1.org"), "allow"),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages_df = table(
        spark, [*rows, rows[-1], (None, "http://farm.org/", None)], PAGES_SCHEMA
    )
    seeds_df = create_local_dataframe(
        spark, [("listed.org", False), (None, True)], SEEDS_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df,
        [Rule("allow", "edu"), Rule("allow", "farm.org", "/open/")],
        ["casino"],
        seeds_df,
    )
    expected = [
        *((page_id, case[2]) for page_id, case in enumerate(cases)),
        (9, "allow"),
        (None, "block"),
    ]
    assert collect_sorted(verdicts_df.select("page_id", "verdict")) == expected
