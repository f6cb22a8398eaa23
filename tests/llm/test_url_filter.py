from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm import corpora
from vectorloom.llm import queries
from vectorloom.llm.queries import URL_RULES
from vectorloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    propagate_host_scores,
    classify_urls,
)
from vectorloom.session import create_local_df

# All URLs here are fictitious.
URL_CASES = {
    "https://A.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://notexample.net/en/#x": ("notexample.net", "/en/", "net/", BLOCK),
    "http://bare.net?q=/": ("bare.net", "", None, ALLOW),
    "http://port.net:80/": ("port.net:80", "/", None, ALLOW),
    "http://example.com/de/a://b": (
        "example.com",
        "/de/a://b",
        "example.com/de/",
        BLOCK,
    ),
    "http://example.com/fr/": ("example.com", "/fr/", None, ALLOW),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", ALLOW),
    "http://casino.example.org/en/": ("casino.example.org", "/en/", None, BLOCK),
    "://É.internet/a\nb": ("É.internet", "/a\nb", None, ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_pages_df(spark, rows):
    return corpora.with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def build_links_html(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_rule_matching_and_edge_case_urls(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_CASES)]
    rows += [rows[0], (None, rows[1][1], "")]
    actual = classify_urls(create_pages_df(spark, rows), URL_RULES).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (page_id, *URL_CASES[url]) for page_id, url, _ in rows
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "test", "/x/")]
    assert (
        classify_urls(create_pages_df(spark, [(1, "http://a.test/x/", "")]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_blocks_hosts_for_outbound_but_not_inbound_spam_links(spark):
    html = {
        "spam.test": build_links_html("victim.test"),
        "doorway.test": "<p>text</p>" * 20_000
        + build_links_html("SPAM.test", "spam.test", "doorway.test"),
        "feeder.test": build_links_html("doorway.test"),
        "victim.test": "",
        "careful.test": '<a href="//spam.test" rel="nofollow">x</a>',
        "library.test": build_links_html("vouched.test"),
        "vouched.test": build_links_html("spam.test"),
    }
    rows = [
        (page_id, f"http://{host}/", content)
        for page_id, (host, content) in enumerate(html.items())
    ]
    actual = classify_urls(
        create_pages_df(spark, rows), [Rule(ALLOW, "library.test")]
    ).collect()
    assert {row.host for row in actual if row.verdict == BLOCK} == {
        "spam.test",
        "doorway.test",
        "feeder.test",
    }


def test_scores_match_exact_pagerank_solution(spark, scattered):
    rng, num_hosts = Random(5), 20
    edges = {
        (rng.randrange(num_hosts), rng.randrange(num_hosts)) for _ in range(50)
    } | {(0, target) for target in range(num_hosts)}
    matrix = np.zeros((num_hosts, num_hosts))
    matrix[tuple(zip(*edges, strict=True))] = 1
    links = create_local_df(
        spark, [map(str, edge) for edge in edges], "source string, target string"
    )
    seeds = create_local_df(
        spark,
        [("0", True), ("0", True), ("1", False), (None, True)],
        "host string, trusted boolean",
    )
    actual = propagate_host_scores(
        links, seeds, PropagationConfig(damping=0.3, tolerance=1e-3)
    ).frame.collect()
    for column, seed, adjacency in (("trust", 0, matrix), ("distrust", 1, matrix.T)):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        exact = np.linalg.solve(
            np.eye(num_hosts) - 0.3 * transition_matrix.T, np.eye(num_hosts)[seed]
        )
        assert [
            row[column] for row in sorted(actual, key=lambda row: int(row.host))
        ] == pytest.approx(exact, abs=1e-3)


def test_empty_table(spark):
    assert not classify_urls(create_pages_df(spark, []), []).collect()


def test_classifies_every_sample_page(spark, sample_dir):
    actual = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted((row.page_id,) for row in actual) == sorted(
        corpora.read_rows(sample_dir, "pages", "page_id")
    )
    assert {(row.rule, row.verdict) for row in actual if row.rule} == {
        (rule.name, rule.verdict) for rule in URL_RULES
    }
