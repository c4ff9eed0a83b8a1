"""Tests for URL rule matching and verdict propagation to aliases. All URLs are synthetic."""

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm.queries import URL_RULES, url_verdicts
from tilth.llm.url_filter import classify_urls, create_rule_table

PAGE_SCHEMA = "page_id long, url string, html string"


def run_url_filter(spark, rows: list[tuple], rules=URL_RULES, redirects=None) -> dict:
    pages_df = add_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "host verdict address targets"
    )
    return index_by_id(
        classify_urls(pages_df, create_rule_table(spark, rules), redirects), "page_id"
    )


def assert_rules_match(actual: dict, rows: list[tuple]):
    assert len(actual) == len(rows)
    for page_id, url, *_ in rows:
        *expected_fields, verdict = brute_force.match_url_rule(url, URL_RULES)
        assert [
            actual[page_id][name] for name in ("host", "path", "rule")
        ] == expected_fields
        assert actual[page_id]["verdict"] == (verdict or "allow")


def test_rule_matching_on_sample_pages(spark, folders):
    actual = index_by_id(url_verdicts(spark, folders["larger"]), "page_id")
    assert_rules_match(
        actual, read_stored_rows(folders["larger"], "pages", "page_id", "url")
    )


def test_rule_matching_on_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://a.NET",
        "HTTP://Ü.Example.NET/en/x?q#f",
    ]
    urls += [
        "http://net/",
        "http://internet/",
        "http://notexample.net/en/",
        "x://b.net?y=/",
    ]
    urls += [
        "http://example.net/EN/",
        "http://c.org/fr/://d.net/",
        "http://e.net:80/",
        "http://f.org#/",
    ]
    urls += ["http://g.net/\nx", "http://h.net/" + "long/" * 20_000]
    rows = [
        (i, url, "<!--<link " * 20_000 if i % 2 else None) for i, url in enumerate(urls)
    ]
    assert_rules_match(run_url_filter(spark, rows), rows)


def canonical_link_html(target: str) -> str:
    return f'<html><head><LINK href="{target}" rel=canonical></head></html>'


def meta_refresh_html(target: str) -> str:
    return f"""<meta content="0; URL='{target}'" http-equiv="Refresh">"""


def test_block_propagates_to_all_aliases(spark):
    redirect_chain = [
        (i, f"http://hop{i}.com/", meta_refresh_html(f"https://hop{i + 1}.com/"))
        for i in range(20)
    ]
    rows = redirect_chain + [
        (20, "http://hop20.com/", canonical_link_html("//uncrawled.net/page")),
        (21, "https://www.hop3.com/index.html?utm_source=feed#top", None),
        (
            22,
            "http://example.com/en/a/b",
            canonical_link_html("../../de/./b?x=1&amp;y=2"),
        ),
        (23, "http://short.io/1", None),
        (
            30,
            "http://free.com/",
            f"<!-- {canonical_link_html('http://uncrawled.net/page')} -->",
        ),
        (
            31,
            "http://hop3.com/?page=2",
            '<link rel="stylesheet" href="http://uncrawled.net/page">',
        ),
    ]
    redirects_df = table(
        spark, [("http://short.io/1", "http://hop7.com")], "url string, target string"
    )
    actual = run_url_filter(spark, rows, redirects=redirects_df)
    assert {
        page_id for page_id, row in actual.items() if row["verdict"] == "block"
    } == set(range(24))
    assert [actual[page_id]["inherited_rule"] for page_id in (0, 22, 30)] == [
        "net/",
        "example.com/de/",
        None,
    ]
    assert not any(row["rule"] for row in actual.values())


def test_explicit_allow_overrides_inherited_block(spark):
    rows = [
        (0, "http://spam.net/copy", canonical_link_html("http://a.org/fr/text")),
        (1, "http://a.org/fr/text", None),
        (2, "http://mirror.com/text", canonical_link_html("http://a.org/fr/text")),
    ]
    actual = run_url_filter(spark, rows)
    assert [actual[page_id]["verdict"] for page_id in range(3)] == [
        "block",
        "allow",
        "allow",
    ]
    assert len({row["alias_class"] for row in actual.values()}) == 1


def test_allow_rule_overrides_equally_specific_block_rule(spark):
    rules = [("block", "a.com", "/x"), ("allow", "A.com", "/x")]
    assert (
        run_url_filter(spark, [(0, "http://a.com/x", None)], rules)[0]["verdict"]
        == "allow"
    )


def test_duplicate_rows_each_get_a_verdict(spark):
    pages_df = table(
        spark,
        [(page_id, "http://a.net/", None) for page_id in (1, 1, None)],
        PAGE_SCHEMA,
    )
    actual = classify_urls(pages_df, create_rule_table(spark, URL_RULES)).collect()
    assert [row.verdict for row in actual] == ["block"] * 3


def test_empty_input_and_empty_rules(spark):
    assert run_url_filter(spark, []) == {}
    assert (
        run_url_filter(spark, [(0, "http://a.net/", None)], rules=[])[0]["verdict"]
        == "allow"
    )
