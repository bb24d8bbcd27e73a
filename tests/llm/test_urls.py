"""URL filtering tests. The sites and pages are synthetic test data."""

from tests.compare import to_multiset, create_dataframe, rows
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tillhouse.llm.queries import URL_RULES
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    extract_url_aliases,
    filter_urls,
    create_rules_table,
)


def run_url_filter(spark, urls, rules, aliases=()):
    pages_df = create_dataframe(spark, "page_id bigint, url string", enumerate(urls))
    return filter_urls(
        pages_df,
        create_rules_table(spark, rules),
        create_dataframe(spark, "url string, target string", aliases),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://Shop.EXAMPLE.com/en/1?x=/#y",
            "shop.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://net/es/", "net", "/es/", "net/es/", BLOCK),
        ("http://a.net/es", "a.net", "/es", None, ALLOW),
        ("http://a.com?next=http://b.net/es/", "a.com", "", None, ALLOW),
        ("x://É.org#/fr/", "É.org", "", None, ALLOW),
        ("file:///es/", "", "/es/", None, ALLOW),
        ("a.net/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (
            f"http://{'a.' * 20_000}net/fr/",
            f"{'a.' * 20_000}net",
            "/fr/",
            "net/fr/",
            BLOCK,
        ),
    ]
    verdicts_df = run_url_filter(spark, [url for url, *_ in expected], URL_RULES)
    assert rows(verdicts_df, "url", "host", "path", "rule", "verdict") == to_multiset(
        *expected
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [(BLOCK, "a.org", "/"), (ALLOW, "A.org", "/"), (BLOCK, "b.org", None)]
    rules += [(BLOCK, None, "/"), (None, "c.org", "/")]
    verdicts_df = run_url_filter(
        spark, ["http://a.org/", "http://b.org", "http://c.org/"], rules + rules
    )
    expected = to_multiset((0, "a.org/", ALLOW), (1, "b.org", BLOCK), (2, None, ALLOW))
    assert rows(verdicts_df, "page_id", "rule", "verdict") == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, as_if_huge):
    redirect_chain = [f"http://hop.org/{i}" for i in range(40)]
    mirrors = [f"http://mirror{i}.org/" for i in range(200)]
    aliases = [
        *zip(redirect_chain, [*redirect_chain[1:], "http://bad.org/x"]),
        *((mirror, "https://HOP.org:443/7?utm_source=feed#top") for mirror in mirrors),
        *[
            ("http://bad.org/x", "http://moved.org/"),
            ("http://good.org/", "http://moved.org/"),
        ],
        *[
            ("http://loop.org/a", "http://loop.org/b"),
            ("http://loop.org/b", "http://loop.org/a"),
        ],
        *[
            (None, "http://bad.org/x"),
            ("http://loop.org/a", None),
            ("", "http://bad.org/x"),
        ],
    ]
    blocked_urls = [redirect_chain[0], "http://moved.org", *mirrors]
    allowed_urls = [
        "http://good.org/",
        "http://loop.org/a",
        "http://hop.org/7?page=2",
        "",
        None,
    ]
    verdicts_df = run_url_filter(
        spark,
        blocked_urls + allowed_urls,
        [(BLOCK, "bad.org", "/"), (ALLOW, "good.org", "/")],
        aliases,
    )
    expected = [(url, BLOCK, "http://bad.org/x") for url in blocked_urls] + [
        (url, ALLOW, None) for url in allowed_urls
    ]
    assert rows(verdicts_df, "url", "verdict", "blocked_via") == to_multiset(*expected)


def test_extracts_canonical_links_and_meta_refreshes_as_absolute_urls(spark):
    pages = [
        ("http://a.org/x/1", '<LINK href="../2?a=1&amp;b=2" REL="Canonical">'),
        (
            "http://a.org/3",
            """<meta http-equiv="Refresh" content="0; URL='//b.org/4'">""",
        ),
        (
            "http://a.org/5",
            '<base href="http://c.org/d/"><p>'
            + "text " * 100_000
            + "<link rel=canonical href=6>",
        ),
        (
            "http://a.org/7",
            '<!-- <link rel="canonical" href="/8"> --><meta http-equiv="refresh" content="30">',
        ),
        (
            "http://a.org/9",
            '<link rel="canonical" href="http://[broken"><link rel="canonical"><link rel href>',
        ),
        *[("http://a.org/10", None), (None, None)],
    ]
    assert rows(
        extract_url_aliases(
            with_conflicting_columns(
                create_dataframe(spark, "url string, html string", pages), "target"
            )
        )
    ) == to_multiset(
        ("http://a.org/x/1", "http://a.org/2?a=1&b=2"),
        ("http://a.org/3", "http://b.org/4"),
        ("http://a.org/5", "http://c.org/d/6"),
    )


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    mirror_page = (
        None,
        "http://b.org/",
        '<link rel=canonical href="http://a.net/es/">',
    )
    records = [(1, "http://a.net/es/", ""), (1, "http://a.net/es/", ""), mirror_page]
    pages_df = with_conflicting_columns(
        create_dataframe(spark, "page_id bigint, url string, html string", records),
        "verdict",
        "leader",
    )
    verdicts_df = filter_urls(
        pages_df, create_rules_table(spark, URL_RULES), extract_url_aliases(pages_df)
    )
    assert rows(verdicts_df, "page_id", "leader", "verdict") == to_multiset(
        *[(1, "mine", BLOCK)] * 2, (None, "mine", BLOCK)
    )


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).collect() == []
    assert collect_by_id(
        run_url_filter(spark, ["http://a.net/es/"], []), "verdict", key="page_id"
    ) == {0: ALLOW}
