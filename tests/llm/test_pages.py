"""Test URL filtering and HTML text extraction. All URLs and pages are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.html_extraction import extract_main_text, extract_page_text
from quayside.llm.queries import URL_RULES
from quayside.llm.url_filter import ALLOW, Rule, TreeSettings, filter_urls
from tests.llm.made_up import assert_clashing_columns_kept, with_clashing_columns

FIRST_PARAGRAPH = "The harbour opened in spring, after years of work. Ships came at once, and trade grew."
SECOND_PARAGRAPH = "Nobody had expected it; the town, long asleep, woke up."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MARKUP = "<p>|</p>|<li>|<td>|<h1>|<a href=x>|</a>|<nav>|<article>|</div>|<![|<!|<|>|&|&#|9|x. |<svg/>".split(
    "|"
)
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"


def make_pages_df(spark, rows, schema):
    return with_clashing_columns(spark.createDataFrame(rows, schema).coalesce(2))


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.NET/en/a?x=/de/",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "://É.example.com/de/a\n://b",
            "É.example.com",
            "/de/a\n://b",
            "example.com/de/",
            "block",
        ),
        (
            "x://org/fr/" + "a/" * 20_000,
            "org",
            "/fr/" + "a/" * 20_000,
            "org/fr/",
            "allow",
        ),
        ("example.net/de/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = make_pages_df(spark, [row[:1] for row in expected], "url STRING")
    actual = filter_urls(
        pages_df, F.lit(None), URL_RULES, TreeSettings(levels=1)
    ).collect()
    assert Counter(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ) == Counter(expected)
    assert_clashing_columns_kept(actual)


def test_templates_propagate_labels_to_unlabelled_urls_on_same_host(spark):
    rows = [("http://shop.test/few/1/x", True)] * 2 + [
        ("http://shop.test/few/2/x", None)
    ] * 4
    for language in ("de", "en", "fr"):
        rows += [
            (f"http://shop.test/{language}/tag/{'x' * n}{language}", True)
            for n in range(1, 5)
        ]
        rows += [
            (f"http://shop.test/{language}/item/{n}.html", n == 1) for n in range(20)
        ]
    rows += [(f"http://shop.test/ads/{n}/x", True) for n in range(8)]
    expected = {
        "http://shop.test/fr/tag/unseen": ("/{de,+2}/tag/*", "block"),
        "http://shop.test/de/tag/wanted": ("/{de,+2}/tag/*", "allow"),
        "http://shop.test/en/item/777.html": ("/{de,+2}/item/{n}.html", "allow"),
        "http://shop.test/ads/99/x": ("/ads/{n}/x", "block"),
        "http://shop.test/few/3/x": ("/few/{n}/x", "allow"),
        "http://other.test/ads/99/x": ("/*/*/*", "allow"),
    }
    pages_df = make_pages_df(
        spark, rows + [(url, None) for url in expected], "url STRING, bad BOOLEAN"
    )
    actual = filter_urls(
        pages_df, F.col("bad"), [Rule(ALLOW, "shop.test", "/de/tag/w")]
    ).collect()
    assert {
        row.url: (row.template, row.verdict) for row in actual if row.url in expected
    } == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><nav>{LINKS}</nav><article><h1>Port</h1>{BODY}</article><footer>{FIRST_PARAGRAPH}</footer>",
        f"<header>{FIRST_PARAGRAPH}</header><article><header><h1><a href=x>Port</a></h1></header><div>{BODY}</div></article>",
        f"<div id=a>{LINKS}</div><div id=b><h2>Port</h2><div>{BODY}</div></div><div id=c><div>Rights kept</div></div>",
        f"<main><h1>Port</h1>{BODY}<section id=userComments>{BODY * 9}</section><aside>{BODY}</aside></main>",
        f"<table><tr><td class=l>Menu<br>Shop<td class=r><b>Port</b><br>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}<tr><td class=l>Imprint",
        f"<div id=a><p>{FIRST_PARAGRAPH}</div><div id=b><h1>Port</h1>{BODY}</div><div id=c><div>{BODY * 2}</div></div>",
        f"<article><h1>Port</h1>{BODY}<article>{BODY}</article></article><article><h2>Next</h2>{BODY}</article>",
        f"<form><nav>{LINKS}</nav><article><h1>Port</h1>{BODY}<div class=ad>Buy, now!</div></article></form>",
        f"<div class=has-sidebar><h1>Port<p>{FIRST_PARAGRAPH}<span class=ad>Buy!</span><p hidden>No.<p>{SECOND_PARAGRAPH}{LINKS}</div>",
        f"<h1>Port</h1><script>a = '<p>{FIRST_PARAGRAPH}</p>'</script><![if x]><!-- <p>No.</p> -->{BODY}<form>Name, please.",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"Port\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_decodes_and_trims_blocks_without_splitting_on_inline_tags():
    page = "<article><h1> A &amp;amp; B </h1><p>un<b>ter</b>wegs\n\t &#233;&lt;p&gt; <a href=x>x</a><p>"
    page += " <ul><li>1<li>2</article>"
    assert extract_page_text(page) == "A &amp; B\nunterwegs é<p> x\n1\n2"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP)))
def test_handles_malformed_html(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def test_extracts_untruncated_text_for_every_page(spark):
    long_page = "<div>" * 5000 + BODY * 10_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{FIRST_PARAGRAPH}</nav>"),
        (4, "\U0001f600"),
        (4, "\U0001f600"),
        (None, long_page),
    ]
    actual = extract_main_text(
        make_pages_df(spark, rows, "page_id BIGINT, html STRING").withColumn(
            "text", F.lit(7)
        )
    ).collect()
    full_text = "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)
    expected = [*[(0, "")] * 3, *[(1, "\U0001f600")] * 2, (len(full_text), full_text)]
    assert sorted((row.n_chars, row.text) for row in actual) == expected
    assert_clashing_columns_kept(actual)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages_df(spark, [], "url STRING, html STRING")
    assert (
        filter_urls(empty_df, F.lit(True)).collect()
        == extract_main_text(empty_df).collect()
        == []
    )
