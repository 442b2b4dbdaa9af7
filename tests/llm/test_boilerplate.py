"""Tests for main text extraction on synthetic sites and the sample pages."""

import html
import re

import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from linkweave.llm import boilerplate, jobs, shard_counts
from linkweave.llm.html_blocks import parse_page
from tests.llm.support import random_words
from tests.support import LARGE_INPUT_CONFIG, settings, stages_run, collect_sorted_rows

# This page has no semantic markup to distinguish boilerplate from article text.
PLAIN_HTML_TEMPLATE = """<body><div>Home News Sport Weather and all the rest</div>
    <div>{}</div><div>{}</div>
    <div>All rights are reserved by the publisher of this made-up site, page {}</div></body>"""

SEMANTIC_HTML = """<html><head><title>Tab</title><style>p {}</style></head><body class="has-sidebar">
    <form><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
    <div id="cookieNotice">We use cookies</div><script>var end = "</p>";</script>
    <article><header><h1>Fish &amp; chips</h1></header><!-- a remark -->
    <p><b>Un</b>closed   caf&eacute;&#x21;<br>Same&nbsp;block<p class="ad">Buy now<p>Last words
    <ul><li>One<li><a href="/2">Two</a></ul><span class="share">Share</span>
    <section class="comments"><article><p>First!</p></article></section></article>
    <div>Elsewhere</div><aside>More</aside><footer>Legal</footer></form>"""


def run_extraction(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    with_conflicting_cols = pages.withColumns(
        {name: lit(1) for name in ("text", "host", "shard")}
    )
    return [
        row[2]
        for row in collect_sorted_rows(
            boilerplate.extract_main_text(with_conflicting_cols, **options)
        )
    ]


def article_of(page):
    blocks = re.split(
        "<[^>]*>", page[page.index("<article>") : page.index("</article>")]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


@pytest.mark.parametrize("n_pages", [3, 300])
def test_detects_boilerplate_from_repetition_alone(
    spark, monkeypatch, as_if_large, n_pages
):
    monkeypatch.setattr(boilerplate, "SHARD_BYTES", 10_000)
    articles = [
        (" ".join(random_words(n, 4)), " ".join(random_words(n + 500, 30)))
        for n in range(n_pages)
    ]
    rows = [
        (n, f"https://Made-Up.example:{n}/{n}", PLAIN_HTML_TEMPLATE.format(*article, n))
        for n, article in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == ["\n".join(article) for article in articles]


def test_removes_rare_boilerplate_regardless_of_host_sharding(spark, monkeypatch):
    articles = [" ".join(random_words(n, 30)) for n in range(400)]
    notices = [" ".join(random_words(n // 2 + 500, 12)) for n in range(400)]
    pages = [
        f"<div>{article}</div><div>{notice}</div>"
        for article, notice in zip(articles, notices)
    ]
    rows = [(n, "//twice.example", page) for n, page in enumerate(pages)]
    rows += [(n + 400, "//once.example", page) for n, page in enumerate(pages[::2])]
    expected = articles + list(map("\n".join, zip(articles, notices)))[::2]
    assert run_extraction(spark, rows) == expected
    monkeypatch.setattr(boilerplate, "SHARD_BYTES", 1000)
    assert run_extraction(spark, rows) == expected


def test_frequency_threshold_uses_distinct_pages_of_whole_host(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(boilerplate, "SHARD_BYTES", 1000)
    quote = " ".join(random_words(500, 12))
    promo = " ".join(random_words(501, 12))
    # With the empty page there are 200, so the promo just meets the threshold and the quote doesn't.
    articles = [
        [" ".join(random_words(n, 9)), *[quote] * (n < 149)] for n in range(199)
    ]
    pages = [
        f"<main><p>{'<p>'.join(article + [promo] * (n < 150))}</main>"
        for n, article in enumerate(articles)
    ]
    page_indices = [*range(199), *range(140, 199), *[0] * 600]
    rows = [
        (k, "//site.example", f"{pages[n]}<nav>{k}</nav>")
        for k, n in enumerate(page_indices)
    ]
    rows.append((None, "//site.example", None))
    assert run_extraction(spark, rows) == [
        "",
        *("\n".join(articles[n]) for n in page_indices),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_only_repeats_affecting_output_are_counted_across_shards(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(boilerplate, "SHARD_BYTES", 1000)
    monkeypatch.setattr(
        shard_counts, "MAX_BROADCAST_BYTES", broadcast_bytes, raising=False
    )
    promo = " ".join(random_words(500, 12))
    notice = " ".join(random_words(501, 12))
    articles = [" ".join(random_words(n, 1000)) for n in range(200)]
    # Only one page has the promo inside its article, and one has the notice in an unmarked block.
    pages = [f"<main>{article}</main><nav>{promo}</nav>" for article in articles]
    pages[0] = f"<main><p>{articles[0]}<p>{promo}</main><footer>{notice}</footer>"
    pages[1] = f"<div>{articles[1]}</div><div>{notice}</div>"
    original_host_totals = boilerplate.host_totals
    shuffle_bytes = []

    def spy_on_host_totals(*args):
        with stages_run(spark) as stages:
            totals = original_host_totals(*args)
        shuffle_bytes.extend(stage.shuffleWriteBytes() for stage in stages)
        return totals

    monkeypatch.setattr(boilerplate, "host_totals", spy_on_host_totals)
    rows = [(n, "//site.example", page) for n, page in enumerate(pages)]
    assert run_extraction(spark, rows) == articles
    assert 0 < sum(shuffle_bytes) < 200 * 1000


def test_uses_semantic_markup_for_single_page_host(spark):
    expected = "Fish & chips\nUnclosed café! Same block\nLast words\nOne\nTwo"
    assert run_extraction(spark, [(1, "http://one.example", SEMANTIC_HTML)]) == [
        expected
    ]


def test_wrappers_and_highlighted_code_are_not_boilerplate():
    page = parse_page("""<div class="content-sidebar-wrap"><article><h1>Title</h1>
        <pre>x = 1 <span class="comment"># one</span></pre></article>
        <aside><article><h1>Teaser</h1></article></aside></div>""")
    assert [block.text for block in page.blocks if not block.is_furniture] == [
        "Title",
        "x = 1 # one",
    ]


def test_skewed_host_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(boilerplate, "SHARD_BYTES", 1000)
    pages = spark.range(2000).selectExpr(
        "id AS page_id", "'//hot.example' AS url", "'' AS html"
    )
    with settings(spark, LARGE_INPUT_CONFIG):
        partition_counts = (
            boilerplate.extract_main_text(pages).groupBy(spark_partition_id()).count()
        )
        assert (
            max(n_pages for _, n_pages in collect_sorted_rows(partition_counts)) < 700
        )


def test_removes_only_boilerplate_inside_articles(spark):
    quote = " ".join(random_words(1, 20))
    promo = "Please tell all your friends about this story"
    articles = [
        [" ".join(random_words(n + 2, 9)), *[quote] * (n < 4)] for n in range(8)
    ]
    rows = [
        (n, "//site.example", f"<main><p>{'<p>'.join([*article, promo])}</main>")
        for n, article in enumerate(articles)
    ]
    assert run_extraction(spark, rows) == ["\n".join(article) for article in articles]


def test_handles_edge_case_pages(spark):
    article = " ".join(random_words(1, 20))
    long_text = " ".join(random_words(2, 200_000))
    duplicate = (3, "http://mirror.example", f"<p>{article}</p>")
    rows = [
        (None, None, "bare text"),
        (1, "no host", None),
        (2, None, ""),
        duplicate,
        duplicate,
    ]
    rows += [(4, "http://long.example", f"{'<div>' * 5000}{long_text}")]
    assert run_extraction(spark, rows) == [
        "bare text",
        "",
        "",
        article,
        article,
        long_text,
    ]
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    "broken", ["<", "<p", "</p></b>", "<![x[", "<!--", "<a b='", "&#xD800;"]
)
def test_preserves_text_before_malformed_markup(broken):
    assert parse_page(f"<p>kept</p>{broken}").blocks[0].text == "kept"


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    pages = pd.read_parquet(sample_tables / "sf0.01/pages.parquet").sort_values(
        "page_id"
    )
    texts = list(map(article_of, pages.html))
    expected = list(zip(pages.page_id, pages.url, texts, map(len, texts)))
    assert (
        collect_sorted_rows(jobs.page_texts(spark, sample_tables / "sf0.01"))
        == expected
    )


def test_suffix_array_detects_sample_boilerplate_without_markup(spark, sample_tables):
    pages = pd.read_parquet(sample_tables / "sf0.1/pages.parquet").sort_values(
        "page_id"
    )
    hosts = pages.url.str.split("/").str[2]
    pages = pages[hosts == hosts.mode()[0]]
    extracted = run_extraction(spark, pages, trust_markup=False)
    articles = list(map(article_of, pages.html))
    is_boilerplate_free = [
        set(a.splitlines()) <= set(b.splitlines()) for a, b in zip(extracted, articles)
    ]
    assert sum(is_boilerplate_free) > 0.95 * len(pages)
    # Articles shared by several pages are dropped: only markup distinguishes them from boilerplate.
    assert sum(map(len, extracted)) > 0.85 * sum(map(len, articles))
