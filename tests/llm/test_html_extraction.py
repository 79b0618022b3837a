"""Tests for HTML main-text extraction. All sites, articles and reader comments are synthetic."""

import html
import re

import pytest

from tallyhouse.llm.html_extraction import extract_main_text, select_content_paths
from tallyhouse.llm.queries import main_texts
from tests.llm.support import (
    keyed,
    random_text,
    stored,
    table,
    with_extra_columns,
    write_corpus,
)

ARTICLE_TEXT = random_text("story", 60)
MENU = "<ul>" + "<li><a href='/x'>Section name</a>" * 5 + "</ul>"
STANDALONE_PAGES = {
    f"""<!DOCTYPE html><head><title>Tab</title><style>p{{}}</style><script>var t="</p><p>x";</script></head>
    <body class=has-sidebar><header><h1>Site</h1></header><nav>{MENU}</nav><div id=cookie-notice>{ARTICLE_TEXT}</div>
    <main><article class="post tag-social"><header><h1>A &amp;amp; B</h1><p>By someone</header>
    <P title="a>b">One <b>bo</b>ld\n\t word, 1 < 2<!-- <p>no</p> --> &#233;&eacute;<span class=ad>Buy</span>!
    <div class="ad-slot">Buy now</div><p><a href=/y>A linked line</a><form><p>Sign up<input></form>
    <ul><li>first<li>second</ul><p hidden>no<p><b>open<br>{ARTICLE_TEXT}<svg><text>no</text></svg>
    <section class=comments><article><p>{ARTICLE_TEXT * 9}</article></section><footer>Filed</footer></article></main>
    <aside>{ARTICLE_TEXT}</aside><footer>Small print</footer>""": (
        f"A &amp; B\nOne bold word, 1 < 2 éé!\nA linked line\nfirst\nsecond\nopen\n{ARTICLE_TEXT}"
    ),
    f"<div>{MENU}</div><div><h1>Title</h1><div><p>{ARTICLE_TEXT}<p>End</div></div><div>Small print</div>": (
        f"Title\n{ARTICLE_TEXT}\nEnd"
    ),
    f"<form id=page><table><tr><td>{MENU}<td><p>{ARTICLE_TEXT}<p>End<tr><td>Small print</table></form>": f"{ARTICLE_TEXT}\nEnd",
    f"<article><section>{ARTICLE_TEXT}</section><section>{ARTICLE_TEXT}</section>End</article>": f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}\nEnd",
    f"<nav>{MENU}</nav><div class=ad>{ARTICLE_TEXT}</div><article><h1></h1></article><footer>{ARTICLE_TEXT}</footer>": "",
    f"<div class=comments><p>{ARTICLE_TEXT}</div>": "",
    f"<div class=sidebar-left><article class=comments-open><h1>Title</h1><p>{ARTICLE_TEXT}": f"Title\n{ARTICLE_TEXT}",
    "just text</div> &#" + "9" * 9000 + ";": "just text\n�",
    "<div>" * 20_000 + "deep" + "<a " * 20_000: "deep",
    "<article>" + "<p>again" * 50_000: "\n".join(["again"] * 50_000),
    "": "",
    None: "",
}


def render_page(number: int, article: str, comments: str) -> str:
    return f"<div class=x1>{MENU}</div><div class='item item-{number}'><p>{article}</div><div class=x2><p>{comments}"


def test_extracts_main_text_from_standalone_pages(spark):
    urls = [
        None,
        "",
        "not a url",
        *(f"https://site{n}.example.org/" for n in range(len(STANDALONE_PAGES))),
    ]
    pages = with_extra_columns(
        table(spark, "pages", zip(range(len(urls)), urls, STANDALONE_PAGES)),
        "text",
        "host",
        "path",
        "_salt",
    )
    actual = keyed(extract_main_text(pages, select_content_paths(pages)), "page_id")
    assert [
        actual[page_id]["text"] for page_id in range(len(STANDALONE_PAGES))
    ] == list(STANDALONE_PAGES.values())


@pytest.mark.parametrize("broadcast_hosts", [10, 1])
def test_host_content_path_overrides_page_heuristic(
    spark, as_if_large, broadcast_hosts
):
    articles = ["Short note", *(random_text(n, 80) for n in range(1, 8))]
    rows = [
        (
            host * 100 + n,
            f"https://user@Host{host}.example.org:80/{n}",
            render_page(n, article, random_text("thread", 20)),
        )
        for host in range(3)
        for n, article in enumerate(articles)
    ]
    unmatched = [
        (-1, "https://alone.example.org/", rows[0][2]),
        (-2, rows[0][1], "<article>Other layout</article>"),
    ]
    pages = with_extra_columns(table(spark, "pages", rows + unmatched), "_salt")
    content_paths = select_content_paths(pages)
    assert [tuple(row.paths) for row in content_paths.collect()] == [
        ("body/div.item.item-#",)
    ] * 3
    extracted = extract_main_text(pages, content_paths, broadcast_hosts)
    assert extracted.columns == [*pages.columns, "text"]
    actual = {
        page_id: row["text"] for page_id, row in keyed(extracted, "page_id").items()
    }
    assert actual.pop(-1) != "Short note" and actual.pop(-2) == "Other layout"
    assert actual == {page_id: articles[page_id % 100] for page_id, *_ in rows}


def test_merges_body_split_by_ad_but_not_layout_columns(spark):
    body = f"<div class=story-body><p>{ARTICLE_TEXT}</div>"
    column = f"<div class=col-8><p>{ARTICLE_TEXT}</div>"
    split_body = f"<div class=story-body>Lead</div><div class=ad>Buy</div>{body}<div>Teaser</div><div class=story-body>End"
    sites = {
        "cut": [body, body, split_body],
        "columns": [f"{column}<div class=col-4>About us</div>"] * 3,
    }
    rows = [
        (f"https://{host}.example.org/", page)
        for host, host_pages in sites.items()
        for page in host_pages
    ]
    pages = table(spark, "pages", [(page_id, *row) for page_id, row in enumerate(rows)])
    actual = keyed(extract_main_text(pages, select_content_paths(pages)), "page_id")
    assert [actual[page_id]["text"] for page_id in range(6)] == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        f"Lead\n{ARTICLE_TEXT}\nEnd",
        *[ARTICLE_TEXT] * 3,
    ]


def test_extracts_articles_from_sample(spark, sample, tmp_path):
    actual = keyed(main_texts(spark, sample), "page_id")
    for page in stored(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (
            actual[page["page_id"]]["text"],
            actual[page["page_id"]]["n_chars"],
        ) == (expected, len(expected))
    assert main_texts(spark, write_corpus(tmp_path)).count() == 0
