"""Main text of made-up pages whose right text is plain from the markup."""

import pytest

from tenantlab.llm.html_text import extract_main_text, main_text

LONG = "It was the first day of the year and they were all in the garden with the new dog that she had found."
LIST = "Tables chairs lamps carpets shelves curtains mirrors cushions blankets candles vases frames clocks baskets"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("plain", ""),
        (f"<body><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></body>", f"{LONG}\n\nYes.\n\n{LONG}"),
        (f"<p>{LONG}</p><p>{LIST}</p><p>Buy now</p>", LONG),
        ("<article><h1>T &amp; C</h1><p>a\n <b>b</b>&nbsp;c<br>d<p>e</article>", "T & C\n\na b c d\n\ne"),
        (f"<nav><ul><li><a href='/'>x</a></ul></nav><article><p>{LIST}</p></article><footer>{LONG}</footer>", LIST),
        (f"<article><p>ok</p><div class='comments'><div>{LONG}</div>{LONG}</div><p>end</p></article>", "ok\n\nend"),
        (f'<div class="ad">{LONG}<article><p>in</p></article>', "in"),
        (f'<p title="a > b">{LONG}</p><script>var x="<p>{LONG}</p>"</script><!-- <p>{LONG}</p> -->', LONG),
        (f"<p>{LONG}</p><p><a href='/a'>{LONG}</a></p><form>{LONG}</form><aside>{LONG}</aside>", LONG),
        (f"<header>{LONG}</header><main><header><h1>Title</h1></header><p>{LONG}</p></main>", f"Title\n\n{LONG}"),
        (f"<article><p>{LONG}</p><p>cut &am", f"{LONG}\n\ncut &am"),
        (f"<html><head><title>T</title><meta charset=utf-8><body><p>{LONG}</p>", LONG),
        (f"<head><title>T</title><style>p {{}}</style><p>{LONG}</p>", LONG),
        (f"<p>{LONG}</p><datalist><option>A<option value=b><b>B</b> c</datalist><p>{LONG}</p>", f"{LONG}\n\n{LONG}"),
        (f"<p>{LONG}</p><select><option>{LONG}</select><svg><p>{LONG}</p>", f"{LONG}\n\n{LONG}"),
        (f"<p>{LONG}</p><script>var x = 1; <p>{LONG}</p>", LONG),
        (f'<div class="layout has-sidebar"><p>{LONG}</p><div class="box sidebar">{LONG}</div></div>', LONG),
        (f"<div class=no-sidebar><p>{LONG}</p><div id=sidebar>{LONG}</div></div>", LONG),
        (f'<article><p>a</p><section id="related-work"><p>{LONG}</p></section></article>', f"a\n\n{LONG}"),
        (f'<div class="widget"><p>{LONG}</p><p>{LONG}</p></div><div class="ads">{LONG}</div>', f"{LONG}\n\n{LONG}"),
        (
            f"<article><ul><li><a href=/>{LONG}</a></ul><p>More</p><ul><li><a href=/>{LONG}</a></ul><p>a</p></article>",
            "a",
        ),
        (f"<article><p>a</p><div class=comments><article>{LONG}</article>{LONG}</div><p>b</p></article>", "a\n\nb"),
        (f"<article><p>a</p></article><div id=comments><article>{LONG}</article></div><p>{LONG}</p>", f"a\n\n{LONG}"),
        (f"<main><p>a</p><article class='comment'><article>{LONG}</article>{LONG}</article><p>b</p></main>", "a\n\nb"),
        (f"<p class='lead'>{LONG}</p><p id=shadow>{LONG}</p", f"{LONG}\n\n{LONG}"),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("page", ["<article><p>{0}</p>{1}</article>", "<article><p>{0}</p></article>{1}", "<p>{0}</p>{1}"])
@pytest.mark.parametrize(
    "name",
    """comment-list post-comments cookie-notice newsletter-signup ad-slot ad-banner main-nav site-footer related-posts
    article_comments Sidebar""".split(),
)
def test_parts_with_compound_names_go(page, name):
    assert main_text(page.format(LONG, f'<div class="box {name}"><p>{LONG}</p></div>')) == LONG


@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "related-work", "with-comments", "headline", "shadow"])
def test_parts_with_names_about_others_stay(name):
    page = f"<article><p>{LONG}</p><div class={name}><p>{LONG}</p></div></article>"
    assert main_text(page) == f"{LONG}\n\n{LONG}"


def test_rows_with_nulls_copies_and_clashing_columns(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (1, "u", f"<p>{LONG}</p>", "x"), (None, None, None, "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(extract_main_text(pages).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "u", LONG, len(LONG))] * 2 + [(None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_very_long_page():
    assert main_text("<article>" + f"<p>{LONG}</p>" * 20_000).count(LONG) == 20_000
