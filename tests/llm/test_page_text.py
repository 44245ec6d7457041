"""Pages whose text must stay whole; all of them are made up for the tests."""

import pytest

from seriesflow.llm import html_text


def text_of(page):
    return "\n".join(b for b in html_text.page_blocks(page)[0] if b)


@pytest.mark.parametrize("page, text", [
    ("<html><head><meta charset=utf-8><title>t</title><body><p>No closing head</p>", "No closing head"),
    ("<head><link href=x><p>No body</p>", "No body"),
    ('<body class="has-sidebar ads"><p>Text</p></body>', "Text"),
    ('<div class="overflow-hidden with-footer"><p>Text</p></div>', "Text"),
    ('<p title="the hidden valley">A walk</p>', "A walk"),
    ('<p data-text="class=ad">Quoted</p>', "Quoted"),
    ('<p>See <a class="nav-link" href="/">the other page</a> first.</p>', "See the other page first."),
    ('<p>One <a class="menu">link</a> and <span hidden>no</span> <span class="ad">buy</span> more</p>', "One link and more"),
    ("<p>Open <span hidden>never closed</p><p>Next</p>", "Open\nNext"),
    ('<p>Kept</p><div class="site-footer">x</div><div id=cookie_banner>x</div><div hidden>x</div><div role="navigation">x</div>', "Kept"),
    ('<p>Kept</p><div style="display: none">x</div><section class="widget box"><p>x</p></section>', "Kept"),
    ("<html><head><title>t</title></head>", ""),
])
def test_text_stays_whole(page, text):
    assert text_of(page) == text


def test_articles_keep_headings_that_others_use(spark):
    note = "<div><p>Sign up</p><p>for letters</p></div>"
    pages = [(k, "http://a.example/", f"<article><p>By the editors</p><h1>Title {k}</h1>{note}<p>Text {k}</p><h2>Conclusion</h2><p>End {k}</p>"
              "<p>Read more on our site</p></article>") for k in range(8)]
    got = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Title {k}\nText {k}\nConclusion\nEnd {k}" for k in range(8)}


def test_empty_table_and_long_page(spark):
    schema = "page_id long, url string, html string, text string"
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0
    lines = [f"line {k}" for k in range(50_000)]
    row = html_text.extract_text(spark.createDataFrame([(1, None, "<p>" + "<p>".join(lines), "clash")], schema)).first()
    assert row.text == "\n".join(lines) and row.n_chars == len(row.text)
