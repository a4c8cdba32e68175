"""Page text and address filtering on made-up pages."""

from __future__ import annotations

from ordersight.llm import html_text, url_filter

PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
<header class="site">Shop <a href="/">home</a></header><div class="cookie-notice">We use cookies.</div>
<div id="content"><div class="part"><h2>One</h2><p>Alpha &amp; beta text that is long enough.<p>Short.</div>
<div class="part"><h2>Two</h2><p>A second part<br>that is about as long as the first.</p></div></div>
<div class="comments"><p>First! What a long and winding comment this is, really.</p></div>
<form><label>Mail</label></form><footer>&copy; nobody"""


def test_main_text_has_the_article_only():
    assert html_text.main_text(PAGE) == ("One Alpha & beta text that is long enough. Short. Two "
                                         "A second part that is about as long as the first.")


def test_main_text_of_odd_pages():
    assert [html_text.main_text(x) for x in (None, "", "<p>", "just  text", "<p>a<b>b</b> &am")] == [
        "", "", "", "just text", "ab &am"]


def test_left_out_elements_end_where_html_implies_it():
    text = "An article that goes on for a while."
    pages = [f'<p class="ad">Buy<p>{text}', f'<ul><li class="share">Share<li>{text}</ul>',
             f'<svg width="1"/><p>{text}</p>', f'<div><nav>Menu<ul><li>Home</div><p>{text}</p>',
             f'<head><title>T</title><body><p>{text}', f'<div class="ad"><div>Buy</div>now</div><p>{text}',
             f'<table><tr><td class="ad">Buy<td>{text}</table>', f'<svg><path d="1"/></svg><p>{text}']
    assert [html_text.main_text(page) for page in pages] == [text] * len(pages)


def test_elements_around_the_article_stay():
    text = "An article that goes on for a while, and then for a little longer."
    pages = [f'<div class="content has-sidebar"><p>{text}</p></div>', f'<div id="post-with-comments"><p>{text}</p></div>',
             f'<body><form action="/"><div class="menu">Home</div><div><p>{text}</p></div></form></body>',
             f'<div class="widget"><h1>{text[:10]}</h1><p>{text[11:]}</p></div><div class="ad">Buy</div>',
             f'<p>{text[:10]} <span class="ad">Buy <span>now</span></span>{text[11:]}</p>',
             f'<p><span class="ad">Buy<p>{text}']
    assert [html_text.main_text(page) for page in pages] == [text] * len(pages)


def test_long_comments_are_no_article():
    text = "A short article."
    for beside in ('class="comments"', 'id="reply-list"', 'class="x cookie-notice"'):
        assert html_text.main_text(f"<h1>Title</h1><p>{text}</p><div {beside}><p>{'Long talk. ' * 90}</p></div>") == (
            f"Title {text}")


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (1, "u", None, "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in html_text.extract(pages).collect()) == [
        0, len(html_text.main_text(PAGE))]


def _judge(spark, urls):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    rows = url_filter.judge(pages, allow=["example.net/en/"], block=["net/"]).collect()
    return {r.page_id: r for r in rows}


def test_longest_rule_wins_and_covers_subdomains(spark):
    rows = _judge(spark, ["http://A.example.NET/en/1?x", "http://a.net/x", "http://anet/x",
                          "http://a.net", None, "no address"])
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(6)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("a.net", "/x", "net/"), ("anet", "/x", None),
        ("a.net", "", None), ("", "", None), ("", "", None)]
    assert [rows[i].verdict for i in range(3)] == ["allow", "block", "allow"]


def test_templates_of_unwanted_pages_are_rejected(spark):
    urls = [f"https://site.org/casino/{i}" for i in range(40)] + [
        f"https://site.org/news/{i}" for i in range(40)]
    rows = _judge(spark, urls)
    assert {rows[i].verdict for i in range(40)} == {"block"}
    assert {rows[i].verdict for i in range(40, 80)} == {"allow"}
    assert rows[0].template == "/casino/*"


def test_branches_far_down_have_verdicts_of_their_own(spark):
    rows = _judge(spark, [f"https://site.org/a/b/c/{kind}/{i}" for kind in ("casino", "news")
                          for i in range(40)])
    assert [rows[i].verdict for i in range(80)] == ["block"] * 40 + ["allow"] * 40
