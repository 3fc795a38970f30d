from __future__ import annotations

from sessionflow.llm.main_text import extract_main_text, main_text

#: A made-up page with every kind of furniture around and inside the article.
PAGE = """<!DOCTYPE html><html><head><title>Shop news</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><header><h2>The Site</h2></header><nav><ul><li><a href="/a">One</a></li><li>Two</li></ul></nav>
<div class="cookie-notice"><p>We use cookies. We use them for a very long list of reasons that nobody reads at all.</p></div>
<!-- ad 1 --><div class="ad">Buy <div>more</div> now</div>
<article><header><h1>A &amp; B</h1></header><p><b>First&nbsp;part<br>second   part.<p>Ok.</p>
<aside>Related: <p>other things</p></aside><div class='ad'>Buy</div>
<p>Third <em>pa</em>rt &lt;b&gt; &#233;.</p></article>
<section id="comments"><p>Reader comment that is much longer than the whole of the article above, on and on and on, and on.</p></section>
<form><input name=q><p>Search</p></form><footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "A & B First part second part. Ok. Third part <b> é."


def test_page_without_article_element():
    page = "<body><ul class=menu><li>Home</li></ul><div><h1>Title</h1><p>Short.</p><p>Some more text.</p></div><div class=footer>x</div>"
    assert main_text(page) == "Title Short. Some more text."


def test_parts_of_an_article_stay_together():
    assert main_text("<main><h1>Title</h1><p>Lead</p><article><p>The longest part.</p></article></main>") == "Title Lead The longest part."
    parts = "<article><h1>T</h1><article><p>One.</p></article><article><p>Two two.</p></article><p>End.</p></article>"
    assert main_text(parts + "<article>Other</article>") == "T One. Two two. End."
    comments = "<main><article>Text.</article><div id=comments><article class=comment-body>Me too, and more so.</article></div></main>"
    assert main_text(comments) == "Text."


def test_layout_names_are_no_furniture():
    page = """<form id=all><div class="content has-sidebar"><div class="search"><article><h2 class="section-header">Head</h2>
    <section id="related-work"><p>Work.</p></section><div class="related-posts">Posts</div></article></div></div></form>"""
    assert main_text(page) == "Head Work."


def test_skipped_elements_end_where_html_ends_them():
    assert main_text("<head><title>x</title><body><div><p class=ad>Buy<p>One.<p>Two.</div><p>Three.") == "One. Two. Three."
    assert main_text("<ul><li class=share>Share<ul><li>x</ul><li>One<li>Two</ul><p>Three") == "One Two Three"


def test_menus_of_links_are_gaps():
    text = "<div><h1>Title</h1><p>Text with a <a href=/x>link</a> in it.</p><p><a href=/y>Source</a></p><p>The end.</p></div>"
    menu = "".join(f"<a href=/{i}>Section {i}</a> " for i in range(40))
    items = "".join(f"<div><a href=/{i}>Section {i}</a></div>" for i in range(40))
    want = "Title Text with a link in it. Source The end."
    assert main_text(f"<div>{menu}</div>{text}") == want
    assert main_text(f"<p>Welcome.</p><div>{items}</div>{text}<div>{menu}</div><p>All rights reserved.</p>") == want
    assert main_text(f"<article><p>See:</p>{items}</article>").endswith("Section 39")


def test_an_article_comes_before_longer_text():
    assert main_text("<article><p>Short.</p></article><div><p>A much longer text that stands below.</p></div>") == "Short."


def test_comments_of_common_blogs():
    page = "<div><p>Text.</p><ol class=commentlist><li>I think so too.</ol><div id=respond><p>Leave a reply</p></div></div>"
    assert main_text(page) == "Text."


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>x</nav>"), (None, "u", "plain &amp; text"), (5, "u", "<p>" + "word " * 100_000)]
    found = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("u", "", 0) and found[2] == (None, "", 0) and found[3] == ("u", "", 0)
    assert found[None] == ("u", "plain & text", 12)
    assert found[5][2] == 499_999
