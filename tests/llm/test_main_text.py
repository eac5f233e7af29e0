import html
import re

from tidemark.llm.main_text import extract, main_text

# Made-up pages for these tests.
BODY = ["The first paragraph says what happened, where and when, in some detail.", "Short.",
        "Another one follows with <b>bold</b> words &amp; a <a href='/x'>link</a>, so that it reads like an article."]
TEXT = ("The first paragraph says what happened, where and when, in some detail. Short. "
        "Another one follows with bold words & a link, so that it reads like an article.")


def test_article_among_marked_furniture():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p><article>";</script></head>
      <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookieNotice">We use cookies for a better experience on all of our many pages.</div><!-- <p>no</p> -->
      <article><h1>Title</h1><p>{BODY[0]}<p>{BODY[1]}<div class="ad">Buy this now!</div><p>{BODY[2]}</p></article>
      <aside>Other news of the day, in a sentence that is as long as others.</aside>
      <section id="comments"><article><p>I read all of this and liked it very much indeed, thanks.</p></article></section>
      <form><label>Your mail</label><button>Go</button></form><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "Title " + TEXT


def test_page_without_marks_is_told_by_its_lengths():
    page = f"""<div><div><div><a href=1>Home</a> <a href=2>News</a></div></div></div>
      <div><div><div>{''.join(f'<p>{p}</p>' for p in BODY)}</div></div></div>
      <div><div><div>Made by us</div></div></div>"""
    assert main_text(page) == TEXT


def test_white_space_references_and_inline_markup():
    assert main_text("<p>a&nbsp;\n <i>b</i>c&#x2014;&lt;p&gt; 1 < 2 &amp;lt;<br>d</p><p>e") == "a bc—<p> 1 < 2 &lt; d e"


def test_odd_markup():
    assert [main_text(p) for p in (None, "", " \n", "<nav>x</nav>", "<script>x", "<!-- x", "plain")] == [""] * 6 + ["plain"]
    assert main_text("<form action='?'><nav>menu</nav><h1>Page in a form</h1><p>Its text.</p></form>") == "Page in a form Its text."
    assert main_text("<p class=ad>Buy<p>Text</i></div> goes on") == "Text goes on"
    long = " ".join(["word"] * 100_000)
    assert main_text(f"<body><p>{long}</p><p>end</p>") == long + " end"


def test_table_of_pages(spark):
    schema = "page_id long, url string, html string, text string, n_chars string, lines int"
    rows = [(1, None, None, "x", "y", 1), (2, "u", "<p>ü &amp; é</p>", None, None, None), (2, "u", "<p>ü &amp; é</p>", None, None, None)]
    found = extract(spark.createDataFrame(rows, schema))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, None, "", 0), (2, "u", "ü & é", 5), (2, "u", "ü & é", 5)]
    assert extract(spark.createDataFrame([], schema)).count() == 0


def test_articles_of_generated_pages(spark, sf001):
    """Over the pages at hand, whose text all stands in one article element, cut out here by a pattern."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    found = {r.page_id: r.text for r in extract(pages).collect()}
    for page in pages.collect():
        inner = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = re.sub("</?b>", "", re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", inner))
        assert found[page.page_id] == " ".join(html.unescape(blocks).split())
