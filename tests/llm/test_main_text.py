import pytest
from pyspark.sql import functions as F

from countylens.llm import main_text

# A made-up page with everything that should not be part of its text.
PAGE = """<!DOCTYPE html><html><head><title>No title</title><style>p{}</style></head><body class=home>
<header><h2>Site name</h2></header><nav><ul><li><a href="/a>b">Menu</a></ul></nav>
<div class="cookie-notice"><p>We use cookies, a very long notice about them, and more of it.</p></div>
<div id="main-12"><article class="post post-77"><h1>A &amp; B</h1>
<p>First <b>bold</b>
   words&nbsp;here.<p>Second, unclosed <i>words.</i><script>var t = "</p>";</script><br>More.
<ul><li>one<li>two</ul><!-- <p>hidden</p> --><div class="ad">Buy this now</div>
<form><p>Your mail</p></form><blockquote>&lt;quoted&gt;</blockquote></article>
<section id="comments"><p>A reader's comment that is longer than the article itself, by far, on purpose,
so that only its name tells it apart from the text of the page.</p></section></div>
<aside><p>Sidebar</p></aside><footer>&copy; all</footer></body></html>"""
TEXT = "A & B\n\nFirst bold words here.\n\nSecond, unclosed words. More.\n\none\n\ntwo\n\n<quoted>"


def test_page_without_its_surroundings():
    assert main_text.main_text(PAGE) == TEXT
    assert main_text.main_text(PAGE, "/not/there") == TEXT


@pytest.mark.parametrize("page", [
    "<body class='single has-sidebar'><p>{}</p><div class=sidebar>Links</div></body>",
    "<body><div class='no-sidebar'><p>{}</p></div><div class='left-sidebar'>Links</div></body>",
    "<body><article class='post comments-open'><p>{}</p></article><div id=site-footer>Links</div></body>",
    "<body><div class='social-history'><p>{}</p></div><div class='ad_slot'>Links</div></body>",
    "<html id=nav class=menu><body class=sidebar><main role=banner><p>{}</p></main></body></html>"])
def test_names_that_only_mention_surroundings_hide_nothing(page):
    assert main_text.main_text(page.format("The article.")) == "The article."


def test_host_agrees_on_the_container(spark):
    # One page of the host has little text in its article and more in a plain box beside it.
    box = "<body><div class='story9'><p>{}</p></div><div class='box'><p>{}</p></div></body>"
    pages = [(k, "http://a.net/x", box.format("story " * 20, "box " * 2), "e") for k in range(5)]
    pages += [(5, "http://A.net/y", box.format("short", "box " * 50), "e"),
              (6, "http://b.net/y", box.format("short", "box " * 50).strip(), "e"),
              (7, None, "<p>plain", "e"), (8, "http://a.net/", None, "e"), (9, "http://a.net/", "", "e"),
              (10, "http://a.net/", "<p>other layout <", "e"), (10, "http://a.net/", "<p>other layout <", "e")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    rows = main_text.extract_pages(table).collect()
    found = {r.page_id: r.main_text for r in rows}
    assert len(rows) == len(pages) and all(r.host == "e" for r in rows)
    assert found[0] == ("story " * 20).strip() and found[5] == "short"
    assert found[6] == ("box " * 50).strip()
    assert (found[7], found[8], found[9], found[10]) == ("plain", "", "", "other layout <")
    assert main_text.extract_pages(table.limit(0)).count() == 0


def test_long_and_broken_pages():
    words = "many words " * 50_000
    assert main_text.main_text(f"<article><p>{words}") == words.strip()
    assert main_text.main_text("<div>" * 3000 + "deep" + "</div>" * 10) == "deep"
    for broken in ("<", "<p", "<!--", "</p>", "<script>x", "<a href='", "&#xZ; & &amp", "<p>a</div></p>b"):
        main_text.main_text(broken)
    assert main_text.main_text("a < b and c > d") == "a < b and c > d"


def test_real_pages_keep_whole_articles(spark, small_root):
    rows = main_text.page_texts(spark, small_root)
    pages = spark.read.parquet(f"{small_root}/pages.parquet").select("page_id", "html")
    for row in rows.join(pages, "page_id").orderBy("page_id").limit(20).collect():
        article = row.html[row.html.index("<article>") + 9:row.html.index("</article>")]
        words = " ".join(main_text.MARKUP.sub(" ", article).split())
        assert " ".join(row.text.split()) == main_text.unescape(words)
    assert rows.where(F.col("n_chars") != F.length("text")).count() == 0
