import pytest

from shelfwise.llm.page_text import blocks, main_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">Accept?</div>
<article><h1>Title &amp; more</h1><p><b>First   paragraph<br>goes on.<p>Second <i>one</i>&nbsp;here: 1 < 2.</p>
<div class="ad">Buy <p>this</div><form><p>Name <input name=q></p></form>
<section class="comments"><p>Me too!</p></section><!-- <p>gone</p> --></article>
<aside>Side</aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_the_rest(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", PAGE), (2, None, None), (3, "x", ""), (None, "http://a.example/2", "<p>Plain"), (5, "", "text only")],
        "page_id long, url string, html string",
    ).selectExpr("*", "1 as id", "2 as host", "3 as nodes")
    got = {r["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert got == {
        1: "Title & more\n\nFirst paragraph goes on.\n\nSecond one here: 1 < 2.",
        2: "",
        3: "",
        None: "Plain",
        5: "text only",
    }
    assert main_text(pages.limit(0)).count() == 0


def test_style_tree_drops_what_a_site_repeats(spark):
    page = "<div class='top'>Welcome to our site</div><div class='body'><p>Text number {0} is about {0}.</p></div>"
    rows = [(i, f"https://s.example/{i}", page.format(i)) for i in range(20)]
    rows += [(100 + i, "https://s.example/copy", page.format("copies")) for i in range(40)]
    rows += [(200, "https://alone.example/", page.format("one"))]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Text number 3 is about 3."
    assert got[101] == "Text number copies is about copies."
    assert got[200] == "Welcome to our site\n\nText number one is about one."


@pytest.mark.parametrize("page", ["<", "<p", "</p></p>", "<!--", "<script>", "<p>" * 3000 + "deep", "<div>" * 3000 + "deep"])
def test_broken_pages(page):
    assert [b.text for b in blocks(page)] in ([], [page], ["deep"])


@pytest.mark.parametrize(
    "page",
    [
        "<body class='no-sidebar'><p>Text</p><div class='sidebar'>Side</div></body>",
        "<div id='page-with-sidebar'><article><p>Text</p><p class='share'>Share</p></article><div class='ad'>Buy</div></div>",
        "<div class='widget'><main class='header-fixed'><p>Text</p></main></div>",
        "<article><p>Text</p></article><div id='comments'><article class='comment'>Me too!</article></div>",
    ],
)
def test_names_of_wrappers_keep_the_text(page):
    assert [b.text for b in blocks(page)] == ["Text"]
