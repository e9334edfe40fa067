"""Main text of invented pages: with an article element, and with bare layouts told apart by the site."""

from __future__ import annotations

import pyarrow as pa
from bridgeflow.llm.main_text import _nodes, main_texts, page_blocks

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>x";</script></head>
<body class="has-menu"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div class='cookie-notice'>We use</div>
<!-- <p>no</p> --><article class="post"><header><h1>A &lt;b&gt; title</h1></header><p><b>Bold<br><p>One
 two&nbsp;&amp; <i>th</i>ree<p>4 < 5 and é&#33;</p><form><input><p>Search</p></form><div id="comments"><p>First!</p></div>
<aside>More</aside></article><div>Loose</div><footer>&copy; x</footer></body></html>"""


def test_an_article_is_read_without_its_surroundings(spark):
    html = [ARTICLE, None, "", "<p>unclosed <a title=\"x>y\">link</a", "<nav>only</nav>", "plain", "<" * 50]
    rows = [(i, "http://a.example/x", h, "clash") for i, h in enumerate(html)] + [(0, None, ARTICLE, "clash")]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {(r.page_id, r.url): r.text for r in got}
    article = "A <b> title\nBold\nOne two & three\n4 < 5 and é!"
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert texts[0, None] == texts[0, "http://a.example/x"] == article
    assert [texts[i, "http://a.example/x"] for i in (1, 2, 4, 5)] == ["", "", "", "plain"]
    assert texts[3, "http://a.example/x"].startswith("unclosed link")


def test_a_site_shows_what_repeats(spark):
    page = "<body><div class='x'>Welcome to our site</div><div class='y'><p>Story {0} begins</p><p>and ends {0}</p></div><div class='z'>All rights</div>"
    rows = [(i, f"https://B.example:80/{i}", page.format(i)) for i in range(60)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} begins\nand ends {i}" for i in range(60)}


def test_long_pages_take_linear_time():
    assert len(page_blocks("<p>a 'b\" <i>" * 30_000)) == 30_000


def test_template_branches_with_their_own_ids_are_not_gathered_over_the_site(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    page = "<body><nav><a>Home</a></nav><div id='comment-{0}'><p>Nice</p></div><div><p><a class='share'>Share</a> story {0}</p></div></body>"
    pages = [("https://c.example/", page.format(name(i))) for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pages)], names=["url", "html"])
    assert {path for out in _nodes(iter([batch])) for path in out.column("path").to_pylist()} == {"body/div/p"}
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_texts(rows).collect()} == {i: f"Share story {name(i)}" for i in range(50)}


def _texts(spark, pages):
    rows = [(i, "https://d.example/", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_ids_that_name_a_subject_are_judged_by_what_the_site_repeats(spark):
    page = (
        "<article><h2 id='related-work'>Related work {0}</h2><p>Here <span class='ad'>Buy <b>now</b></span> is <i>text</i> {0}</p>"
        "<section id='search-algorithms'><p>Trees {0}</p></section><div id='related-posts'><p>Other {0}</p></div>"
        "<div id='comment-9fabcde'><p>Nice {0}</p></div><div id='share-with-friends'>Tell your friends</div></article><div>Beside {0}</div>"
    )
    expected = "Related work {0}\nHere is text {0}\nTrees {0}"
    assert _texts(spark, [page.format(i) for i in range(12)]) == {i: expected.format(i) for i in range(12)}
    # A single page doesn't show what repeats.
    assert _texts(spark, [page.format(0)]) == {0: expected.format(0) + "\nTell your friends"}


def test_a_notice_that_an_article_doesnt_mark_is_found_by_the_site(spark):
    page = "<article><h2>Summary</h2><p>Story {0}</p><div>Get our letter every week</div><p>Its end {0}</p></article>"
    whole = "Summary\nStory {0}\nGet our letter every week\nIts end {0}"
    assert _texts(spark, [page.format(i) for i in range(80)]) == {i: f"Summary\nStory {i}\nIts end {i}" for i in range(80)}
    # On a few pages the same words may be chance.
    assert _texts(spark, [page.format(i) for i in range(5)]) == {i: whole.format(i) for i in range(5)}


def test_copies_of_a_page_keep_their_text(spark):
    assert set(_texts(spark, ["<body><div>The same story</div></body>"] * 40).values()) == {"The same story"}


def test_pages_are_not_moved_to_their_site(spark):
    rows = spark.createDataFrame([(1, "https://d.example/", "<div>x</div>")], "page_id long, url string, html string")
    plan = main_texts(rows)._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
