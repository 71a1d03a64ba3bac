from __future__ import annotations

from starmart.llm.html_extraction import extract_main_text

SCHEMA = "page_id long, url string, html string, host string, text int"


def page(i, body, extra=""):
    return f"""<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t="<p>no</p>";</script></head>
<body><header><h2>Site {i}</h2></header><nav><ul><li><a href=/>Menu {i}</a></li></ul></nav>
<div class="cookie-notice">We use {i} cookies</div>{body}<div id="comments"><p>Reader {i}</p></div>
<aside>Side {i}</aside>{extra}<form>Ask {i}</form><footer>&copy; {i}</footer></body></html>"""


def texts(spark, rows):
    frame = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    return {r.page_id: (r.text, r.n_chars) for r in extract_main_text(frame).collect()}


def test_article_text_is_all_that_is_left(spark):
    body = ("<article><h1>Title  {0}</h1>\n<p><b>Bold&amp;bolder</b> and\n<i>more</i>&nbsp;{0}<p>Open paragraph &eacute;"
            "<br>next<ul><li>One<li>Two</ul><p class=lead>Last 1 &lt; 2</article>")
    expected = "Title {0}\nBold&bolder and more {0}\nOpen paragraph é next\nOne\nTwo\nLast 1 < 2"
    got = texts(spark, [(i, f"https://www.site.example/{i}", page(i, body.format(i))) for i in range(150)])
    assert got == {i: (expected.format(i), len(expected.format(i))) for i in range(150)}


def test_constant_parts_are_template_where_no_element_tells(spark):
    rows = [(i, "http://plain.example/a", f"<body><div>Welcome to the site</div><p>Story {i}</p><p>Shared end</p>"
                                          "<table><tr><td>All rights</td></tr></table></body>") for i in range(10)]
    assert texts(spark, rows) == {i: (f"Story {i}\nShared end", len(f"Story {i}\nShared end")) for i in range(10)}


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    rows = [(1, None, None), (2, "no address", ""), (3, "http://a.example", "only text &am"), (4, None, deep),
            (5, "http://b.example", "<article>cut off here &amp; <b>no"), (6, "http://b.example", "<script>x"),
            (7, "http://c.example", "<article>" + "<h2>a</h2><p>b</p>" * 3000 + "</article>")]
    got = {k: v[0] for k, v in texts(spark, rows + rows[4:5]).items()}
    assert got == {1: "", 2: "", 3: "only text &am", 4: "deep", 5: "cut off here & no", 6: "", 7: "\n".join("ab" * 3000)}
    assert texts(spark, []) == {}


def test_names_that_only_contain_a_listed_word_hide_nothing(spark):
    story = ("<article><h2 id='search'>The search</h2><p class='share-price'>It rose.</p>"
             "<section id='related-work'><p>Others</p></section><div class='ad'>Buy</div>"
             "<ul class='share-buttons'><li>Send</li></ul></article>")
    kept = "The search\nIt rose.\nOthers"
    pages = [f"<div class='page with-sidebar'>{story}</div>", f"<div class='menu'>{story}</div>",
             f"{story}<article class='teaser'>Read on</article><div class='comment-list'><article>I think</article></div>",
             f"<div class='site-footer'>About</div><main>{story}</main><aside><article>Aside</article></aside>"]
    got = texts(spark, [(i, f"http://h{i}.example", f"<body>{p}</body>") for i, p in enumerate(pages)])
    assert {i: t for i, (t, _) in got.items()} == dict.fromkeys(range(4), kept)
