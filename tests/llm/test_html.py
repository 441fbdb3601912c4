from sensorflow.llm.html import extract_main_text, main_text, train_tree

LONG = "These sentences tell at some length what happened on that day and why it mattered to the people there."
PAGE = f"""<!doctype html><html><head><title>T</title><style>p {{x: "<p>"}}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and for all others who read it.</div>
<article><h2>A &amp; B</h2><p>{LONG}<p>Short.<script>var a = "<p>no</p>";</script>
<p>x&nbsp;&lt;y&gt;   &#233;&#x1F600;<br>next <b>bo</b>ld <a href="#">link</a></p>
<aside>{LONG}</aside><form><p>{LONG}</p></form></article>
<section id="comments"><p>{LONG}</p></section><footer><p>Imprint and everything else</p></footer></body></html>"""
TEXT = f"A & B {LONG} Short. x <y> é\U0001F600 next bold link"


def test_article_without_surroundings():
    assert main_text(PAGE, train_tree()) == TEXT


def test_page_without_telling_elements():
    menu = "".join(f"<div><a href='/{x}'>{x}</a></div>" for x in ("Home", "News", "About us"))
    page = f"{menu}<div>{LONG} {LONG}</div><div>{LONG}</div>{menu}"
    assert main_text(page, train_tree()) == f"{LONG} {LONG} {LONG}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, PAGE), (3, PAGE), (4, "<article><p>cut <b"), (5, "plain < text > here"),
            (6, "<article>" + f"<p>{LONG}</p>" * 3000), (7, "<div" * 20_000), (8, "<nav>" * 5000 + "x")]
    pages = spark.createDataFrame([(*r, "u", 5) for r in rows], "page_id long, html string, row string, text int")
    found = extract_main_text(pages)
    assert sorted(found.columns) == sorted(pages.columns)
    texts = {r.page_id: r.text for r in found.collect()}
    assert found.count() == len(rows)
    assert [texts[i] for i in (1, 2, 3, 4, 5, 8)] == ["", "", TEXT, "cut", "plain < text > here", ""]
    assert texts[6] == " ".join([LONG] * 3000)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_self_closing_drawings_and_telling_words_in_headings():
    page = ("<article><h2 class='share-price'>Share price</h2><svg/><p>The price rose by a tenth.</p>"
            "<h3 class='comments-title'>Comments</h3><svg viewBox='0 0'><text>icon</text></svg><p>It fell later.</p></article>")
    assert main_text(page, train_tree()) == "Share price The price rose by a tenth. It fell later."
