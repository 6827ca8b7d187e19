"""Main text of made-up pages."""

import time

from pyspark.sql import functions as F

from pluvio.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p><p>no";</script></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">News of the day</a></li></ul></nav>
<div class="ad">Buy many fine things now</div>{open}<h1>The &amp; title</h1><p>First   <b>bold</b>&nbsp;words
 of the text {n}.<br>next line<p>Second &lt;tag&gt; paragraph.</p><div class="ad-box">An advert inside</div>
<p>Last words.</p><section id="comments"><p>I like this very much</p></section>{close}
<aside>Read also these other pages</aside><form>Your name <input></form><footer>&copy; someone, all rights</footer>"""
WANT = "The & title\n\nFirst bold words of the text {n}. next line\n\nSecond <tag> paragraph.\n\nLast words."


def test_articles_without_the_rest(spark):
    marked = [(i, PAGE.format(open="<article>", close="</article>", n=i)) for i in range(40)]
    pages = spark.createDataFrame(marked, "page_id long, html string")
    weights = page_text.fit(pages)
    got = pages.select("page_id", page_text.main_text(F.col("html"), weights).alias("t")).collect()
    assert [r.t for r in sorted(got)] == [WANT.format(n=i) for i in range(40)]
    assert page_text.extract(PAGE.format(open="<div>", close="</div>", n=1), weights) == WANT.format(n=1)


def test_a_long_box_inside_an_article():
    lead, rest = "lead " * 40, "rest " * 300
    for box in ('<div class="ad">%s</div>', "<aside><p>%s</p></aside>", "<form>%s</form>", '<section id="comments"><p>%s</p></section>'):
        for first, last in ((lead, rest), (rest, lead)):
            page = f"<nav>Home</nav><article><p>{first}</p>{box % ('buy <b>this</b> ' * 500)}<p>{last}</p></article><footer>end</footer>"
            assert page_text.extract(page, {}) == f"{first.strip()}\n\n{last.strip()}"


def test_odd_pages(spark):
    assert page_text.fit(spark.createDataFrame([], "page_id long, html string")) == {}
    odd = {None: "", "": "", "<br><p>": "", "plain text": "plain text", "<p>a < b</p>": "a < b", "<p title='x>y'>z": "z"}
    for page, want in odd.items():
        assert page_text.extract(page, {}) == want, page
    assert len(page_text.extract("<p>" + "word " * 500_000 + "</p>" + "<i>" * 1000, {})) == 2_499_999


def test_wrappers_that_mention_something_else():
    line = "A line that is long enough to outweigh the tags beside it"
    story = "<p>" + "word " * 80 + "</p>"
    inner = f'<div class="ad">buy now</div>{story}<figure><img src="x"><figcaption>{line}</figcaption></figure>'
    comments = f'<div class="comments"><article class="comment">{story * 3}</article></div>'
    want = "word " * 79 + "word\n\n" + line
    for wrapper in ('<div class="content has-sidebar">', '<div id="nav-wrapper">', '<div class="widget page">', '<form id="form1">', '<div class="with_ads">'):
        page = f"<nav>Home</nav>{wrapper}<h1>{line}</h1>{inner}</{wrapper[1:5].strip()}>"
        assert page_text.extract(page, {}) == f"{line}\n\n{want}", wrapper
    assert page_text.extract(f'<div class="share"><article>{inner}</article></div>{comments}', {}) == want


def test_odd_pages_take_linear_time():
    def seconds(page):
        begin = time.process_time()
        page_text.extract(page, {})
        return time.process_time() - begin

    for part in ("<a href=x ", "<font>a ", "<script ", "<p><b>a ", '<a "'):
        assert seconds(part * 40_000) < 10, part
