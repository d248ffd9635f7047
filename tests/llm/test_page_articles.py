"""Articles of web pages, against pages whose article the test knows (all pages are made up for the tests)."""

import os
import re
import time
from html import unescape

from feedrank.llm import templates

PAGES = "page_id long, url string, html string, text string, _host string"


def articles(spark, data):
    table = spark.createDataFrame([(*row, "clash", "clash") for row in data], PAGES)
    return sorted((r.page_id, r.text) for r in templates.extract_articles(table).collect())


def test_text_that_repeats_inside_articles_stays(spark):
    page = ('<html><body><div class="a1">Call us today</div><div class="b1"><h2>Summary</h2><p>Story {0}<h2>Details</h2><p>More of {0}'
            '<p>The end</div><div class="c1">Since 1990</div></body></html>')
    bare = "<html><body><p>Our shop<h2>Story {0}</h2><p>Details<p>More of {0}<p>Since 1990</body></html>"
    data = [(i, "http://one/", page.format(i)) for i in range(12)] + [(20 + i, "http://two/", bare.format(i)) for i in range(12)]
    got = dict(articles(spark, data))
    assert all(got[i] == f"Summary\nStory {i}\nDetails\nMore of {i}\nThe end" for i in range(12))
    assert all(got[20 + i] == f"Story {i}\nDetails\nMore of {i}" for i in range(12))


def test_repeated_rows_and_empty_tables(spark):
    page = "<html><body><nav>Home</nav><article><p>Story {0}</article></body></html>"
    data = [(i, None if i % 2 else "http://one/", page.format(i)) for i in range(8)] * 2
    assert articles(spark, data) == sorted((i, f"Story {i}") for i in range(8) for _ in range(2))
    assert articles(spark, []) == []


def test_articles_equal_the_article_element_of_generated_pages(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")

    def plain(source):
        inner = re.search(r"<article>(.*?)</article>", source or "", re.S)
        parts = re.split(r"</?(?:h1|p|br)>", inner[1]) if inner else []
        return "\n".join(t for part in parts if (t := " ".join(unescape(re.sub(r"</?b>", "", part)).split())))

    pages = {r.page_id: plain(r.html) for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    assert {r.page_id: r.text for r in templates.page_articles(spark, data).collect()} == pages


def test_long_unclosed_markup_is_read_in_one_pass():
    for part in ("<a ", "<div>", "</nav><div>", '<p class="x ', "<!x ", "<a <b '", "< ", "<!--", "class = "):
        start = time.process_time()
        templates.blocks(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 10, part  # quadratic time would take hours
