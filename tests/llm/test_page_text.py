"""Main text of pages: what markup declares, and what the suffix array finds on sites that declare nothing."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakeshore.llm.page_text import RUN, extract_pages, main_text, page_texts, suffix_ranks, text_blocks


def text_of(page):
    return main_text(text_blocks(page), [])


def test_article_without_what_surrounds_it():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class='cookie-notice'>We use <b>cookies</b></div>
      <main><article><header><h1>Fish &amp; chips</h1></header><p>One<br>two &lt;p&gt; <i>thr</i>ee
      <p>Four<!-- <p>no --><script>var t = "</p>";</script><table><tr><td>a<td>b</table>
      <div class="comments"><div><p>First!</div><p>Second!</div><p>Five<form>Search <div>all</div></form>
      </article><aside>Also</aside></main><footer>&copy; us</footer></body></html>"""  # made up for the test
    assert text_of(page) == "Fish & chips\nOne two <p> three\nFour\na b\nFive"


def test_broken_pages():
    assert text_of("") == "" and text_of("plain &amp text") == "plain & text"
    assert text_of("<article><p>cut <b>off</b> in a ta<p clas") == "cut off in a ta"
    assert text_of("<article>a < b and </i> c</nav> <p>d") == "a < b and c\nd"
    assert text_of("<p>" + "x " * 200_000 + "<" * 1000).startswith("x x")


def test_suffix_ranks_follow_the_first_words():
    words = np.array(random.Random(1).choices(range(3), k=300), np.uint64)
    starts = [tuple(words[i : i + 8]) for i in range(300)]
    order = {start: rank for rank, start in enumerate(sorted(set(starts)))}
    assert suffix_ranks(words, 8).tolist() == [order[start] for start in starts]


def test_repeated_runs_are_removed_where_markup_says_nothing(spark):
    draw = random.Random(7)

    def words(count):
        return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(count))

    notice, site, body = words(12), "http://site.example/", [words(40) for _ in range(6)]
    rows = [(i, f"{site}{i}", f"<div>{notice} {i}</div><div>{b}</div>") for i, b in enumerate(body)]  # made up
    rows += [(10, f"{site}10", rows[0][2]), (11, "http://other.example/", rows[1][2]), (12, None, None), (12, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("place", F.lit("x"))
    found = [(r["page_id"], r["text"]) for r in extract_pages(pages.repartition(4)).collect()]
    want = [(i, f"{i}\n{b}") for i, b in enumerate(body)] + [(10, f"0\n{body[0]}"), (11, f"{notice} 1\n{body[1]}"), (12, ""), (12, "")]
    assert sorted(found) == sorted(want)
    assert len(notice.split()) > RUN


def test_sites_without_article_elements_keep_their_articles(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace(
        F.regexp_replace("html", "<(/?)(?:nav|footer|article)>", "<$1div>"), ' class="ad"', ""))
    declared = {r["page_id"]: r["text"].split() for r in page_texts(spark, f"{data_root}/sf0.01").collect()}
    kept = {r["page_id"]: r["text"].split() for r in extract_pages(plain).collect()}
    assert len(declared) == pages.count() and all(declared.values())
    of_article = sum(len(set(kept[i]) & set(words)) for i, words in declared.items())
    assert of_article > 0.95 * sum(len(set(words)) for words in declared.values())


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
