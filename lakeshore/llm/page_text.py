"""Main text of web pages, without what a site repeats on its pages.

Markup tells much: menus, footers, forms, scripts and boxes named as adverts or
comments are not the article, and ``article`` and ``main`` elements are. What
lies in neither is open. It is settled by what the host's other pages say:

1. The words outside articles, of all pages of a host, form one stream. Its
   suffix array, to a depth of RUN words, puts equal runs of words side by
   side, and those of two distinct pages are boilerplate. Longer runs are
   covered by runs that overlap. Tasks build the arrays of the pages they
   read; equal runs of different tasks then meet by hash.
2. Covered words are taken out of open text, also in other places than where
   the site marks them, and the words that only this page has stay.

Texts are only shuffled if the table of repeated places is too large to be
sent to all workers.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tokens import hash_words, mix
from lakeshore.session import new_workspace
from lakeshore.sources.tables import read_input

#: Words of a run that two pages must share for it to count as repeated.
RUN = 8
#: Pages whose suffix array is built at once.
BLOCK_PAGES = 1024

#: Comments, elements whose content is never text, other declarations, and tags. What isn't closed reaches to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|iframe|select|svg|object)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[/a-z][^>]*\Z", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Elements that stay within a line of text; line breaks and table cells part words only.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
_SPACES = frozenset(("br", "td", "th"))
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form menu dialog button".split())
#: Words in the class, id or role of a box that isn't part of the article.
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus menu modal nav "
    "navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split())

#: Where text lies.
ARTICLE, OPEN, ASIDE = "article", "open", "aside"


def _region(name: str, attributes: str, within: str) -> str:
    """Where the text of an element lies, given that of the element around it."""
    if within == ASIDE:
        return ASIDE
    if name in _ASIDE or name == "header" and within != ARTICLE:
        return ASIDE
    if attributes:
        names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower()
        if name not in ("body", "html") and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
            return ASIDE
        if _HIDDEN.search(attributes):
            return ASIDE
        if names == "main":
            return ARTICLE
    return ARTICLE if name in _ARTICLE else within


def text_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of text of a page in order, as (region, text); white space is one space and entities are decoded.

    Elements that aren't closed end with the element around them.
    """
    blocks, parts, opened, end = [], [], [], 0

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((opened[-1][2] if opened else OPEN, text))
        parts.clear()

    for found in _MARKUP.finditer(page):
        parts.append(page[end : found.start()])
        end = found.end()
        name = (found[3] or "").lower()
        if not name or name in _INLINE and not found[4]:
            continue
        if name in _SPACES:
            parts.append(" ")
        elif name not in _INLINE:
            finish()
        if name in _EMPTY:
            continue
        if not found[2]:
            within = opened[-1][2] if opened else OPEN
            region = _region(name, found[4], within)
            if region != within:
                if name in _INLINE:
                    finish()
                opened.append([name, 1, region])
            elif opened and opened[-1][0] == name:
                opened[-1][1] += 1
        else:
            at = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            if at is not None:
                finish()
                del opened[at + 1 :]
                opened[at][1] -= 1
                if not opened[at][1]:
                    opened.pop()
    parts.append(page[end:])
    finish()
    return blocks


def settled(blocks: list[tuple[str, str]]) -> bool:
    """Whether markup alone tells the main text: the page has an article, or nothing is open."""
    regions = {region for region, _ in blocks}
    return ARTICLE in regions or OPEN not in regions


def suffix_ranks(words: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` words (a power of two); equal starts have equal ranks.

    Each step sorts by twice as many words, from the ranks of the step before.
    """
    ranks, step = np.unique(words, return_inverse=True)[1].astype(np.uint64), 1
    while step < depth:
        next_ = np.zeros_like(ranks)
        next_[:-step] = ranks[step:] + np.uint64(1)
        ranks = np.unique(ranks << np.uint64(32) | next_, return_inverse=True)[1].astype(np.uint64)
        step *= 2
    return ranks


def _checksum(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def host_runs(pages: list[tuple[str, str]]) -> tuple[np.ndarray, ...]:
    """Runs of RUN words in pages given as (host, text): (run, page, place), in the order of the suffix array.

    ``run`` is a hash of the host and the words; ``page`` and ``place`` tell
    where it starts.
    """
    data = [text.encode() for _, text in pages]
    words = hash_words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]), lower=False)
    owner = words.rows()
    hosts = np.array([_checksum(host) for host, _ in pages], np.int64).view(np.uint64)
    stream = mix(words.hashes + hosts[owner])
    whole = np.flatnonzero(owner[: 1 - RUN] == owner[RUN - 1 :])  # runs never reach into the next page
    ranks = suffix_ranks(stream, RUN)[whole]
    order = np.argsort(ranks, kind="stable")
    ranks, starts = ranks[order], whole[order]
    first = np.flatnonzero(np.diff(ranks, prepend=~ranks[:1]))
    runs = np.zeros(len(first), np.uint64)
    for i in range(RUN):
        runs = mix(runs + stream[starts[first] + i] + np.uint64(i))
    runs = np.repeat(runs, np.diff(np.append(first, len(ranks)))).view(np.int64)
    return runs, owner[starts], starts - words.bounds[owner[starts]]


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words outside articles: (run, low, high, page, place).

    ``low`` and ``high`` are the least and greatest checksum of the texts that
    have the run. A page with open text has a row for every place; for all
    other pages of a block, a run has one row.
    """
    rows = _rows(batches)
    while block := list(islice(rows, BLOCK_PAGES)):
        parsed = [text_blocks(page or "") for _, _, page in block]
        texts = ["\n".join(text for region, text in blocks if region != ARTICLE) for blocks in parsed]
        hosts = [(url or "").split("//", 1)[-1].split("/", 1)[0].lower() for _, url, _ in block]
        runs, owner, place = host_runs(list(zip(hosts, texts)))
        if not len(runs):
            continue
        checks = np.array([_checksum(text) for text in texts], np.int64)[owner]
        first = np.flatnonzero(np.diff(runs, prepend=~runs[:1]))
        open_ = np.flatnonzero(np.array([not settled(blocks) for blocks in parsed])[owner])
        keys = np.array([key for key, _, _ in block], np.int64)[owner[open_]]
        yield pa.record_batch({
            "run": np.concatenate([runs[first], runs[open_]]),
            "low": np.concatenate([np.minimum.reduceat(checks, first), checks[open_]]),
            "high": np.concatenate([np.maximum.reduceat(checks, first), checks[open_]]),
            "page": pa.array([None] * len(first) + keys.tolist(), pa.int64()),
            "place": pa.array([None] * len(first) + place[open_].tolist(), pa.int32()),
        })


def main_text(blocks: list[tuple[str, str]], repeated: list[int]) -> str:
    """The article's blocks, or the open ones without the runs of words that start at the places ``repeated``."""
    if settled(blocks):
        return "\n".join(text for region, text in blocks if region == ARTICLE)
    covered = {place + i for place in repeated for i in range(RUN)}
    kept, place = [], 0
    for region, text in blocks:
        words = text.split(" ")
        if region == OPEN:
            kept.append(" ".join(word for i, word in enumerate(words, place) if i not in covered))
        place += len(words)
    return "\n".join(filter(None, kept))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    while block := list(islice(rows, BLOCK_PAGES)):
        texts = [main_text(text_blocks(page or ""), repeated or []) for _, _, page, repeated in block]
        yield pa.record_batch({
            "page_id": pa.array([row[0] for row in block], pa.int64()), "url": pa.array([row[1] for row in block], pa.string()),
            "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(text) for text in texts], pa.int64())})


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of each page: (page_id, url, text, n_chars).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    looked at. Blocks such as paragraphs and headings are parted by a line feed.
    A null or empty page has an empty text. Repeated rows are extracted each;
    pages that differ in nothing but their article, or in nothing at all, don't
    show that a text is repeated. Pages without a url count as one host.
    """
    spark, folder = pages.sparkSession, new_workspace(pages.sparkSession, "page-text")
    rows = pages.select(F.xxhash64("url", "html").alias("page"), "page_id", "url", "html")
    rows.select("page", "url", "html").mapInArrow(
        _find_runs, "run long, low long, high long, page long, place int").write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    repeated = runs.groupBy("run").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    runs.filter("page IS NOT NULL").join(repeated.select("run"), "run").groupBy("page").agg(
        F.collect_set("place").alias("repeated")).write.parquet(f"{folder}/repeated")
    places = spark.read.parquet(f"{folder}/repeated")
    return rows.join(places, "page", "left").select("page_id", "url", "html", "repeated").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_pages(read_input(spark, sf_dir, "pages"))
