"""Main text of web pages by the best-scoring contiguous region.

A page is a sequence of tags and runs of words.  Words score by the element
they stand in, mostly positive, and tags score negative; one linear scan finds
the contiguous region with the highest sum.  The weights are log odds counted on
pages that mark their article with an ``article`` or ``main`` element.  Elements
inside the region that are no part of an article, such as adverts or reader
comments, are left out.

At most ``LABELLED`` marked pages are read for the weights, picked by a hash of
their id; every page is extracted whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.tables import read_table

LABELLED = 3000
WORDS, TAGS = "words in ", "tag "
PRIOR = {WORDS: 1.0, TAGS: -1.0}

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|noscript|template|textarea|select|svg|iframe|object)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'"<>])*)>
    |</?[a-z!?][^<>]*>
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_NEVER = frozenset("nav aside footer form menu dialog button head".split())
_MARKED = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_COMMENTS = frozenset("comment comments disqus".split())
# Such a word tells what stands beside an element, as in "has-sidebar".
_BESIDE = re.compile(r"\b(?:has|with|no|without)[-_][\w-]+", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _marks(attributes: str) -> frozenset[str]:
    """The words of a class, id or role that name something beside the article."""
    named = _BESIDE.sub("", " ".join("".join(m) for m in _NAMED.findall(attributes)))
    return _MARKED.intersection(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))


class _Box:
    """An element that is left out, unless it turns out to hold the article."""

    def __init__(self, outer: _Box | None, certain: bool, comments: bool) -> None:
        self.outer, self.certain, self.comments = outer, certain, comments
        self.words, self.holds_article, self.holds_title = 0, False, False

    def settle(self, words: int) -> None:
        """Decide, once all ``words`` of the page are counted and the outer box is settled."""
        most = 2 * self.words >= words and (self.holds_title or not self.comments)
        wraps = not self.certain and (self.holds_article or most)
        self.excluded = not wraps or (self.outer is not None and self.outer.excluded)


def read_page(page: str) -> list[tuple[str, str, bool, bool]]:
    """The parts of a page in order: key of its weight, text (none for tags),
    whether an element excludes it, and whether it lies in a marked article.

    An element is excluded by its name or by its class, id or role.  One that holds the
    article or most words of the page is a wrapper, whatever its class says.
    """
    parts: list[tuple[str, str, _Box | None, bool]] = []
    boxes: list[_Box] = []
    stack: list[tuple[str, str, _Box | None, bool]] = [("", "", None, False)]
    opened: Counter = Counter()
    for m in _TOKEN.finditer(page):
        _, block, box, inside = stack[-1]
        if m["text"]:
            if not m["text"].isspace():
                parts.append((WORDS + block, m["text"], box, inside))
                if box:
                    box.words += len(m["text"].split())
        elif m["name"]:
            name = m["name"].lower()
            parts.append((TAGS + name, "", box, inside))
            if not m["close"]:
                if name == "p" and stack[-1][0] in ("p", *_INLINE):
                    while stack[-1][0] in ("p", *_INLINE):
                        opened[stack.pop()[0]] -= 1
                if name in _VOID or m["rest"].endswith("/"):
                    continue
                _, block, box, inside = stack[-1]
                if box:
                    box.holds_article |= name in ("article", "main") and not box.comments
                    box.holds_title |= name == "h1"
                never = name in _NEVER or (name == "header" and not inside)
                marks = frozenset() if never or name in ("html", "body", "article", "main") else _marks(m["rest"])
                if never or marks:
                    box = _Box(box, inside or (never and name != "form"), not marks.isdisjoint(_COMMENTS))
                    boxes.append(box)
                stack.append((name, name if name not in _INLINE or name == "a" else block, box, inside or name in ("article", "main")))
                opened[name] += 1
            elif opened[name] > 0:
                while True:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
    for box in reversed(boxes):
        if box.outer:
            box.outer.words += box.words
            box.outer.holds_article |= box.holds_article
            box.outer.holds_title |= box.holds_title
    words = sum(len(text.split()) for _, text, _, _ in parts if text)
    for box in boxes:
        box.settle(words)
    return [(key, text, box is not None and box.excluded, inside) for key, text, box, inside in parts]


def extract(page: str | None, weights: dict[str, float]) -> str:
    """The main text: blocks joined by two line feeds, white space within a block
    turned into single spaces.  Null and empty pages, and pages of tags only, give
    an empty text."""
    parts = read_page(page or "")
    best, low, low_at, total, region = 0.0, 0.0, 0, 0.0, (0, 0)
    for i, (key, text, excluded, _) in enumerate(parts):
        weight = weights.get(key, PRIOR[WORDS if text else TAGS])
        # What an element excludes costs no more than its opening tag, however long it is.
        total += 0.0 if excluded else weight * (len(text.split()) if text else 1)
        if total - low > best:
            best, region = total - low, (low_at, i + 1)
        if total < low:
            low, low_at = total, i + 1
    blocks = [""]
    for key, text, excluded, _ in parts[slice(*region)]:
        if text and not excluded:
            blocks[-1] += text
        elif not text and key[len(TAGS) :] not in _INLINE:
            blocks.append("")
        elif key == TAGS + "br":
            blocks[-1] += " "
    tidy = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in tidy if b)


def fit(pages: DataFrame, most: int = LABELLED) -> dict[str, float]:
    """Weights of words by element and of tags, from pages (``page_id``, ``html``) that
    mark their article.  Tags never score above zero."""
    marked = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    size = marked.count()
    draw = F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) / 1e6

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for page in batch.html:
                for key, text, _, inside in read_page(page):
                    seen[key, inside] += len(text.split()) if text else 1
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["key", "inside", "n"])

    counts = marked.where(draw * F.lit(size) < most).mapInPandas(count, "key string, inside boolean, n long")
    sides = [F.sum(F.when(F.col("inside") == side, F.col("n")).otherwise(0)).alias(name) for side, name in ((True, "own"), (False, "other"))]
    common = counts.groupBy("key").agg(*sides).where("own + other >= 20")
    weights = {}
    for key, own, other in common.collect():
        odds = float(np.clip(np.log((own + 0.5) / (other + 0.5)), -3, 3))
        weights[key] = odds if key.startswith(WORDS) else min(-0.1, odds / 3)
    return {k: w for k, w in weights.items() if k not in (TAGS + "article", TAGS + "main")}


def main_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of a string column of HTML."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p, weights) for p in pages], dtype=object)

    return texts(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text(F.col("html"), fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
