"""The main text of web pages.

A recurrent network reads all blocks of a page in both directions and decides for each
whether it belongs to the article. It sees the names of the elements around a block, a
hashed count of its words, its length and how much of it is a link; and, through its
memory, everything before and after it.

The network is fitted on pages from the table. Those that mark their article with an
``article`` or ``main`` element are read as they are. The prose of the sample is also
laid out anew, in page layouts drawn at random from the usual names of page areas, so that
the network knows menus, notices or comments by many names and in many places. At most
``SAMPLE_PAGES`` pages of up to ``LONGEST_TAUGHT`` characters are used for this; every
page is then read whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.blocks import Block, text_blocks
from logweave.llm.sequence_labeller import SequenceLabeller
from logweave.llm.words import slices, word_hashes
from logweave.sources.tables import load

SAMPLE_PAGES = 300
LONGEST_TAUGHT = 100_000
LAYOUTS = 1200
CHUNK_BLOCKS = 4096
NAME_SLOTS, TAG_SLOTS, WORD_SLOTS = 1024, 64, 64
WIDTH = NAME_SLOTS + TAG_SLOTS + WORD_SLOTS + 5

# Usual names of page areas, as element names, classes and ids.
ARTICLE_AREAS = ("article", "main", "post", "entry", "story", "article body", "post content", "entry content", "main content",
                 "content", "page content", "story body", "article text", "blog post", "post body", "text", "news article")
OTHER_AREAS = {
    "menu": ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "main menu", "site nav", "pagination", "nav links",
             "skip link", "toc", "topnav", "language switcher"),
    "header": ("header", "site header", "masthead", "banner", "top bar", "logo", "branding", "topbar", "page header"),
    "footer": ("footer", "site footer", "bottom", "copyright", "legal", "colophon", "credits", "imprint", "contentinfo"),
    "sidebar": ("aside", "sidebar", "side bar", "widget", "related", "recommended", "popular posts", "trending", "more stories", "rail",
                "right column", "complementary", "tag cloud", "related posts", "archive list", "author box"),
    "notice": ("notice", "cookie", "cookie banner", "consent", "alert", "gdpr", "popup", "modal", "newsletter", "subscribe", "paywall",
               "overlay", "cookie notice", "disclaimer", "warning", "toast", "dialog", "message bar"),
    "advert": ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "promotion", "ad slot", "adsense", "adbox",
               "partner offer", "commercial", "ad container"),
    "form": ("form", "search form", "search", "login", "contact form", "signup", "fieldset", "label", "button", "select option",
             "login form", "search box"),
    "comments": ("comments", "comment list", "comment", "comment body", "disqus thread", "replies", "respond", "discussion",
                 "reader comments", "comment content", "comments area", "comment text", "user comments", "comments section"),
    "share": ("share", "social", "share buttons", "social links", "sharing", "follow us", "share bar"),
}
# An article may have a header of its own.
_ELSEWHERE = frozenset(name for names in OTHER_AREAS.values() for name in names if " " not in name) - {"header"}
_BEFORE, _AFTER = ("menu", "header", "notice", "advert", "form", "sidebar", "share"), (
    "comments", "footer", "sidebar", "advert", "notice", "form", "menu", "share")
_NEUTRAL = ("container", "wrapper", "inner", "row", "col", "section", "page", "site", "block", "group", "body", "div", "div", "div", "layout", "box")


def _slot(word: str, slots: int) -> int:
    return crc32(word.encode()) % slots


def block_features(blocks: list[Block], known: dict) -> np.ndarray:
    """One row of WIDTH numbers for every block. ``known`` remembers the slots of names seen before."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    if not blocks:
        return out
    for row, block in zip(out, blocks):
        if block.names not in known:
            known[block.names] = [_slot(name, NAME_SLOTS) for name in block.names]
        if block.tag not in known:
            known[block.tag] = NAME_SLOTS + _slot(block.tag, TAG_SLOTS)
        row[known[block.names]] = 1
        row[known[block.tag]] = 1
    hashes, firsts = word_hashes(pa.array([b.text for b in blocks]))
    counts = np.diff(firsts)
    slots = np.repeat(np.arange(len(blocks)), counts) * WORD_SLOTS + ((hashes >> np.uint64(20)) % np.uint64(WORD_SLOTS)).astype(np.int64)
    bags = np.bincount(slots, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    out[:, NAME_SLOTS + TAG_SLOTS:-5] = bags / np.maximum(counts, 1)[:, None]
    length = np.array([len(b.text) for b in blocks])
    out[:, -5] = np.log1p(length) / 5
    out[:, -4] = np.array([b.linked for b in blocks]) / length
    out[:, -3] = [b.text[-1] in ".!?:\"'»”" for b in blocks]
    out[:, -2] = counts > 8
    out[:, -1] = 1
    return out


def is_marked_article(names: frozenset[str]) -> bool:
    """Whether a block lies in an article element and in no area of another kind."""
    return bool(names & {"article", "main"}) and not names & _ELSEWHERE


def _area(rng: np.random.Generator, names: tuple[str, ...]) -> set[str]:
    found = set(names[rng.integers(len(names))].split())
    if rng.random() < 0.4:
        found.add(_NEUTRAL[rng.integers(len(_NEUTRAL))])
    return found


def random_layout(rng: np.random.Generator, prose: list[str]) -> tuple[list[Block], list[int]]:
    """Blocks of an invented page and which of them are its article."""
    outer = {"html", "body"} | {_NEUTRAL[i] for i in rng.integers(0, len(_NEUTRAL), rng.integers(0, 4))}
    blocks, labels = [], []

    def text(short: bool) -> str:
        words = prose[rng.integers(len(prose))].split()
        return " ".join(words[:rng.integers(1, 7)] if short else words[:rng.integers(1, 200)])

    def other(kind: str, around: set[str]) -> None:
        names = around | _area(rng, OTHER_AREAS[kind])
        linked = kind in ("menu", "share") or rng.random() < 0.3
        if kind == "comments" and rng.random() < 0.3:
            names |= {("article", "content", "text", "body")[rng.integers(4)]}
        for _ in range(rng.integers(1, 8 if kind in ("menu", "comments", "sidebar", "footer") else 3)):
            tag = ("li", "p", "div", "h3", "span")[rng.integers(5)] if not linked else "li"
            words = text(linked or kind in ("form", "menu") or rng.random() < 0.3)
            blocks.append(Block(frozenset(names | {tag} | ({"ul"} if tag == "li" else set())), tag, words, len(words) if linked else 0))
            labels.append(0)

    for kind in rng.choice(_BEFORE, rng.integers(0, 5)):
        other(kind, outer)
    # Some pages do not name their article; others nest two names for it.
    inside = set(outer)
    for _ in range(rng.choice([0, 1, 1, 1, 2])):
        inside |= _area(rng, ARTICLE_AREAS)
    if rng.random() < 0.9:
        blocks.append(Block(frozenset(inside | {"h1"} | ({"header"} if inside > outer and rng.random() < 0.2 else set())), "h1", text(rng.random() < 0.5), 0))
        labels.append(1)
    for _ in range(rng.integers(1, 16)):
        tag = ("p", "p", "p", "p", "p", "p", "h2", "li", "blockquote", "div", "td", "pre", "figcaption")[rng.integers(13)]
        words = text(tag in ("h2", "li", "td") or rng.random() < 0.2)
        names = inside | {tag} | ({"ul"} if tag == "li" else {"table", "tr"} if tag == "td" else set())
        blocks.append(Block(frozenset(names), tag, words, min(len(words), int(rng.integers(0, 20))) if rng.random() < 0.2 else 0))
        labels.append(1)
        if rng.random() < 0.06:
            other(("advert", "sidebar", "share", "form", "notice")[rng.integers(5)], inside)
    for i, kind in enumerate(rng.choice(_AFTER, rng.integers(0, 5))):
        other(kind, inside if i == 0 and kind != "footer" and rng.random() < 0.4 else outer)
    return blocks, labels


def taught_labeller(pages: list[str]) -> SequenceLabeller:
    """Fit the network on ``pages``; the same pages give the same network."""
    read = [text_blocks(html) for html in sorted(pages)]
    prose = [b.text for blocks in read for b in blocks if not b.linked and len(b.text) > 20] or ["text"]
    rng, known = np.random.default_rng(0), {}
    taught = [(blocks, [int(is_marked_article(b.names)) for b in blocks]) for blocks in read
              if len(blocks) <= 200 and any(is_marked_article(b.names) for b in blocks)]
    taught += [random_layout(rng, prose) for _ in range(LAYOUTS)]
    labeller = SequenceLabeller(WIDTH)
    labeller.fit([block_features(b, known) for b, _ in taught], [np.array(y, np.float32) for _, y in taught])
    return labeller


def _teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = [html for batch in batches for html in batch.column("html").to_pylist()]
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(taught_labeller(pages))], pa.binary())], ["network"])


def fit_labeller(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> SequenceLabeller:
    """Fit the network on about ``sample_pages`` of ``pages`` (page_id, html), in one task."""
    usable = pages.where(F.char_length("html").between(1, LONGEST_TAUGHT))
    share = min(1.0, sample_pages / max(1, usable.count()))
    draw = F.pmod(F.xxhash64(F.lit("layout"), "page_id", "html"), F.lit(1_000_000))
    # About sample_pages rows of bounded length; the limit only guards against one page repeated very often.
    sample = usable.where(draw < int(share * 1_000_000)).select("html").distinct().limit(2 * sample_pages)
    fitted = sample.repartition(1).mapInArrow(_teach, "network binary").collect()
    return pickle.loads(fitted[0]["network"]) if fitted else taught_labeller([])


def article_blocks(labeller: SequenceLabeller, pages: list[list[Block]], known: dict) -> list[np.ndarray]:
    """For every page which of its blocks belong to the article."""
    flat = [b for blocks in pages for b in blocks]
    lengths = np.array([len(blocks) for blocks in pages], np.int64)
    if not flat:
        return [np.zeros(0, bool)] * len(pages)
    pre = np.concatenate([labeller.gate_inputs(block_features(flat[a:a + CHUNK_BLOCKS], known)) for a in range(0, len(flat), CHUNK_BLOCKS)])
    return np.split(labeller.label(pre, lengths) > 0, np.cumsum(lengths)[:-1])


def _extract(shared) -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, known = shared.value, {}
        for batch in slices(batches, "html"):
            pages = [text_blocks(html) for html in batch.column("html").to_pylist()]
            if len(known) > 100_000:
                known.clear()
            wanted = article_blocks(labeller, pages, known)
            texts = ["\n".join(b.text for b, w in zip(blocks, flags) if w) for blocks, flags in zip(pages, wanted)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([len(b) for b in pages], pa.int64()), pa.array([int(w.sum()) for w in wanted], pa.int64())],
                ["page_id", "url", "text", "n_chars", "n_blocks", "n_article_blocks"])
    return extract


def extract_text(pages: DataFrame, labeller: SequenceLabeller | None = None) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html; others are ignored).

    Returns page_id, url, text (its blocks joined by line ends), n_chars, n_blocks (all
    blocks of the page) and n_article_blocks. A null or empty page, or one without an
    article, has the text "". Repeated rows have equal results.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    shared = pages.sparkSession.sparkContext.broadcast(labeller or fit_labeller(pages))
    return pages.mapInArrow(_extract(shared), "page_id long, url string, text string, n_chars long, n_blocks long, n_article_blocks long")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of the whole pages table."""
    return extract_text(load(spark, data_dir, "pages", ["page_id", "url", "html"]))
