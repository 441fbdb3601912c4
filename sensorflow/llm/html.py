"""Main text of web pages: flat text blocks judged by a small decision tree.

A page is cut into blocks at block-level tags. Each block is described by its number of
words and its share of linked words, those of the blocks before and after it, and whether
it stands in an element that pages use for content or for something else. A decision tree
trained on the labelled table below tells text from boilerplate (after Kohlschuetter et
al., "Boilerplate detection using shallow text features", 2010).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import add_columns, load

# Elements whose content is no text of the page.
_SKIPPED = "script|style|noscript|template|title|textarea|select|iframe|object|svg|canvas|button"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({_SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""", re.S | re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i img ins kbd mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr".split())
_NESTED = frozenset("article aside dialog div footer form header li main menu nav ol section table td th tr ul".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CONTENT_TAGS = frozenset(("article", "main"))
_OTHER_TAGS = frozenset(("nav", "menu", "footer", "aside", "form", "dialog"))
# Parts of class names, ids and roles that mark something other than the article.
_OTHER_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo recommended related replies search share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split())

# Parts that say nothing about what a heading stands over.
_NEUTRAL_NAMES = frozenset("area block box count head header heading label list section text title".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

CONTENT, NEITHER, OTHER = 1, 0, -1


@dataclass
class Block:
    """Consecutive text without a block-level tag in it."""
    place: int
    pieces: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    links: float = 0.0


def _clean(pieces: list[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def _place_of(tag: str, attributes: str, outer: int) -> int:
    """What an element holds, given what its parent holds: nothing in boilerplate is content."""
    if outer == OTHER or tag in _OTHER_TAGS or tag == "header" and outer != CONTENT:
        return OTHER
    for found in _NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            parts = re.split(r"[-_]+", name)
            if outer == CONTENT and tag in _HEADINGS and not _OTHER_NAMES.union(_NEUTRAL_NAMES).issuperset(parts):
                continue  # the article's own heading, such as one about a share price
            if parts[0] not in ("has", "with", "no") and not _OTHER_NAMES.isdisjoint(parts):
                return OTHER
    return CONTENT if tag in _CONTENT_TAGS else outer


def text_blocks(page: str) -> list[Block]:
    """The non-empty blocks of a page in order; tags may be unclosed, misnested or cut off."""
    blocks, open_tags, linked, at = [Block(NEITHER)], [("", NEITHER)], False, 0

    def add(text: str) -> None:
        blocks[-1].pieces.append(text)
        if linked:
            blocks[-1].linked.append(text)

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "a":
            linked = not tag[2]
        elif name == "br":
            add(" ")
        elif name not in _INLINE:
            linked = False
            place = open_tags[-1][1] if tag[2] else _place_of(name, tag[4], open_tags[-1][1])
            if name in _NESTED:
                if not tag[2]:
                    open_tags.append((name, place))
                elif any(name == x for x, _ in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
                place = open_tags[-1][1]
            blocks.append(Block(place))
    add(page[at:])
    out = []
    for block in blocks:
        block.text = _clean(block.pieces)
        if block.text:
            block.words = block.text.count(" ") + 1
            block.links = min(1.0, len("".join(block.linked).split()) / block.words)
            out.append(block)
    return out


FEATURES = ("place", "words", "links", "words before", "links before", "words after", "links after")


def features(blocks: list) -> np.ndarray:
    """One row per block with ``place``, ``words`` and ``links``; the page's ends count as empty."""
    own = np.array([[b.place, b.words, b.links] for b in blocks], dtype=float).reshape(-1, 3)
    padded = np.pad(own[:, 1:], ((1, 1), (0, 0)))
    return np.hstack([own, padded[:-2], padded[2:]])


# Small labelled table: pages as rows of blocks. Each block has its place (1: in an element
# for content, -1: in one for something else, 0: neither), words, share of linked words, and
# whether it belongs to the main text.
LABELLED_PAGES = (
    # menu, advert, article with short and long paragraphs, footer
    ((-1, 1, 1.0, 0), (-1, 2, 1.0, 0), (-1, 9, 0.0, 0), (1, 11, 0.0, 1), (1, 95, 0.0, 1), (1, 1, 0.0, 1),
     (1, 2, 0.0, 1), (1, 240, 0.02, 1), (-1, 14, 0.0, 0)),
    # article with linked words and one linked paragraph, then long reader comments
    ((-1, 3, 0.7, 0), (1, 6, 0.0, 1), (1, 60, 0.1, 1), (1, 12, 0.5, 1), (1, 3, 1.0, 1), (1, 75, 0.0, 1),
     (-1, 48, 0.0, 0), (-1, 110, 0.0, 0), (-1, 5, 0.0, 0), (-1, 30, 0.2, 0)),
    # one short paragraph only
    ((-1, 1, 1.0, 0), (-1, 1, 1.0, 0), (1, 1, 0.0, 1), (-1, 6, 0.3, 0)),
    # plain page without telling elements: links, headline, paragraphs, imprint
    ((0, 1, 1.0, 0), (0, 1, 1.0, 0), (0, 2, 1.0, 0), (0, 3, 1.0, 0), (0, 8, 0.0, 1), (0, 70, 0.0, 1),
     (0, 55, 0.04, 1), (0, 12, 0.0, 1), (0, 90, 0.0, 1), (0, 4, 1.0, 0), (0, 5, 1.0, 0), (0, 7, 0.6, 0)),
    # the same with short paragraphs between long ones and a sentence full of links
    ((0, 2, 1.0, 0), (0, 2, 1.0, 0), (0, 9, 0.0, 1), (0, 44, 0.0, 1), (0, 3, 0.0, 1), (0, 38, 0.1, 1),
     (0, 26, 0.3, 1), (0, 61, 0.0, 1), (0, 3, 1.0, 0), (0, 2, 1.0, 0), (0, 6, 0.5, 0)),
    # long menus and a list of linked headlines
    ((0, 6, 1.0, 0), (0, 9, 1.0, 0), (0, 14, 1.0, 0), (0, 11, 0.9, 0), (0, 20, 0.8, 0), (-1, 25, 0.6, 0),
     (0, 33, 0.0, 1), (0, 18, 0.0, 1), (0, 12, 1.0, 0)),
    # text alone
    ((0, 5, 0.0, 1), (0, 1, 0.0, 1), (0, 20, 0.0, 1)), ((0, 3, 0.0, 1),), ((0, 80, 0.0, 1),),
)


def grow_tree(rows: np.ndarray, keep: np.ndarray, depth: int = 4):
    """A tree as (feature, threshold, at most, above); leaves are True for main text.

    Splits lower the Gini impurity most; of equal ones, the first feature and threshold.
    """
    share = keep.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(keep) - 1e-9, None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            cost = sum(len(part) * part.mean() * (1 - part.mean()) for part in (keep[low], keep[~low]))
            if cost < best[0] - 1e-12:
                best = (cost, feature, threshold)
    _, feature, threshold = best
    if feature is None:
        return bool(share >= 0.5)
    low = rows[:, feature] <= threshold
    return (feature, float(threshold), grow_tree(rows[low], keep[low], depth - 1),
            grow_tree(rows[~low], keep[~low], depth - 1))


def train_tree(pages=LABELLED_PAGES):
    """The tree that the labelled pages give."""
    rows = np.vstack([features([Block(place, words=w, links=x) for place, w, x, _ in page]) for page in pages])
    return grow_tree(rows, np.array([keep for page in pages for *_, keep in page], dtype=float))


def is_text(tree, row) -> bool:
    """The leaf that one row of features reaches."""
    while not isinstance(tree, bool):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(page: str | None, tree) -> str:
    """All blocks of the main text, joined by one space; empty for null and pages without any."""
    blocks = text_blocks(page or "")
    return " ".join(b.text for b, row in zip(blocks, features(blocks).tolist()) if is_text(tree, row))


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of ``pages`` (default: all) plus ``text``, the main text of ``html``.

    Character references are decoded and white space in a block becomes one space. A null,
    empty or text-free page gives an empty text. Repeated rows stay repeated; a column
    named ``text`` is replaced.
    """
    tree = train_tree()

    def compute(batch: pa.RecordBatch) -> dict:
        return {"text": pa.array([main_text(x, tree) for x in batch["html"].to_pylist()], pa.string())}

    return add_columns(pages, compute, "text string", {"html": "string"}, pages.columns if keep is None else keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` with its length."""
    found = extract_main_text(load(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
