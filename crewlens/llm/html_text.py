"""Extract the main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence: words score positive, tags negative, and the
contiguous region with the highest sum shows where the content is.  The text is
then taken from the whole article or container around this region, so headlines,
short lists and tables at its edges stay.  The weights come from
pages that label themselves: where an ``article`` element marks the content, the
tags inside and outside of it are counted.  Menus, forms and other boilerplate
elements score nothing and never become text; elements that only have a name like
one score less.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from crewlens.llm.common import bounded_sample, slices

#: Elements whose content is no text at all.
RAW = frozenset("script style title template iframe noembed noframes xmp textarea svg math object".split())
#: Elements that hold menus, notices, forms and the like.
BOILERPLATE = frozenset("nav footer aside form noscript button select menu dialog label fieldset".split())
#: Words in class, id or role attributes that hint at the same; layouts use them for content, too.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices overlay "
    "popup promo promoted related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget complementary contentinfo search".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul "
    "caption".split())
#: Those of the names that the head of an article has, too.
HEAD_NAMES = frozenset("banner header masthead".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that mark the content of a page by themselves; no region crosses their edges.
CONTENT = frozenset(("article", "main"))

#: Elements that hold a part of a page rather than a part of a text.
CONTAINERS = frozenset("center div section td".split())

#: A word's score, that of a word in an element named like boilerplate, and the strongest penalty for a tag.
WORD, FAINT_WORD, HEAVIEST = 1.0, 0.25, -4.0
_EDGE = -1e9

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+)>")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.IGNORECASE) for name in RAW}


@dataclass(slots=True)
class Element:
    """An element of a page.

    ``hidden`` tells boilerplate, ``faint`` counts names like boilerplate, its own
    included, and ``apart`` tells that its own name sets it apart even within an article.
    """

    name: str
    parent: Element | None
    hidden: bool = False
    faint: int = 0
    labelled: bool = False
    holds_content: bool = False
    apart: bool = False


class Piece(NamedTuple):
    """A text or a tag of a page and the element it belongs to; ``name`` is empty for texts."""

    name: str
    text: str
    element: Element


def _boilerplate_names(name: str, attributes: str) -> frozenset[str]:
    if not attributes or name in ("html", "body") or name in CONTENT and "comment" not in attributes.lower():
        return frozenset()
    words = " ".join(["".join(m) for m in _NAMES.findall(attributes)]).lower()
    return BOILERPLATE_NAMES.intersection(re.split(r"[^a-z]+", words)) if words else frozenset()


def _opened(name: str, attributes: str, parent: Element) -> Element:
    names = _boilerplate_names(name, attributes)
    element = Element(name, parent, name in BOILERPLATE or name == "header" and not parent.labelled,
                      bool(names), parent.labelled or name in CONTENT, apart=not names <= HEAD_NAMES)
    if name in CONTENT:
        above = parent
        while above and not above.holds_content:
            above.holds_content = True
            above = above.parent
    return element


def _settle(elements: list[Element]) -> None:
    """Pass the flags on to inner elements, once it is known which elements hold the content."""
    in_article = {id(None): False}
    for e in elements:  # outer elements come first
        above = e.parent
        within = in_article[id(above)]
        in_article[id(e)] = within or e.name == "article"
        if e.holds_content and not within:
            e.hidden, e.faint = False, e.hidden and e.name != "form"  # a form may span the whole page
        if above:
            e.hidden, e.faint = e.hidden or above.hidden, e.faint + above.faint


def pieces(page: str) -> list[Piece]:
    """The texts and tags of a page in order; comments, scripts and styles are left out."""
    found: list[Piece] = []
    page_itself = Element("", None)
    elements, stack = [page_itself], [page_itself]  # all, and the open ones
    open_names: Counter[str] = Counter()
    at, length = 0, len(page)
    while at < length:
        begin = page.find("<", at)
        if begin < 0:
            begin = length
        if begin > at:
            found.append(Piece("", page[at:begin], stack[-1]))
        if begin == length:
            break
        if page.startswith("<!--", begin):
            end = page.find("-->", begin + 4)
            at = end + 3 if end >= 0 else length
            continue
        tag = _TAG.match(page, begin)
        if not tag:
            if page[begin + 1:begin + 2] in ("!", "?", "/") or page[begin + 1:begin + 2].isalpha():
                end = page.find(">", begin)
                at = end + 1 if end >= 0 else length
            else:  # a plain sign in the text
                found.append(Piece("", "<", stack[-1]))
                at = begin + 1
            continue
        at = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if closing:  # a tag belongs to its own element
            found.append(Piece(name, "", stack[-1]))
            while open_names[name]:
                open_names[stack[-1].name] -= 1
                if stack.pop().name == name:
                    break
            continue
        if name in ("p", "li") and stack[-1].name == name:
            open_names[stack.pop().name] -= 1  # these end where the next one begins
        if name in RAW and not attributes.endswith("/"):
            end = _RAW_END[name].search(page, at)
            at = end.start() if end else length
        elif name not in RAW and name not in VOID:
            stack.append(_opened(name, attributes, stack[-1]))
            elements.append(stack[-1])
            open_names[name] += 1
        found.append(Piece(name, "", stack[-1]))
    _settle(elements)
    return found


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Tag penalties from pages that mark their content: log odds of standing inside it."""
    inside, outside = Counter(), Counter()
    for page in pages:
        found = pieces(page)
        if any(p.element.labelled for p in found):
            for p in found:
                if p.name and not p.element.hidden and not p.element.faint:
                    (inside if p.element.labelled else outside)[p.name] += 1
    weights = {}
    for name in inside.keys() | outside.keys():
        odds = math.log((inside[name] + 0.5) / (outside[name] + 0.5))
        weights[name] = max(HEAVIEST, min(odds - 1.0, -0.1))
    return weights


def _outwards(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _widened(found: list[Piece], region: tuple[int, int]) -> list[Piece]:
    """The pieces of a region and of the article, main element or else container around it.

    A container needs most of the region's words; without one the region stays as
    it is.  Elements in it that are named like comments, adverts and the like are
    left out unless they hold most of the region's words themselves.
    """
    elements = list({id(p.element): p.element for p in found}.values())  # outer ones first
    words: Counter[int] = Counter()
    for piece in found[slice(*region)]:
        if not piece.name and not piece.element.hidden:
            words[id(piece.element)] += len(piece.text.split())
    total = words.total()
    for e in reversed(elements):
        words[id(e.parent)] += words[id(e)]

    def most(e: Element) -> bool:
        return 2 * words[id(e)] > total

    middle = next((e for e in reversed(elements) if most(e)), None)  # the innermost: the others are around it
    around = list(_outwards(middle))
    marked = [e for e in around if e.name == "article"] or [e for e in around if e.name == "main"]
    holder = marked[-1] if marked else next((e for e in around if e.name in CONTAINERS), None)

    inside, left_out = {id(None): False}, {id(None): False}
    for e in elements:
        above = id(e.parent) if id(e.parent) in inside else id(None)
        inside[id(e)] = e is holder or inside[above]
        left_out[id(e)] = left_out[above] or inside[above] and not most(e) and (
            e.apart or not marked and e.faint > holder.faint and not words[id(e)])
    return [p for k, p in enumerate(found) if not left_out[id(p.element)]
            and (region[0] <= k < region[1] or inside[id(p.element)])]


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text blocks of the article or container with the best-scoring region, joined by line feeds."""
    found = pieces(page)
    best = total = 0.0
    first, region = 0, (0, 0)
    for k, piece in enumerate(found):
        if piece.element.hidden:
            continue
        if piece.name:
            total += _EDGE if piece.name in CONTENT else weights.get(piece.name, -1.0)
        else:
            total += (FAINT_WORD if piece.element.faint else WORD) * len(piece.text.split())
        if total <= 0:
            total, first = 0.0, k + 1
        elif total > best:
            best, region = total, (first, k + 1)
    blocks, block = [], []
    for piece in _widened(found, region):
        if piece.name in BLOCKS:
            blocks.append(block)
            block = []
        elif piece.name in ("br", "td", "th"):
            block.append(" ")
        elif not piece.name and not piece.element.hidden:
            block.append(piece.text)
    texts = [" ".join(entities.unescape("".join(b)).split()) for b in [*blocks, block]]
    return "\n".join([t for t in texts if t])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      labelled_pages: int = 500) -> DataFrame:
    """Add ``text``, the main text of each whole page, to the pages without their markup.

    Weights are learned from about ``labelled_pages`` pages that hold an
    ``article`` element.  A null or empty page, or one without text, gives an
    empty text.  A column named ``text`` is replaced.
    """
    sample = bounded_sample(pages.select(id_col, html_col), id_col, labelled_pages,
                            f"contains(lower(`{html_col}`), '<article')")
    weights = learn_weights(sample.select(html_col).toArrow().column(0).to_pylist())
    pages = pages.drop(*({"text"} - {html_col}))
    kept = [f for f in pages.schema.fields if f.name != html_col]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                columns = {f.name: part.column(f.name) for f in kept}
                columns["text"] = pa.array([main_text(h, weights) if h else ""
                                            for h in part.column(html_col).to_pylist()], pa.string())
                yield pa.record_batch(columns)

    return pages.mapInArrow(run, schema)


__all__ = ["extract_main_text", "learn_weights", "main_text", "pieces"]
