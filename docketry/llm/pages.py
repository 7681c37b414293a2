"""Extract the main text of web pages with boosted trees over the page's blocks.

Each block element gets features: how much text, links and markup its subtree has, how deep it lies,
what its siblings are like, and what its tag, class and id names suggest.  Boosted trees turn these
into the odds of main text.  Blocks aren't judged alone: the best consistent choice for the whole tree
is taken, in which main text is a region that may leave out parts, but never starts again inside them.

The trees learn from pages that mark their article, on a bounded sample, and from a few made-up
layouts.  They learn from each example with and without its telling names, so pages without any are
judged by their shape.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docketry.llm.batches import with_columns
from docketry.llm.boosting import BoostedTrees

#: Pages that training reads at most, and the longest of them in characters.
TRAINING_PAGES, LONGEST_TRAINING_PAGE = 400, 200_000
MAIN_TEXT = T.StructType([T.StructField("main_text", T.StringType())])

_HIDDEN = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in "script style title textarea template noscript select button svg iframe".split()
}
_OPENING = re.compile(r"<(?:!--|(/?)([a-zA-Z][a-zA-Z0-9]*)|[!?/])")
_TO_END_OF_TAG = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html li main nav ol p pre section table tbody td tfoot th thead tr ul".split()
)
_CLOSED_BY_NEXT = {"p": _BLOCKS - {"html", "body"}, "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_MAIN_NAMES = set("article main content post entry story body text".split())
_SIDE_NAMES = set(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disclaimer discussion footer form header legal login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply search share sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)


#: Words that only say where a named part lies or what shape it has.
_PLACES = set("area bar block bottom box container inner left list main page primary right secondary section site top wrapper".split())
#: What holds the whole page can't be one of its side parts, whatever its names say.
_WHOLE_PAGE = {"document", "html", "body", "main"}
#: The features that names give, and the one for a block named as main text.
_BY_NAME, _MAIN_NAMED = [14, 15, 16, 17], 15


def markup(source: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Tags, comments and hidden elements: start, end, whether it closes, tag ("" for what has no text) and attributes.

    Takes time in proportion to the page, whatever is left open in it.
    """
    at, quotes_close = 0, True
    while found := _OPENING.search(source, at):
        tag, end = (found[2] or "").lower(), found.end()
        if found[0] == "<!--":
            at = source.find("-->", end) + 3
            at = len(source) if at < 3 else at
        else:
            rest = _TO_END_OF_TAG.match(source, end) if quotes_close else None
            # After a quote that never closes, quotes no longer hide the end of a tag.
            quotes_close = rest is not None
            at = rest.end() if rest else source.find(">", end) + 1
            if not at:
                return
        attributes = source[end : at - 1]
        if tag in _HIDDEN and not found[1]:
            closed = _HIDDEN[tag].search(source, at)
            tag, at = "", closed.end() if closed else len(source)
        yield found.start(), at, bool(found[1]), tag, attributes


def is_side_name(name: str) -> bool:
    """Whether a whole class name, id or tag names a part beside the main text: ``site-footer``, not ``no-footer``."""
    words = set(filter(None, re.split(r"[^a-z]+", name)))
    return bool(words & _SIDE_NAMES) and words <= _SIDE_NAMES | _PLACES


@dataclass
class Page:
    """The block elements of a page in page order, and its text pieces with the block each is in."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[set[str]] = field(default_factory=list)
    side: list[bool] = field(default_factory=list)
    pieces: list[tuple[int, str]] = field(default_factory=list)
    counts: list[list[int]] = field(default_factory=list)

    def open(self, parent: int, tag: str, attributes: str) -> int:
        given = [n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()] if attributes else []
        words = {w for name in given for w in re.split(r"[^a-z]+", name)}
        self.parent.append(parent)
        self.tag.append(tag)
        self.names.append(words | {tag})
        self.side.append(tag not in _WHOLE_PAGE and any(map(is_side_name, [*given, tag])))
        self.counts.append([0, 0, 0, 0])  # characters, those in links, elements, sentence marks
        return len(self.parent) - 1


def parse(source: str) -> Page:
    """Read a page as browsers do where it matters: unclosed, misnested and unknown tags are no error."""
    page = Page()
    top = at = page.open(-1, "document", "")
    done, links = 0, 0
    for start, end, closes, tag, attributes in [*markup(source), (len(source), None, False, "", "")]:
        text = source[done:start]
        # Text and inline tags outside any block open a body, as in browsers.
        if at == top and text.strip():
            at = page.open(top, "body", "")
        if text:
            page.pieces.append((at, text))
            if size := len(text) - text.count(" "):
                own = page.counts[at]
                own[0] += size
                own[1] += size * (links > 0)
                own[3] += text.count(".") + text.count(",")
        if end is None:
            break
        done = end
        if not tag:
            continue
        if at == top and not closes and tag not in _BLOCKS:
            at = page.open(top, "body", "")
        page.counts[at][2] += 1
        if tag == "a":
            links = int(not closes)
        if tag == "br" or tag in _BLOCKS:
            page.pieces.append((-1, " "))
        if tag not in _BLOCKS:
            continue
        if not closes:
            while tag in _CLOSED_BY_NEXT.get(page.tag[at], ()):
                at = page.parent[at]
            at = page.open(at, tag, attributes)
        else:
            node = at
            while node != top and page.tag[node] != tag:
                node = page.parent[node]
            if node != top:
                at = page.parent[node]
    return page


def features(page: Page, named: bool = True) -> np.ndarray:
    """One row per block; without ``named``, as if no name told anything."""
    n = len(page.parent)
    parent = np.array(page.parent)
    total = np.array(page.counts, np.float64)
    nodes, depth, siblings, place = np.ones(n), np.zeros(n), np.zeros(n), np.zeros(n)
    side = np.array(page.side, float) * named
    main = np.array([bool(w & _MAIN_NAMES) - (w == {"body"}) for w in page.names], float) * named
    side_above, main_above = side.copy(), main.copy()
    before, after, last = np.zeros(n), np.zeros(n), {}
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
        nodes[parent[i]] += nodes[i]
    for i in range(1, n):
        p = parent[i]
        depth[i], place[i] = depth[p] + 1, siblings[p]
        siblings[p] += 1
        side_above[i], main_above[i] = max(side[i], side_above[p]), max(main[i], main_above[p])
        if p in last:
            before[i], after[last[p]] = total[last[p], 0], total[i, 0]
        last[p] = i
    size, above = total[:, 0], np.maximum(parent, 0)
    kind = np.array([1 if t == "p" else 2 if t[0] == "h" and t[1:].isdigit() else 3 if t in ("ul", "ol", "li") else 0 for t in page.tag])
    return np.stack(
        [
            np.log1p(size), total[:, 1] / (size + 1), size / (total[:, 2] + 1), total[:, 3] / (size + 1),
            size / (size[0] + 1), size / (size[above] + 1), nodes, depth, siblings[above], place,
            np.log1p(before), np.log1p(after), np.log1p(size[above]), kind, side, main, side_above, main_above,
        ],
        axis=1,
    )


def marked_main(page: Page) -> np.ndarray | None:
    """Which blocks a page itself marks as its article, without named side parts; None if it marks none."""
    inside = np.zeros(len(page.parent), bool)
    for i in range(1, len(inside)):
        # The article starts main text; a part named as something else ends it, and all below.
        starts = page.tag[i] == "article" or (page.tag[i] == "main" and "article" not in page.tag)
        inside[i] = (inside[page.parent[i]] or starts) and not page.side[i]
    return inside if inside.any() else None


def consistent(page: Page, odds: np.ndarray) -> np.ndarray:
    """The best choice in which each path from the top is outside, then main text, then left out."""
    n = len(odds)
    outside, main, left_out = -odds, odds.copy(), -odds
    for i in range(n - 1, 0, -1):
        p = page.parent[i]
        outside[p] += max(outside[i], main[i])
        main[p] += max(main[i], left_out[i])
        left_out[p] += left_out[i]
    state = np.zeros(n, np.int8)
    for i in range(1, n):
        above = state[page.parent[i]]
        if above == 0:
            state[i] = main[i] > outside[i]
        else:
            state[i] = 2 if above == 2 or left_out[i] > main[i] else 1
    return state == 1


def example_pages() -> list[str]:
    """Made-up layouts with the parts that pages have around an article."""
    draw = np.random.default_rng(5)
    text = lambda n: " ".join("".join(draw.choice(list("aeiounrstlm"), draw.integers(2, 9))) for _ in range(n)) + "."
    links = lambda n: "<ul>" + "".join(f"<li><a href='/'>{text(2)}</a></li>" for _ in range(n)) + "</ul>"
    parts = [
        lambda: f"<nav>{links(6)}</nav>", lambda: f"<header><h2>{text(3)}</h2>{links(3)}</header>",
        lambda: f"<div class='sidebar'><h3>{text(2)}</h3>{links(5)}</div>", lambda: f"<aside>{text(12)}</aside>",
        lambda: f"<div class='cookie-notice'><p>{text(15)}</p></div>", lambda: f"<div class='ad'>{text(9)}</div>",
        lambda: f"<form><p>{text(4)}</p><input></form>", lambda: f"<footer>{text(12)}</footer>",
        lambda: "<section class='comments'>" + "".join(f"<div><p>{text(int(draw.integers(5, 40)))}</p></div>" for _ in range(4)) + "</section>",
    ]
    some = lambda n: "".join(parts[i]() for i in draw.choice(len(parts), n, replace=False))
    body = lambda: f"<h1>{text(7)}</h1>" + "".join(f"<p>{text(int(draw.integers(3, 120)))}</p>" for _ in range(draw.integers(1, 9)))
    inner = lambda: some(1) if draw.random() < 0.3 else ""
    lines = lambda: "<br>".join(text(int(draw.integers(3, 120))) for _ in range(draw.integers(1, 9)))
    whole = [f"<html><body>{some(3)}<article>{body()}{inner()}</article>{some(2)}</body></html>" for _ in range(150)]
    # Pages that are little more than text: the article stands for the body that such text opens.
    return whole + [f"{some(1) if i % 3 == 0 else ''}<article>{lines()}{some(1) + lines() if i % 2 else ''}</article>" for i in range(100)]


class TextExtractor:
    """The trained trees, applied to sources of pages.

    Pages that name their main text have trees of their own; those for all others saw no names.
    """

    def __init__(self, sources: list[str]):
        marked = [(page, marked_main(page)) for page in map(parse, [*sources, *example_pages()])]
        marked = [(page, inside) for page, inside in marked if inside is not None]
        truth = np.concatenate([inside for _, inside in marked]).astype(float)
        self.trees = {
            named: BoostedTrees(np.concatenate([features(page, named) for page, _ in marked]), truth)
            for named in (True, False)
        }

    def log_odds(self, pages: list[Page]) -> np.ndarray:
        rows = [features(page) for page in pages]
        named = np.repeat([bool(own[:, _MAIN_NAMED].any()) for own in rows], list(map(len, rows)))
        x, odds = np.concatenate(rows), np.zeros(len(named))
        x[np.ix_(~named, _BY_NAME)] = 0
        for kind, trees in self.trees.items():
            if (named == kind).any():
                odds[named == kind] = trees.log_odds(x[named == kind])
        return odds

    def __call__(self, sources: pa.Array) -> list:
        pages = [parse(source) for source in sources.to_pylist()]
        odds = self.log_odds(pages)
        texts, at = [], 0
        for page in pages:
            chosen = consistent(page, odds[at : at + len(page.parent)])
            at += len(page.parent)
            raw = "".join(piece for node, piece in page.pieces if node < 0 or chosen[node])
            texts.append(" ".join(entities.unescape(raw).split()))
        return [texts]


def fit_extractor(pages: DataFrame, html: str = "html") -> TextExtractor:
    """An extractor that knows the layouts of ``pages``, from ``TRAINING_PAGES`` of them at most, drawn by row."""
    short = pages.select(F.col(f"`{html}`").alias("html")).where(F.length("html") <= LONGEST_TRAINING_PAGE)
    share = min(1.0, 2 * TRAINING_PAGES / max(1, pages.count()))
    read = short.withColumn("draw", F.rand(7)).where(F.col("draw") < share).orderBy("draw").limit(TRAINING_PAGES)
    return TextExtractor([row.html for row in read.toLocalIterator()])


def extract_main_text(
    pages: DataFrame, extractor: TextExtractor, html: str = "html", carry: list[str] | None = None
) -> DataFrame:
    """Every page with ``main_text``: its article's blocks in page order, joined by single spaces.

    Character references are decoded.  Null and empty pages, and pages without main text, give an
    empty string.  Repeated pages give equal texts.  ``carry`` names the columns to keep (all by
    default); a column named like the new one gives way.  An empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(extractor)
    return with_columns(pages, html, MAIN_TEXT, lambda sources: shared.value(sources), carry)
