"""A small, lenient HTML reader for stored case-law pages (plain Python, one page at a time).

It runs inside Arrow-batched Spark tasks.  Rules: an unclosed tag ends with
its parent; an end tag without a matching open tag is ignored; entities are
decoded; script, style and comment contents are not text.  An element's text
is all descendant text joined with no separator and not trimmed.

Selectors follow the scraper's conventions: a one-word class matches any of
an element's space-separated classes, a class with spaces must equal the
whole attribute.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NOT_TEXT = frozenset(("script", "style"))

# Default selectors of the case-law site layout.
INDEX_LIST_CLASS = "list-columns list-columns-three list-no-styles"
CASE_LINK_CLASS = "case-name"
NEXT_SPAN_CLASS = "next pagination page"
OPINION_TAG = "noframes"
SUMMARY_ID = "diminished-text"


@dataclass
class Element:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in NOT_TEXT:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (self first)."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    # Opinions stand inside noframes elements, whose tags must be read on every Python release.
    CDATA_CONTENT_ELEMENTS = ("script", "style")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs})
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag not in NOT_TEXT:
            self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def class_matches(el: Element, cls: str) -> bool:
    value = el.attrs.get("class")
    if value is None:
        return False
    if " " in cls:
        return value == cls
    return cls in value.split()


def first(root: Element, tag: str, pred=lambda e: True) -> Element | None:
    for el in root.iter():
        if el.tag == tag and el is not root and pred(el):
            return el
    return None


def all_of(root: Element, tag: str, pred=lambda e: True) -> list[Element]:
    return [el for el in root.iter() if el.tag == tag and el is not root and pred(el)]


def read_page(
    html: str,
    index_class: str = INDEX_LIST_CLASS,
    case_class: str = CASE_LINK_CLASS,
    next_class: str = NEXT_SPAN_CLASS,
    opinion_tag: str = OPINION_TAG,
    summary_id: str = SUMMARY_ID,
) -> dict:
    """Everything the crawl jobs need from one page, in one parse."""
    root = parse(html)
    ul = first(root, "ul", lambda e: class_matches(e, index_class))
    index_links = (
        [{"href": a.attrs.get("href"), "text": a.text()} for a in all_of(ul, "a")] if ul is not None else []
    )
    case_links = []
    for a in all_of(root, "a", lambda e: class_matches(e, case_class)):
        t = a.text()
        case_links.append({"title": t[1:], "href": a.attrs.get("href")})
    span = first(root, "span", lambda e: class_matches(e, next_class))
    nxt = first(span, "a") if span is not None else None
    op = first(root, opinion_tag)
    summ = first(root, "div", lambda e: e.attrs.get("id") == summary_id)
    return {
        "index_links": index_links,
        "case_links": case_links,
        "next_href": nxt.attrs.get("href") if nxt is not None else None,
        "opinion": op.text() if op is not None else "",
        "summary": summ.text() if summ is not None else "",
    }
