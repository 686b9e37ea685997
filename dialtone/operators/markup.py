"""A small, lenient HTML tree used inside Spark tasks to read fetched pages.

Built on the standard library's `html.parser`: entities are decoded, tag and
attribute names are lower-cased, void elements never take children, an
element left open ends with its parent, and the implied end tags of lists,
table rows and cells and paragraphs are applied.  Script and style text is
kept as raw text, comments as comments, so callers can choose what counts as
visible text.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
# start tags that end an open paragraph
CLOSES_P = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p",
    "pre", "section", "table", "ul", "li", "dd", "dt",
}
# an open paragraph is not ended across these
P_SCOPE = {"div", "section", "article", "aside", "nav", "td", "th", "li", "button", "table", "body", "html", "#root"}
RAW_TEXT = {"script", "style", "template"}
# Start tags that end an open element: its tag, and the tags across which it stays open
IMPLIED_ENDS = {tag: [("p", P_SCOPE)] for tag in CLOSES_P} | {
    "li": [("p", P_SCOPE), ("li", {"ul", "ol", "menu"})],
    **{tag: [("p", P_SCOPE), ("dd", {"dl"}), ("dt", {"dl"})] for tag in ("dd", "dt")},
    "tr": [("tr", {"table", "tbody", "thead", "tfoot"})],
    **{tag: [("td", {"tr", "table"}), ("th", {"tr", "table"})] for tag in ("td", "th")},
    "option": [("option", {"select", "datalist"})],
}

TEXT, RAW, COMMENT = 0, 1, 2

# A tag in the plainest form, which most tags have, with the text after it.  All others are left to `html.parser`:
# for them only the `<` matches, so that successive matches never skip anything.
PLAIN = re.compile(r'<(?:(?:/([a-z][a-z0-9-]*)|([a-z][a-z0-9-]*)((?: [a-z][a-z-]*="[^"&<>]*")*))>([^<]*))?')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
# what follows these start tags is not read as markup
OPAQUE = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext"}


class Text:
    __slots__ = ("data", "kind", "parent")

    def __init__(self, data: str, kind: int, parent: "Element | None"):
        self.data, self.kind, self.parent = data, kind, parent


class Element:
    """An element and the ranges of the page's elements (itself first) and texts that it spans.

    Elements know their parents but not their children, so a page that is no
    longer used is freed at once, without a search for reference cycles.
    """

    __slots__ = ("tag", "attrs", "parent", "classes", "es", "ee", "ts", "te")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", es: int, ts: int):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()
        self.es, self.ee, self.ts, self.te = es, es + 1, ts, ts

    def ancestors(self):
        p = self.parent
        while p is not None:
            yield p
            p = p.parent


class _Builder(HTMLParser):
    """Lists elements and texts in document order as they are read."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Element("#root", {}, None, 0, 0)
        self.elements, self.texts, self.stack = [root], [], [root]

    def _close_to(self, index: int) -> None:
        """End the open elements from `index` of the stack on."""
        for el in self.stack[index:]:
            el.ee, el.te = len(self.elements), len(self.texts)
        del self.stack[index:]

    def _end(self, tag: str, scope=frozenset()) -> None:
        """End the innermost open `tag` with all that is open in it, unless it lies outside a tag of `scope`."""
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                return self._close_to(i)
            if t in scope:
                return None

    def _start(self, tag: str, attrs: dict) -> None:
        stack = self.stack
        for ended, scope in IMPLIED_ENDS.get(tag, ()):
            if stack[-1].tag not in scope:
                self._end(ended, scope)
        el = Element(tag, attrs, stack[-1], len(self.elements), len(self.texts))
        self.elements.append(el)
        if tag not in VOID:
            stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._start(tag, {k: v or "" for k, v in reversed(attrs)})  # the first of equal attributes counts

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self._close_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        self._end(tag)

    def handle_data(self, data):
        parent = self.stack[-1]
        self.texts.append(Text(data, RAW if parent.tag in RAW_TEXT else TEXT, parent))

    def _read_plain(self, i: int) -> int:
        """Handle plain tags and texts from `i` on, as long as they follow each other; returns where they end."""
        stack = self.stack
        for m in PLAIN.finditer(self.rawdata, i):
            closed, opened, attributes, text = m.groups()
            if closed:
                if stack[-1].tag == closed:  # as in all well-formed markup
                    el = stack.pop()
                    el.ee, el.te = len(self.elements), len(self.texts)
                else:
                    self._end(closed)
            elif opened and opened not in OPAQUE:
                self._start(opened, dict(reversed(PLAIN_ATTRIBUTE.findall(attributes))) if attributes else {})
            else:
                return m.start()
            if text:
                self.handle_data(unescape(text) if "&" in text else text)
        return len(self.rawdata)

    def parse_starttag(self, i):
        end = self._read_plain(i)
        return end if end > i else super().parse_starttag(i)

    def parse_endtag(self, i):
        end = self._read_plain(i) if self.cdata_elem is None else i
        return end if end > i else super().parse_endtag(i)

    def updatepos(self, i, j):
        """Nothing here asks for line numbers, so none are counted."""
        return j

    def parse_marked_section(self, i, report=1):
        """A `<![...` section of an unknown kind is skipped like a comment, up to its first `>`."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_comment(self, data):
        self.texts.append(Text(data, COMMENT, self.stack[-1]))

    def close(self):
        super().close()
        self._close_to(0)


class Doc:
    """A parsed page with its elements and text nodes in document order."""

    __slots__ = ("root", "elements", "texts", "visible")

    def __init__(self, elements: list[Element], texts: list[Text]):
        self.root, self.elements, self.texts = elements[0], elements, texts
        # per text node what a reader sees of it: nothing of scripts, styles and comments
        self.visible = [t.data.strip() if t.kind == TEXT else "" for t in texts]

    def descendants(self, el: Element) -> list[Element]:
        return self.elements[el.es + 1: el.ee]

    def text(self, el: Element, sep: str = " ") -> str:
        """Visible text: text nodes outside scripts, styles and comments, stripped, joined by `sep`."""
        return sep.join(filter(None, self.visible[el.ts: el.te]))

    def text_content(self, el: Element) -> str:
        """All descendant text, scripts and styles included, comments excluded."""
        return "".join([t.data for t in self.texts[el.ts: el.te] if t.kind != COMMENT])

    def remove(self, el: Element) -> None:
        """Put blanks in the place of `el` and all inside it, so that the other nodes keep their positions."""
        self.elements[el.es: el.ee] = [Element("", {}, None, el.es, el.ts)] * (el.ee - el.es)
        self.texts[el.ts: el.te] = [Text("", COMMENT, None)] * (el.te - el.ts)
        self.visible[el.ts: el.te] = [""] * (el.te - el.ts)


def parse(html: str) -> Doc:
    b = _Builder()
    b.feed(html)
    b.close()
    return Doc(b.elements, b.texts)


def has_class_ancestor(el: Element, cls: str) -> bool:
    return any(cls in a.classes for a in el.ancestors())


def has_tag_ancestor(el: Element, tag: str) -> bool:
    return any(a.tag == tag for a in el.ancestors())


def closest_tag(el: Element, tag: str) -> Element | None:
    if el.tag == tag:
        return el
    for a in el.ancestors():
        if a.tag == tag:
            return a
    return None


DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def is_hidden(el: Element) -> bool:
    for node in [el, *el.ancestors()]:
        if "hidden" in node.attrs or DISPLAY_NONE.search(node.attrs.get("style", "")):
            return True
    return False
