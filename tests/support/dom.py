"""A minimal DOM built on ``html.parser``, used to verify gleanhouse's HTML extraction."""

import re
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


class Element:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    @property
    def href(self):
        return self.attributes.get("href")

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.walk()

    def all(self, selector):
        """Return descendants matching a CSS selector. Supports tags, #id, .class and '>'."""
        steps = selector.split(">")
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and node._matches(steps)
        ]

    def one(self, selector):
        return next(iter(self.all(selector)), NULL_ELEMENT)

    def texts(self):
        return [node for node in self.walk() if isinstance(node, str)]

    def outer(self):
        return "".join(self.texts()).strip()

    def glued(self):
        return "".join(text.strip() for text in self.texts())

    def __bool__(self):
        return self is not NULL_ELEMENT

    def _matches(self, steps):
        selectors = {self.tag, f"#{self.attributes.get('id')}"}
        selectors.update(
            f".{name}" for name in self.attributes.get("class", "").split()
        )
        if self.parent is None or not selectors.issuperset(
            re.findall(r"[#.]?\w+", steps[-1])
        ):
            return False
        return len(steps) == 1 or self.parent._matches(steps[:-1])


# Null object returned when no element matches. It is falsy and gives empty results when chained.
NULL_ELEMENT = Element(None, {}, None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element(None, {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self.current
        )
        self.current.children.append(element)
        self.in_text = False
        if tag not in VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        self.in_text = False
        element = self.current
        while element.parent is not None and element.tag != tag:
            element = element.parent
        if element.parent is not None:
            self.current = element.parent

    def handle_comment(self, data):
        self.in_text = False

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.current.tag in ("script", "style"):
            return
        if self.in_text:
            self.current.children[-1] += data
        else:
            self.current.children.append(data)
        self.in_text = True


@lru_cache(maxsize=4096)
def parse(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    # Browsers drop a tag truncated at the end of input; Python's parser varies by version.
    if not re.match("<(/?[a-zA-Z]|!)", builder.rawdata):
        builder.close()
    return builder.root
