"""Lenient HTML parser and CSS selector matching, used by ``extract`` on each page.

Spark's XPath functions reject real-world HTML, and the standard library's parser spends most of
its time on attributes and text that are never extracted. This module tokenizes a page with a
single regular expression and decodes entities only where they are read.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from html import unescape
from html.entities import html5

# The HTML elements that never have content.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ROOT = -1

_REST_OF_TAG = r"""[^>=]*+ (?: =\s*+ (?:"[^"]*+"?|'[^']*+'?)?+ [^>=]*+ )*+ >"""
_MARKUP = re.compile(
    rf"""<(
        (?i:script) (?=[\s/>]) {_REST_OF_TAG} .*? (?=(?i:</script)[\s/>]|\Z)
      | (?i:style) (?=[\s/>]) {_REST_OF_TAG} .*? (?=(?i:</style)[\s/>]|\Z)
      | /?[a-zA-Z] (?:{_REST_OF_TAG} | .*)      # any other tag, even if the page's end cuts it off
      | !-- (?:-?> | .*? (?:--!?>|\Z))          # a comment
      | (?:[!?]|/(?=.)) [^>]*+ >?               # a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"(/?) ([a-zA-Z][^\s/>]*+) ({_REST_OF_TAG})", re.ASCII | re.VERBOSE)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.ASCII)
_STEP = re.compile(r"\s*(>?)\s*(?=[\w*#.\[])([\w-]*)\*?((?:[#.][\w-]+|\[[^\]]+\])*)")
_TEST = re.compile(r"""([#.])([\w-]+)|\[([\w-]+)(?:([~^$*]?=)(["']?)(.*?)\5)?\]""")
_COMPARE = {
    "": lambda actual, expected: True,
    "=": str.__eq__,
    "~=": lambda actual, expected: expected in actual.split(),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": str.__contains__,
}
_OTHER, _START, _EMPTY, _END = range(4)

# Each step is (is_direct_child, tag, ((attribute, operator, value), ...)).
Selector = tuple[tuple[bool, str, tuple[tuple[str, str, str], ...]], ...]


def compile_selector(css: str) -> Selector:
    """Parse tag, #id, .class and [attribute] selectors with child or descendant combinators."""
    matches = _STEP.findall(css)
    unparsed = _STEP.sub("", css).strip() or any(
        _TEST.sub("", filters) for _, _, filters in matches
    )
    if not matches or matches[0][0] or unparsed:
        raise ValueError(f"Unsupported selector: {css!r}")
    shorthands = {"#": ("id", "="), ".": ("class", "~=")}
    steps = []
    for combinator, tag, raw_filters in matches:
        filters = tuple(
            (
                (*shorthands[prefix], identifier)
                if prefix
                else (name.lower(), operator, value)
            )
            for prefix, identifier, name, operator, _, value in _TEST.findall(
                raw_filters
            )
        )
        steps.append((bool(combinator), tag.lower(), filters))
    return tuple(steps)


class _TagCache(dict):
    """Parse markup into (kind, name, attributes), caching short tags because sites repeat them.

    Links rarely repeat, and a parsed tag uses far more memory than its source text, so the cache
    is cleared when the total text would exceed ``MAX_TOTAL_LENGTH``. The next page repopulates it
    with the site's common tags.
    """

    MAX_TOTAL_LENGTH, MAX_LENGTH = 100_000, 500
    _total_length = 0

    def __missing__(self, markup: str) -> tuple[int, str, dict[str, str]]:
        match = _TAG.match(markup)
        if not match:
            return _OTHER, "", {}
        name = match[2].lower()
        raw_attrs = match[3][:-1]
        attributes = {}
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            raw_attrs
        ):
            value = double_quoted or single_quoted or unquoted
            decoded = (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
            attributes.setdefault(key.lower(), decoded)
        # In <a href=/about/> the trailing slash is part of the value; the tag isn't self-closing.
        self_closing = raw_attrs.endswith("/") and _ATTRIBUTE.sub(
            "-", raw_attrs
        ).endswith("/")
        kind = (
            _END
            if match[1]
            else _EMPTY if self_closing or name in VOID_TAGS else _START
        )
        if len(markup) <= self.MAX_LENGTH:
            self._total_length += len(markup)
            if self._total_length > self.MAX_TOTAL_LENGTH:
                self.clear()
                self._total_length = len(markup)
            self[markup] = kind, name, attributes
        return kind, name, attributes


_TAGS = _TagCache()


class Page:
    """A parsed HTML page. Each element is identified by the index of its start tag.

    An end tag, or the end of the page, implicitly closes any elements still open inside it.
    Unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self._texts = tokens[0::2]
        self._tags = tags = list(map(_TAGS.__getitem__, tokens[1::2]))
        self._ends = ends = [len(tags)] * (len(tags) + 1)
        self._by_name = by_name = defaultdict(list)
        self._matches: dict[Selector, list[int]] = {}
        self.parents = parents = {}
        open_counts, current = defaultdict(int), ROOT
        for position, (kind, name, _) in enumerate(tags):
            if kind == _END:
                while open_counts[name]:
                    closed_name, ends[current] = tags[current][1], position
                    open_counts[closed_name] -= 1
                    current = parents[current]
                    if closed_name == name:
                        break
            elif kind != _OTHER:
                parents[position] = current
                by_name[name].append(position)
                if kind == _START:
                    open_counts[name] += 1
                    current = position
                else:
                    ends[position] = position

    def select(self, selector: Selector, ancestor: int) -> list[int]:
        """Return the descendants of ``ancestor`` that match the selector, in document order."""
        matches = self._matches.get(selector)
        if matches is None:
            matches = self._matches[selector] = self._search(selector)
        return matches[
            bisect_right(matches, ancestor) : bisect_left(matches, self._ends[ancestor])
        ]

    def attribute(self, element: int, name: str) -> str | None:
        return None if element == ROOT else self._tags[element][2].get(name)

    def text_nodes(self, element: int) -> list[str]:
        nodes = self._texts[element + 1 : self._ends[element] + 1]
        return [
            _decode_entities(node) if "&" in node else node for node in nodes if node
        ]

    def _search(self, selector: Selector) -> list[int]:
        is_direct_child, name, filters = selector[-1]
        matches, tags = self._by_name[name] if name else list(self.parents), self._tags
        for key, operator, expected in filters:
            matches = [
                element
                for element in matches
                if key in (attributes := tags[element][2])
                and expected in attributes[key]
                and _COMPARE[operator](attributes[key], expected)
            ]
        if matches and len(selector) > 1:
            allowed_parents = set(self.select(selector[:-1], ROOT))
            if not is_direct_child:
                for element, parent in self.parents.items():
                    if parent in allowed_parents:
                        allowed_parents.add(element)
            matches = [
                element
                for element in matches
                if self.parents[element] in allowed_parents
            ]
        return matches


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return text


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode numeric or complete named entities only, so that '?a=1&section=2' stays intact."""
    return (
        _decode_entities(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )
