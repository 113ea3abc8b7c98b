"""Tokenize a web page into layout tokens and the text blocks between them.

Only block-level elements become tokens; inline markup is stripped. Consecutive paragraphs, list
items and rows with the same structure are collapsed, so most pages of a site share a few token
sequences (*shapes*).
"""

import re
from collections import defaultdict
from html import unescape

TEXT, CLOSE = "#", "/"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SUBHEADINGS = HEADINGS - {"h1"}
# Elements that make up body text. They may repeat anywhere.
PROSE = HEADINGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre table tbody tfoot th thead"
    " tr ul".split()
)
_CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav"
    " section summary td".split()
)
_BLOCKS = PROSE | _CONTAINERS
_BREAKS = frozenset("body br hr".split())
# Inline elements whose text is skipped if their label matches ``ADVERT_OR_HIDDEN``.
_INLINE_BOXES = ("span", "ins")
ADVERT_OR_HIDDEN = frozenset(
    "ad ads advert advertisement adverts hidden sponsored".split()
)
# Tags, roles and class name keywords that indicate boilerplate.
BOILERPLATE = ADVERT_OR_HIDDEN.union(
    "aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog footer form header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor subscribe"
    " widget".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*(?:reader |user )?"
    r"(?:comments?|replies|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Open elements that each start tag implicitly closes, in addition to ``p``.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
# Wrappers are traversed recursively, so deep nesting is flattened. Beyond this depth, each tag and
# boilerplate marker has a nesting limit; elements past it only end blocks, and their text is kept.
_FULL_DEPTH = 60
_DEEP_NESTINGS = 3

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|noscript|template|textarea|select|button|iframe|svg)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*/?$|\s+[\w-]+=)|display:\s*none""", re.IGNORECASE
)
# Serial numbers in names, as in "post-1742", are stripped because they vary across pages.
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")

# A block's index within the page, its cleaned text, and its link character count.
Block = tuple[int, str, int]


def tokenize_page(html: str) -> tuple[str, list[list[Block]]]:
    """Return a page's shape and each text slot's blocks. Malformed HTML is parsed best-effort."""
    stream = _TokenStream()
    fragments = iter(_MARKUP.split(html))
    stream.pending.append(next(fragments))
    in_link, skip_depth = False, 0
    for _, slash, tag, attributes, text in zip(*[fragments] * 5):
        tag = tag and tag.lower()
        if tag in _BLOCKS:
            stream.end_block()
            skip_depth = 0
            if slash:
                stream.close(tag)
                in_link = False
            else:
                stream.open(tag, attributes)
        elif tag == "a":
            in_link = not slash and "href" in attributes.lower()
        elif tag in _BREAKS:
            stream.end_block()
        elif tag in _INLINE_BOXES and skip_depth:
            skip_depth += -1 if slash else 1
        elif tag in _INLINE_BOXES and attributes and not slash:
            skip_depth = int(
                not ADVERT_OR_HIDDEN.isdisjoint(
                    _build_label(tag, attributes).split(".")
                )
            )
        if text and not skip_depth:
            stream.pending.append(text)
            stream.linked += in_link * len(text)
    stream.end_block()
    while stream.tags:
        stream.close(stream.tags[-1])
    return " ".join(stream.tokens), stream.slots


class _TokenStream:
    def __init__(self) -> None:
        self.tokens: list[str] = []
        self.slots: list[list[Block]] = []
        self.pending: list[str] = []
        self.linked = self.blocks = 0
        # Stack of open elements. For those emitted as tokens, ``marks`` holds their token and
        # slot start offsets, and the roles they count towards in ``deep_roles``.
        self.tags: list[str] = []
        self.marks: list[tuple[int, int, tuple[str, ...]] | None] = []
        self.open_tags: dict[str, int] = defaultdict(int)
        self.deep_roles: dict[str, int] = defaultdict(int)

    def end_block(self) -> None:
        if not self.pending:
            return
        text = " ".join("".join(map(_decode_entities, self.pending)).split())
        if text:
            if self._heads_box() and _COMMENTS_HEADING.fullmatch(text):
                self.tokens[-2] += ".comments"
            if self.tokens[-1:] != [TEXT]:
                self.tokens.append(TEXT)
                self.slots.append([])
            self.slots[-1].append((self.blocks, text, min(self.linked, len(text))))
            self.blocks += 1
        self.pending, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self.tags and (
            self.tags[-1] == "p" or self.tags[-1] in _CLOSED_BY.get(tag, ())
        ):
            self._close_innermost()
        self.tags.append(tag)
        self.open_tags[tag] += 1
        label, roles = _build_label(tag, attributes) if attributes else tag, ()
        if len(self.tags) > _FULL_DEPTH:
            roles = tuple({tag} | BOILERPLATE.intersection(label.split(".")))
            if all(self.deep_roles[role] >= _DEEP_NESTINGS for role in roles):
                self.marks.append(None)
                return
            for role in roles:
                self.deep_roles[role] += 1
        self.marks.append((len(self.tokens), len(self.slots), roles))
        self.tokens.append(label)

    def close(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _heads_box(self) -> bool:
        """Return whether a subheading just opened as the first child of a section or ``div``."""
        if (
            len(self.tags) < 2
            or self.tags[-1] not in _SUBHEADINGS
            or not all(self.marks[-2:])
        ):
            return False
        return (
            self.tags[-2] in ("section", "div")
            and self.marks[-2][0] == len(self.tokens) - 2
        )

    def _close_innermost(self) -> str:
        tag = self.tags.pop()
        tokens = self.tokens
        slots = self.slots
        self.open_tags[tag] -= 1
        if not (mark := self.marks.pop()):
            return tag
        start, first_slot, roles = mark
        for role in roles:
            self.deep_roles[role] -= 1
        tokens.append(CLOSE)
        num_tokens = len(tokens) - start
        num_slots = len(slots) - first_slot
        is_repeat = (
            tag in PROSE
            and tokens[max(start - num_tokens, 0) : start] == tokens[start:]
        )
        if is_repeat or not num_slots:
            for prev_slot, slot in zip(
                slots[first_slot - num_slots :], slots[first_slot:]
            ):
                prev_slot += slot
            del tokens[start:], slots[first_slot:]
        return tag


def _build_label(tag: str, attributes: str) -> str:
    """Build a label from the tag and the words in its class, id and role, e.g. ``div.side.bar``."""
    names = _SERIAL_NUMBER.sub(" ", " ".join(_NAMING_ATTRIBUTE.findall(attributes)))
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if _HIDDEN.search(attributes):
        words.add("hidden")
    return ".".join([tag, *sorted(words)])


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Raised for numeric character references with thousands of digits.
        return text
