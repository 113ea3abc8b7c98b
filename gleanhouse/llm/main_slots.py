"""Identify the wrapper slots that hold a page's main content.

The main content is the container with the most prose that varies across pages and isn't link
text, plus its headline. Static template text, link lists and elements that the markup labels as
boilerplate are excluded wherever they appear.
"""

from collections.abc import Iterable, Iterator

from gleanhouse.llm.page_tokens import BOILERPLATE, HEADINGS, PROSE, TEXT
from gleanhouse.llm.wrappers import Term, Wrapper

_LANDMARKS = ("article", "main")
# Score multiplier for text inside a landmark element or next to the headline.
_LANDMARK_WEIGHT = 8


def find_main_slots(wrapper: Wrapper) -> list[int]:
    """Return the main content slots of the page most recently aligned with the wrapper."""
    page = _matched_subtree(Term("page", wrapper))
    page = page and _remove_boilerplate(
        page, _avg_content_length(page), in_article=False
    )
    if not page:
        return []
    path = max(_iter_container_paths([page]), key=_score_container)
    article_depths = [depth for depth, term in enumerate(path) if term.tag == "article"]
    if article_depths:
        del path[article_depths[-1] + 1 :]
    else:
        while len(path) > 1 and _is_section(path[-1], path[-2]):
            path.pop()
    roots = (
        [path[-1]]
        if any(_headlines(path[-1]))
        else [*_find_preceding_headline(path), path[-1]]
    )
    return [slot for root in roots for term in root.walk() for slot in term.slots]


def _find_preceding_headline(path: list[Term]) -> list[Term]:
    """Find the nearest headline before a container. Above sibling level, it must vary by page."""
    for depth in reversed(range(1, len(path))):
        siblings = path[depth - 1].children
        preceding = siblings[: siblings.index(path[depth])]
        same_level = depth == len(path) - 1
        headlines = [term for sibling in preceding for term in _headlines(sibling)]
        headlines = [
            term
            for term in headlines
            if _has_variable_text(term) or same_level and _avg_content_length(term)
        ]
        if same_level and not headlines:
            headlines = [
                *filter(
                    _has_variable_text,
                    (t for t in preceding[-1:] if t.tag in ("h2", "hgroup")),
                )
            ]
        if headlines:
            return headlines
    return []


def _matched_subtree(term: Term) -> Term | None:
    """Return the subtree of the wrapper that the page matched."""
    children = tuple(filter(None, map(_matched_subtree, term.children)))
    return term._replace(children=children) if children or term.slots else None


def _avg_content_length(term: Term) -> float:
    """Return a term's average character count per page, excluding static text and links."""
    slot_stats = (node.evidence for node in term.walk() if node.evidence)
    return sum(
        (stats.chars - stats.link_chars) / stats.pages
        for stats in slot_stats
        if not stats.fixed
    )


def _has_variable_text(term: Term) -> bool:
    """Return whether a term's observed text varies, unlike static text such as a site name."""
    slot_stats = (node.evidence for node in term.walk() if node.evidence)
    return any(stats.low_text < stats.high_text for stats in slot_stats)


def _headlines(term: Term) -> Iterator[Term]:
    return (node for node in term.walk() if node.tag == "h1")


def _remove_boilerplate(
    term: Term, page_length: float, in_article: bool
) -> Term | None:
    if term.label == TEXT:
        return term
    markers = BOILERPLATE.intersection(term.label.split("."))
    if markers == {"header"} and in_article:
        return _group_headings(node for node in term.walk() if node.tag in HEADINGS)
    if markers and not _wraps_article(term, page_length):
        return (
            _group_headings(filter(_has_variable_text, _headlines(term)))
            if markers == {"header"}
            else None
        )
    # Exempt plain paragraphs and lists: they can legitimately repeat across pages or be just a link.
    if term.label not in PROSE and term.tag not in (
        *_LANDMARKS,
        *HEADINGS,
        "page",
        "td",
    ):
        slot_stats = [node.evidence for node in term.walk() if node.evidence]
        total_length = sum(stats.chars / stats.pages for stats in slot_stats)
        if _avg_content_length(term) < min(
            total_length, page_length
        ) / 4 and not _wraps_article(term, page_length):
            return _group_headings(filter(_has_variable_text, _headlines(term)))
    if term.tag == "article":
        term = _remove_nested_comments(term)
    in_landmark = in_article or term.tag in _LANDMARKS
    cleaned = (
        _remove_boilerplate(child, page_length, in_landmark) for child in term.children
    )
    children = tuple(filter(None, cleaned))
    return term._replace(children=children) if children else None


def _group_headings(headings: Iterable[Term]) -> Term | None:
    headings = tuple(headings)
    return Term("hgroup", headings) if headings else None


def _remove_nested_comments(article: Term) -> Term:
    """Drop nested articles as comments if the outer one has its own headline and paragraphs."""

    def prune(term: Term) -> Term:
        return term._replace(
            children=tuple(prune(c) for c in term.children if c.tag != "article")
        )

    pruned = prune(article)
    return pruned if {"h1", "p"} <= {term.tag for term in pruned.walk()} else article


def _wraps_article(term: Term, page_length: float) -> bool:
    """Return whether a term contains the main content.

    Some sites wrap the whole page in a form, or in a class such as ``with-sidebar``.
    """
    tags = {node.tag for node in term.walk()}
    return (
        "main" in tags
        or "h1" in tags
        and ("article" in tags or _avg_content_length(term) > page_length / 2)
    )


def _iter_container_paths(path: list[Term]) -> Iterator[list[Term]]:
    if path[-1].tag not in PROSE:
        yield path
    for child in path[-1].children:
        if child.children:
            yield from _iter_container_paths([*path, child])


def _direct_text_length(term: Term) -> float:
    """Return the text length of a container and its prose elements, excluding nested containers."""
    lengths = (
        _avg_content_length(child) for child in term.children if child.label == TEXT
    )
    return sum(lengths) + sum(
        _direct_text_length(child) for child in term.children if child.tag in PROSE
    )


def _score_container(path: list[Term]) -> tuple[bool, float]:
    """Rank containers within an ``article`` with a headline first, then by weighted text length."""
    in_titled_article = any(
        term.tag == "article" and any(_headlines(term)) for term in path
    )
    in_landmark = any(term.tag in _LANDMARKS for term in path)
    has_headline = any(
        child.tag == "h1" and _avg_content_length(child) for child in path[-1].children
    )
    return in_titled_article, _direct_text_length(path[-1]) * _LANDMARK_WEIGHT ** (
        in_landmark + has_headline
    )


def _is_section(term: Term, parent: Term) -> bool:
    """Return whether a container is one of several sections of its parent's content."""
    shares_label = (
        term.label != term.tag
        and sum(c.label == term.label for c in parent.children) > 1
    )
    return (
        term.tag == "section"
        or not any(_headlines(term))
        and (term.repeated or shares_label)
    )
