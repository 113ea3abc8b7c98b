"""Site wrappers: union-free regular expressions over layout tokens (Crescenzi et al., 2001).

A page's shape is itself such an expression. Aligning two expressions produces one that matches
the pages of both: aligned text tokens become a slot, a mismatch that repeats a preceding term
becomes a repeated group, and any other mismatch becomes optional. Each slot tracks statistics on
the text it matched, which distinguish article content from boilerplate and navigation.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from gleanhouse.llm.page_tokens import CLOSE, PROSE, TEXT

# Maximum lookback, in terms, from a mismatch to the start of a repeated group.
_MAX_GROUP_LENGTH = 8


class Evidence(NamedTuple):
    """Statistics for a text slot. Min/max checksums show whether its texts or pages vary."""

    pages: int
    chars: int
    link_chars: int
    low_text: int
    high_text: int
    low_page: int
    high_page: int

    def plus(self, other: "Evidence") -> "Evidence":
        reducers = sum, sum, sum, min, max, min, max
        return Evidence(
            *(reducer(pair) for reducer, pair in zip(reducers, zip(self, other)))
        )

    @property
    def fixed(self) -> bool:
        """Whether the text is constant across three or more pages that are not all duplicates."""
        return (
            self.pages > 2
            and self.low_text == self.high_text
            and self.low_page < self.high_page
        )


class Term(NamedTuple):
    """A wrapper node: either an element with child terms or a text slot with its evidence.

    ``tied`` marks a term as part of the same repeated group as the preceding term. ``slots`` holds
    the indices of the text slots that the term matched in the page being extracted.
    """

    label: str
    children: tuple["Term", ...] = ()
    evidence: Evidence | None = None
    optional: bool = False
    repeated: bool = False
    tied: bool = False
    slots: tuple[int, ...] = ()

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def outline(self) -> tuple[str, ...]:
        """The term's label followed by the sorted, distinct labels of its direct children."""
        return self.label, *sorted({child.label for child in self.children})

    @property
    def role(self) -> str | tuple[str, ...]:
        """The match key. Unnamed containers are ambiguous, so their key includes child labels."""
        return (
            self.label if self.tag in PROSE or self.label != self.tag else self.outline
        )

    def walk(self) -> Iterator["Term"]:
        yield self
        for child in self.children:
            yield from child.walk()


Wrapper = tuple[Term, ...]
_Pair = tuple[Term | None, Term | None]


def from_shape(
    shape: str, evidence: Sequence[Evidence], numbered: bool = False
) -> Wrapper:
    """Parse a shape into a wrapper. Set ``numbered`` to track its slots through alignment."""
    stack = [("", [])]
    evidence_iter = enumerate(evidence)
    for token in shape.split():
        if token == TEXT:
            slot_idx, slot_evidence = next(evidence_iter)
            stack[-1][1].append(
                Term(TEXT, evidence=slot_evidence, slots=(slot_idx,) * numbered)
            )
        elif token == CLOSE:
            label, children = stack.pop()
            repeated = label.partition(".")[0] in PROSE
            stack[-1][1].append(Term(label, tuple(children), repeated=repeated))
        else:
            stack.append((token, []))
    return tuple(stack[0][1])


def align(left: Wrapper, right: Wrapper) -> Wrapper:
    """Merge two wrappers into one that matches every page matched by either."""
    merged: list[Term] = []
    group_starts = [0, 0]
    for pair in _merge_reordered_evidence([*_match_terms(left, right)]):
        lhs, rhs = pair
        extra = None if lhs and rhs else lhs or rhs
        idx = _find_earlier_occurrence(merged, extra) if extra else len(merged)
        if idx < len(merged):
            tied = merged[idx].tied
            merged[idx] = _unify(merged[idx], extra)._replace(repeated=True, tied=tied)
        else:
            merged.append(
                extra._replace(optional=True, tied=False) if extra else _unify(lhs, rhs)
            )
        # Group all terms from the repeated term onward, and preserve each side's existing group.
        start = idx
        for side, term in enumerate(pair):
            if term:
                group_starts[side] = min(idx, group_starts[side]) if term.tied else idx
                start = min(start, group_starts[side])
        merged[start + 1 :] = [term._replace(tied=True) for term in merged[start + 1 :]]
    return tuple(merged)


def make_wrapper_filter(wrapper: Wrapper) -> Callable[[set[str]], Wrapper]:
    """Return a function that prunes the wrapper to the slots reachable with a page's labels.

    Only terms with equal labels can be aligned. Terms are indexed by label, so each call skips
    those that belong to other layouts.
    """
    positions, child_filters = defaultdict(list), {}
    for idx, term in enumerate(wrapper):
        positions[term.label].append(idx)

    def prune(labels: set[str]) -> Wrapper:
        terms = []
        for idx in sorted(
            idx for label in positions.keys() & labels for idx in positions[label]
        ):
            term = wrapper[idx]
            if term.children and idx not in child_filters:
                child_filters[idx] = make_wrapper_filter(term.children)
            children = term.children and child_filters[idx](labels)
            if children or term.evidence:
                terms.append(
                    term._replace(children=children, tied=term.tied and bool(terms))
                )
        return tuple(terms)

    return prune


def to_regex(wrapper: Wrapper) -> str:
    """Render the wrapper as a regex over shapes, with each token followed by a space."""
    groups: list[list[Term]] = []
    for term in wrapper:
        if not term.tied:
            groups.append([])
        groups[-1].append(term)

    def render_term(term: Term) -> str:
        return (
            f"({TEXT} )"
            if term.label == TEXT
            else f"({term.label} {to_regex(term.children)}/ )"
        )

    def render_group(group: list[Term]) -> str:
        if len(group) > 1:
            return "(" + "".join(f"{render_term(term)}?" for term in group) + ")*"
        return (
            render_term(group[0])
            + ["", "?", "+", "*"][group[0].optional + 2 * group[0].repeated]
        )

    return "".join(map(render_group, groups))


def dumps(wrapper: Wrapper) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def loads(text: str) -> Wrapper:
    def parse_term(
        label: str, children: list, evidence: list | None, *flags: bool
    ) -> Term:
        child_terms = tuple(parse_term(*child) for child in children)
        return Term(label, child_terms, evidence and Evidence(*evidence), *flags[:3])

    return tuple(parse_term(*fields) for fields in json.loads(text))


def _match_terms(
    left: Wrapper, right: Wrapper, keys: Sequence[str] = ("outline", "label")
) -> Iterator[_Pair]:
    """Pair terms in order by outline, falling back to label in the gaps between matches."""
    if not (keys and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    left_keys, right_keys = (
        [getattr(term, keys[0]) for term in side] for side in (left, right)
    )
    if left_keys == right_keys:
        yield from zip(left, right)
        return
    for opcode, i1, i2, j1, j2 in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        segments = left[i1:i2], right[j1:j2]
        yield from (
            zip(*segments) if opcode == "equal" else _match_terms(*segments, keys[1:])
        )


def _merge_reordered_evidence(pairs: list[_Pair]) -> list[_Pair]:
    """Merge the evidence of containers that appear on both sides in conflicting order.

    Optional parts of different layouts are ordered arbitrarily, and a later page may contradict
    that order. The container then appears twice, and both copies need the evidence from all pages.
    """
    unmatched_by_role = defaultdict(lambda: ([], []))
    for idx, (lhs, rhs) in enumerate(pairs):
        if (
            not (lhs and rhs)
            and (term := lhs or rhs).children
            and term.tag not in PROSE
        ):
            unmatched_by_role[term.role][not lhs].append(idx)
    for left_indices, right_indices in unmatched_by_role.values():
        for left_idx, right_idx in zip(left_indices, right_indices):
            lhs, rhs = pairs[left_idx][0], pairs[right_idx][1]
            merged_children = align(lhs.children, rhs.children)
            pairs[right_idx] = None, rhs._replace(children=merged_children)
            # During extraction, keep the page's slots only at their original position.
            if not any(term.slots for term in rhs.walk()):
                pairs[left_idx] = lhs._replace(children=merged_children), None
    return pairs


def _find_earlier_occurrence(merged: list[Term], term: Term) -> int:
    """Return the index of the nearest recent term with the same role, or ``len(merged)``."""
    lookback = reversed(range(max(len(merged) - _MAX_GROUP_LENGTH, 0), len(merged)))
    target_role = term.role
    return next(
        (idx for idx in lookback if merged[idx].role == target_role), len(merged)
    )


def _unify(lhs: Term, rhs: Term) -> Term:
    return Term(
        lhs.label,
        align(lhs.children, rhs.children),
        lhs.evidence and lhs.evidence.plus(rhs.evidence),
        lhs.optional or rhs.optional,
        lhs.repeated or rhs.repeated,
        slots=lhs.slots + rhs.slots,
    )
