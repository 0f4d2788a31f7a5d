"""Parse CSS selectors into keys that elements must match, e.g. ``p``, ``.note``, ``[lang=de]``."""

import re
from typing import NamedTuple

from fleetlake.llm.html_tree import Element

_TOKEN_PATTERN = re.compile(
    r"""
    (?P<combinator>\s*>\s*|\s+)
    | (?P<name>\*|[.#]?[\w-]+)
    | \[(?P<attribute>[\w-]+)(?:=(?P<value>[\w-]+|"[^"]*"|'[^']*'))?]
    """,
    re.VERBOSE,
)
# Specificity weight of a selector key, by its first character. Tag names default to 1.
_SPECIFICITY_WEIGHTS = {"#": 1 << 16, ".": 1 << 8, "[": 1 << 8, "*": 0}


class Selector(NamedTuple):
    compounds: list[tuple[str, frozenset[str]]]
    """Compound selectors as (preceding combinator, keys) pairs, outermost element first."""
    specificity: int


def parse_selector(text: str) -> Selector | None:
    """Parse tag, class, ID and attribute selectors joined by descendant and child combinators.

    Returns ``None`` for any other syntax, such as pseudo-classes or sibling combinators.
    """
    text = text.strip()
    position = 0
    compounds = [(" ", set())]
    while token := _TOKEN_PATTERN.match(text, position):
        position = token.end()
        if token["combinator"]:
            compounds.append((token["combinator"].strip() or " ", set()))
        else:
            compounds[-1][1].add(_to_selector_key(token))
    if position < len(text) or not all(keys for _, keys in compounds):
        return None
    specificity = sum(
        _SPECIFICITY_WEIGHTS.get(key[0], 1) for _, keys in compounds for key in keys
    )
    return Selector(
        [(combinator, frozenset(keys)) for combinator, keys in compounds], specificity
    )


def get_selector_keys(element: Element) -> set[str]:
    """Return all selector keys that match the element's own tag and attributes."""
    keys = {"*", element.tag}
    for name, value in element.attributes.items():
        keys.update((f"[{name}]", f"[{name}={value}]"))
        if name == "id":
            keys.add(f"#{value}")
        elif name == "class":
            keys.update(f".{class_name}" for class_name in value.split())
    return keys


def _to_selector_key(token: re.Match) -> str:
    if name := token["name"]:
        return name if name[0] in ".#" else name.lower()
    value = "" if token["value"] is None else "=" + token["value"].strip("\"'")
    return f"[{token['attribute'].lower()}{value}]"
