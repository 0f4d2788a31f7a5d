"""Resolve the CSS properties that determine whether and how an element is displayed."""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

from fleetlake.llm.html_selectors import Selector, get_selector_keys, parse_selector
from fleetlake.llm.html_tree import BLOCKS, LISTS, TABLE_PARTS, Element

# Tags whose content a browser with scripting enabled never renders, or renders only as a fallback.
_UNRENDERED = frozenset("""
    area audio base canvas datalist defs desc iframe link meta metadata noembed noframes noscript
    param rp script style template title video
    """.split())
_DEFAULT_STYLES = {
    **dict.fromkeys(BLOCKS | TABLE_PARTS | {"option"}, {"display": "block"}),
    **dict.fromkeys(
        ("listing", "pre", "textarea", "xmp"),
        {"display": "block", "white-space": "pre"},
    ),
    **dict.fromkeys(LISTS, {"display": "block", "list-style": "disc"}),
    "ol": {"display": "block", "list-style": "decimal"},
}
# Maps a list's ``type`` attribute to its CSS counter style.
_LIST_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|$)", re.DOTALL)
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space|opacity|text-align|list-style)(?:-type)?"
    r"\s*:\s*([\w.-]+)[^;!]*(!\s*important)?"
)
_OTHER_MEDIA_PATTERN = re.compile(r"print|speech|\(", re.IGNORECASE)
_INLINE_SPECIFICITY = 1 << 30

Declaration = tuple[bool, int, int, str, str]
"""(important, specificity, position, property, value). The first three set the cascade order."""


@dataclass(eq=False)
class _SelectorTrieNode:
    """Trie node for a selector or selector prefix. Rules with a common prefix share nodes."""

    declarations: dict[tuple[bool, str], Declaration] = field(default_factory=dict)
    onward: dict[str, "_Steps"] = field(default_factory=dict)
    """Child nodes, grouped by combinator."""


class _Steps:
    """Compound selectors, each indexed by one of its keys to limit the candidates checked."""

    def __init__(self) -> None:
        self.by_mark: dict[str, dict[frozenset[str], _SelectorTrieNode]] = defaultdict(
            dict
        )

    def add(self, selector: Selector) -> _SelectorTrieNode:
        node = _SelectorTrieNode(onward={" ": self})
        for combinator, keys in selector.compounds:
            steps = node.onward.setdefault(combinator, _Steps())
            node = steps.by_mark[min(keys)].setdefault(keys, _SelectorTrieNode())
        return node

    def matching(self, keys: set[str]) -> Iterator[_SelectorTrieNode]:
        for key in keys:
            if key in self.by_mark:
                yield from (
                    node
                    for required, node in self.by_mark[key].items()
                    if required <= keys
                )


@dataclass(frozen=True)
class Styles:
    """Cascade of browser defaults, embedded stylesheets and inline styles within an element.

    Selectors are matched top-down: each element passes its partial matches to its children, so
    ancestors are never revisited. Selectors that ``parse_selector`` does not support and rules
    inside at-rules are ignored.
    """

    for_descendants: frozenset[_Steps]
    for_children: frozenset[_Steps] = frozenset()

    @classmethod
    def from_sheets(cls, sheets: list[Element]) -> "Styles":
        root = _Steps()
        for position, (selectors, body) in enumerate(_parse_rules(sheets)):
            declarations = _parse_declarations(body, 0, position)
            parsed = map(parse_selector, selectors.split(",") if declarations else ())
            for selector in filter(None, parsed):
                rule = root.add(selector).declarations
                for important, _, _, name, value in declarations:
                    rule[important, name] = (
                        important,
                        selector.specificity,
                        position,
                        name,
                        value,
                    )
        return cls(frozenset([root] if root.by_mark else []))

    def of(self, element: Element) -> tuple[dict[str, str], "Styles"]:
        """Return a child's properties, excluding inherited ones, and the styles for its subtree."""
        if element.tag in _UNRENDERED:
            return {"display": "none"}, self
        style = _user_agent_style(element)
        if not self.for_descendants and "style" not in element.attributes:
            return style, self
        keys = get_selector_keys(element)
        candidates = self.for_descendants | self.for_children
        matched = [node for steps in candidates for node in steps.matching(keys)]
        declarations = _parse_declarations(
            element.attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        declarations += (
            decl for node in matched for decl in node.declarations.values()
        )
        descendant_steps, child_steps = (
            frozenset(
                node.onward[combinator] for node in matched if combinator in node.onward
            )
            for combinator in " >"
        )
        style = {**style, **{name: value for *_, name, value in sorted(declarations)}}
        return style, Styles(self.for_descendants | descendant_steps, child_steps)


def _user_agent_style(element: Element) -> dict[str, str]:
    """Return the default style for the tag and its attributes. Any author rule overrides it."""
    tag, attributes = element.tag, element.attributes
    style = _DEFAULT_STYLES.get(tag, {})
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        style = {**style, "display": "none"}
    if "align" in attributes and tag in TABLE_PARTS:
        style = {**style, "text-align": attributes["align"].lower()}
    if tag in ("ol", "li") and attributes.get("type") in _LIST_TYPES:
        style = {**style, "list-style": _LIST_TYPES[attributes["type"]]}
    return style


def _parse_rules(sheets: list[Element]) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level rule that applies to screen media."""
    css = "\n".join(
        text
        for sheet in sheets
        if not _OTHER_MEDIA_PATTERN.search(sheet.attributes.get("media", ""))
        for text in sheet.children
        if isinstance(text, str)
    )
    parts = re.split(r"([{}])", _COMMENT_PATTERN.sub("", css))
    depth = 0
    for i in range(1, len(parts), 2):
        depth = depth + 1 if parts[i] == "{" else max(0, depth - 1)
        if depth == 1 and parts[i] == "{":
            # Strip pseudo-class arguments so their commas are not read as selector separators.
            selectors = re.sub(r"\([^()]*\)", "()", parts[i - 1].rpartition(";")[2])
            yield selectors, parts[i + 1]


def _parse_declarations(
    body: str, specificity: int, position: int
) -> list[Declaration]:
    latest = {
        (bool(important), name): value
        for name, value, important in _DECLARATION_PATTERN.findall(body.lower())
    }
    return [
        (important, specificity, position, name, value)
        for (important, name), value in latest.items()
    ]
