"""Chat template rendering and parsing, with round-trip validation of the rendered text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    turn: Turn
    start: int
    end: int
    """``[start, end)`` is the code point range of the turn's text in the rendered string."""


class Escaping(IntEnum):
    NONE = 0
    CONTROL_STRINGS = 1
    """Escape the first character of every control string, and line feeds in the role."""
    EVERYTHING = 2
    """Escape every character that could start a control string or an escape sequence."""


@dataclass(frozen=True)
class ChatTemplate:
    """Renderer and parser for the grammar ``(turn_start role LF text turn_end LF)*``.

    Rendered roles and texts must not contain control strings. Within them, ``&#N;`` decodes to
    code point N only for ``&``, a line feed or the first character of a control string.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    """Additional strings that the tokenizer treats as control tokens."""

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^&#;\d\n][^\n]*", control) for control in self.controls
        ):
            raise ValueError(
                "a control string must be one line and not begin like an escape"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def format(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Return the rendered text, the turns parsed from it, and the number of escaped turns.

        Turns are first rendered unescaped. Until the round trip succeeds, the escaping level is
        raised only for turns that conflict with the grammar, so all other turns stay verbatim.
        """
        levels = [Escaping.NONE] * len(turns)
        for _ in Escaping:
            rendered_turns = [
                self._render(turn, level) for turn, level in zip(turns, levels)
            ]
            text = "".join(rendered_turns)
            parsed = self.parse(text)
            if _round_trips(parsed, turns):
                return text, parsed, len(turns) - levels.count(Escaping.NONE)
            levels = [
                level if _round_trips(self.parse(rendered), [turn]) else level + 1
                for turn, level, rendered in zip(turns, levels, rendered_turns)
            ]
        raise ValueError(f"the control strings {self.controls} cannot be told apart")

    def parse(self, text: str) -> list[ParsedTurn] | None:
        """Parse rendered text into turns, or return ``None`` if it does not match the grammar."""
        control_matches = re.finditer(self._control_pattern(), text)
        parsed, position = [], 0
        for opening in control_matches:
            closing = next(control_matches, None)
            if (
                opening.start() != position
                or opening[0] != self.turn_start
                or closing is None
            ):
                return None
            role, line_feed, content = text[opening.end() : closing.start()].partition(
                "\n"
            )
            if not line_feed or not text.startswith(
                self.turn_end + "\n", closing.start()
            ):
                return None
            turn = Turn(self.unescape(role), self.unescape(content))
            parsed.append(
                ParsedTurn(turn, closing.start() - len(content), closing.start())
            )
            position = closing.end() + 1
        return parsed if position == len(text) else None

    def unescape(self, content: str) -> str:
        if "&#" not in content:
            return content
        unescape_map = {
            _escape(character): character for character in self._special_characters()
        }
        return re.sub(
            "|".join(unescape_map), lambda match: unescape_map[match[0]], content
        )

    def _render(self, turn: Turn, level: int) -> str:
        role, text = turn
        if level != Escaping.NONE:
            if level == Escaping.CONTROL_STRINGS:
                pattern = f"(?={self._control_pattern()})."
            else:
                pattern = f"(?!\n)[{re.escape(self._special_characters())}]"
            role, text = (
                re.sub(pattern, lambda match: _escape(match[0]), part) for part in turn
            )
            role = role.replace("\n", _escape("\n"))
        return f"{self.turn_start}{role}\n{text}{self.turn_end}\n"

    def _control_pattern(self) -> str:
        return "|".join(map(re.escape, sorted(self.controls, key=len, reverse=True)))

    def _special_characters(self) -> str:
        return "&\n" + "".join(control[0] for control in self.controls)


def _escape(character: str) -> str:
    return f"&#{ord(character)};"


def _round_trips(parsed: list[ParsedTurn] | None, turns: Sequence[Turn]) -> bool:
    return parsed is not None and [parsed_turn.turn for parsed_turn in parsed] == list(
        turns
    )
