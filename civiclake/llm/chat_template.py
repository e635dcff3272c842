"""A chat template that delimits every turn and round-trips losslessly for any text."""

import re
from collections.abc import Iterator

BOS_TOKEN = "<s>"

# Opening and closing delimiters for each standard role. Any other role name is written between the custom delimiters.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
_CUSTOM_TURN_END = "[/TURN]"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in _ROLE_DELIMITERS.values() for delimiter in pair),
    *_CUSTOM_ROLE_DELIMITERS,
    _CUSTOM_TURN_END,
)

_CHAR_TO_ENTITY = {"<": "&lt;", "[": "&lsqb;", "&": "&amp;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_DELIMITER_TO_ROLE = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ENTITY_PATTERN = "|".join(_ENTITY_TO_CHAR)

# Most tokenizers' special tokens start with "<|", so escape that too to prevent special token injection.
_ESCAPE_PATTERN = re.compile(rf"{_CONTROL_PATTERN}|{_ENTITY_PATTERN}|<\|")


def escape(text: str) -> str:
    """Escape control strings, special token prefixes and entities by replacing their first character with an entity."""
    return _ESCAPE_PATTERN.sub(
        lambda match: _CHAR_TO_ENTITY[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    return re.sub(_ENTITY_PATTERN, lambda match: _ENTITY_TO_CHAR[match[0]], text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped text and closing delimiter."""
    opening, closing = _ROLE_DELIMITERS.get(role) or (
        escape(role).join(_CUSTOM_ROLE_DELIMITERS),
        _CUSTOM_TURN_END,
    )
    return opening, escape(text), closing


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted conversation."""
    pieces = re.split(f"({_CONTROL_PATTERN})", formatted)
    delimiters, contents = pieces[1::2], pieces[2::2]
    for index, (delimiter, content) in enumerate(zip(delimiters, contents)):
        if delimiter in _DELIMITER_TO_ROLE:
            yield _DELIMITER_TO_ROLE[delimiter], unescape(content)
        elif delimiter == _CUSTOM_ROLE_DELIMITERS[1]:
            yield unescape(contents[index - 1]), unescape(content)
