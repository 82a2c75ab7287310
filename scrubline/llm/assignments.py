"""Lex assignments in source code and configuration to extract literals and the names they are assigned to.

The lexer is language-agnostic and resets at every assignment, so it handles truncated code and snippets embedded in
prose as well as complete files. Names and values may be of any length: possessive quantifiers keep the scan linear.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

_TARGET_PATTERN = re.compile(
    r"""(?:name|key)=["'](?P<attribute>[\w.:-]++)["'] \s++ value=          # <add key="a" value="b">
      | < (?P<element>[\w.:-]++) > (?=[^<>\s]++</)                        # <a>b</a>
      | \#define [ \t]++ (?P<macro>\w++) [ \t]
      | (?<![\w.-]) (?P<name>-{0,2}[A-Za-z_][\w.-]*+) ["']? \]? [ \t]*+
        (?: :[ \t]*+ [\w.&\[\]]++ [ \t]++ =(?!=)                          # a: str = b
          | :[ \t]++ &(?P<anchor>\w++) (?=[ \t])                          # a: &c b
          | := | => | \+?=(?!=) | :(?![:/]) )""",
    re.VERBOSE,
)
_TOKEN_PATTERN = re.compile(
    r"""[bfruBFRU@]{0,2} (?P<string> "{3}[\s\S]*?"{3} | '{3}[\s\S]*?'{3}
                                   | "[^"\\\n]*+(?:\\.[^"\\\n]*+)*+" | '[^'\\\n]*+(?:\\.[^'\\\n]*+)*+' | `[^`]*+` )
      | (?P<link> \+ | \.{1,2}(?=\s) | \\(?=\r?\n) | \|\| | \?\? | or\b )
      | (?P<close> \) )
      | (?P<open> \(
          | (?>[\w.]*?(?:[gG]et|[fF]etch|env)) [\w.]*+ \( \s*+ (?:"[^"\n]*+"|'[^'\n]*+') \s*+ (?:,|(?=\)))
          | (?:new\ )? (?: \w++(?:(?<=[sS]tr)|(?<=String)|(?<=[bB]ytes)) | String::from ) \( )
      | (?P<word> (?: [^\s"'`,;()<>{}\[\]&$]++ | \$\{[^{}\s]++\} | \$ )++ ) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_TRIPLE_QUOTES = ('"""', "'''")
_PLACEHOLDER_PATTERN = re.compile(r"[$#]?\{\{?\s?([\w.-]++)\s?\}\}?|\$([A-Za-z_]\w*)")

# Matches the gap between two tokens: whitespace, or line breaks optionally preceded by comments.
_TOKEN_GAP_PATTERN = re.compile(
    r"(?:[ \t]*+(?:(?<=\s)(?:#|//)[ \t][^\n=:]*+)?\r?\n)*+(?P<indent>[ \t]*+)"
)

# Matches the start of a line that begins a new assignment, and so does not continue the previous line.
_NEXT_TARGET_PATTERN = re.compile(
    r"""(?:[+-][ \t]*+)?(["']?)\$?[\w.-]++\1[ \t]*+(?:\+?=(?!=)|:(?![:/]))"""
)

# Matches all targets but the last in ``a, b, c =``, from the start of the statement.
_PRECEDING_TARGETS_PATTERN = re.compile(
    r"\s*+(?:(?:var|let|const|local)\s++)?\[?((?:\$?[\w.]++[ \t]*+,[ \t]*+)++)\$?"
)

_BLOCK_HEADER_PATTERN = re.compile(r"[ \t]++[|>][0-9+-]{0,2}[ \t]*+\r?\n")
_BLOCK_LINE_PATTERN = re.compile(
    r"(?:[ \t]*+\r?\n)*+(?P<indent>[ \t]*+)(?P<value>[^\r\n]++)(?<!: [|>])(?<!: [|>][+-])\r?\n?"
)


@dataclass(eq=False)
class Literal:
    """A literal in the source text and the highest-weight name it is assigned to, directly or indirectly."""

    start: int
    value: str
    quoted: bool
    target: str | None = None
    weight: float = 0.0

    @property
    def end(self) -> int:
        """The exclusive end offset of the literal in the source text."""
        return self.start + len(self.value)


@dataclass(frozen=True)
class _Operand:
    """An operand that resolves to the constant ``name`` if it is defined, and to ``literal`` otherwise."""

    name: str | None
    literal: Literal | None


@dataclass(eq=False)
class _AssignedValue:
    """The resolved right-hand side of an assignment. It references other constants instead of copying their literals.

    ``head`` is only used to compute ``long_enough``: it holds the first distinct literals, up to the minimum length.
    """

    operands: list[_AssignedValue | Literal]
    head: list[Literal]
    long_enough: bool


def find_assigned_literals(
    text: str, weight_fn: Callable[[str], float], min_length: int
) -> list[Literal]:
    """Find literals assigned to a name with positive weight, directly or via constants, concatenation or interpolation.

    A name resolves to its most recent assignment. A forward reference resolves to the name's last assignment, as in
    configuration files. An assignment qualifies if its distinct literals total at least ``min_length`` characters.
    When names tie on weight, the one that sorts last becomes the target.
    """
    if not ("=" in text or ":" in text or "</" in text or "#define" in text):
        return []
    assignments = list(_iter_assignments(text))
    constants: dict[str, _AssignedValue] = {}
    for name, terms in assignments:
        constants[name] = _resolve_value(terms, constants, min_length)
    values: list[tuple[str, _AssignedValue]] = []
    for name, terms in assignments:
        constants[name] = _resolve_value(terms, constants, min_length)
        values.append((name, constants[name]))

    weights = {name: weight_fn(name) for name in constants}
    targets = [
        (weights[name], name, value)
        for name, value in values
        if value.long_enough and weights[name] > 0
    ]
    # Process targets by descending weight, so a literal's first target is final and nothing needs to be revisited.
    visited: set[_AssignedValue | Literal] = set()
    for weight, name, value in sorted(
        targets, key=lambda target: target[:2], reverse=True
    ):
        for literal in _iter_unvisited_literals(value, visited):
            literal.target, literal.weight = name, weight
    collected: set[_AssignedValue | Literal] = set()
    return [
        literal
        for _, value in values
        for literal in _iter_unvisited_literals(value, collected)
        if literal.target
    ]


def _resolve_value(
    terms: list[_Operand], constants: dict[str, _AssignedValue], min_length: int
) -> _AssignedValue:
    operands = [
        operand for term in terms if (operand := constants.get(term.name, term.literal))
    ]
    head: list[Literal] = []
    length = 0
    for operand in operands:
        for literal in (
            operand.head if isinstance(operand, _AssignedValue) else [operand]
        ):
            if length < min_length and literal.value and literal not in head:
                head.append(literal)
                length += len(literal.value)
    return _AssignedValue(operands, head, length >= min_length)


def _iter_unvisited_literals(
    value: _AssignedValue, visited: set[_AssignedValue | Literal]
) -> Iterator[Literal]:
    """Yield the unvisited literals of ``value`` from left to right, adding every traversed node to ``visited``."""
    stack: list[_AssignedValue | Literal] = [value]
    while stack:
        if (operand := stack.pop()) in visited:
            continue
        visited.add(operand)
        if isinstance(operand, _AssignedValue):
            stack += reversed(operand.operands)
        else:
            yield operand


def _iter_assignments(text: str) -> Iterator[tuple[str, list[_Operand]]]:
    pos = 0
    while target := _TARGET_PATTERN.search(text, pos):
        name = target[target.lastgroup]
        preceding_names = _find_preceding_targets(text, pos, target)
        pos = target.end()
        for preceding_name in preceding_names:
            terms, pos = _parse_expression(text, pos, in_list=True)
            if not text.startswith(
                ",", pos := _TOKEN_GAP_PATTERN.match(text, pos).end()
            ):
                break  # A single value is being unpacked, so it may be assigned to the last name.
            yield preceding_name, terms
            pos += 1
        else:
            terms, pos = _parse_block_scalar(text, target) or _parse_expression(
                text, pos
            )
        yield name, (
            [_Operand(name, None), *terms] if target[0].endswith("+=") else terms
        )
        if target["anchor"]:
            yield target["name"], terms


def _find_preceding_targets(text: str, scan_start: int, target: re.Match) -> list[str]:
    """Return the names that precede ``target`` in a statement like ``user, password = ...``."""
    start = (
        max(
            text.rfind(delimiter, max(scan_start - 1, 0), target.start())
            for delimiter in "\n;"
        )
        + 1
    )
    is_statement = target[0].endswith("=") and (start or not scan_start)
    match = is_statement and _PRECEDING_TARGETS_PATTERN.fullmatch(
        text, start, target.start()
    )
    return re.findall(r"[\w.]+", match[1]) if match else []


def _parse_block_scalar(
    text: str, target: re.Match
) -> tuple[list[_Operand], int] | None:
    """Return the lines and start offset of a YAML block scalar (``key: |``), or None if there is none.

    Scanning resumes at the start of the block because its lines may contain assignments of their own. A block ends
    at the header of a nested block, so no line is parsed for more than one key.
    """
    if not (target["anchor"] or target[0].endswith(":")) or not (
        header := _BLOCK_HEADER_PATTERN.match(text, target.end())
    ):
        return None
    key_indent = target.start() - text.rfind("\n", 0, target.start()) - 1
    terms, pos = [], header.end()
    while (line := _BLOCK_LINE_PATTERN.match(text, pos)) and len(
        line["indent"]
    ) > key_indent:
        terms.append(
            _Operand(None, Literal(line.start("value"), line["value"], quoted=True))
        )
        pos = line.end()
    return terms, header.end()


def _parse_expression(
    text: str, pos: int, in_list: bool = False
) -> tuple[list[_Operand], int]:
    """Parse the right-hand side starting at ``pos`` and return its operands and end offset.

    The default of an environment lookup is an operand, but the variable's name and other calls' arguments are not.
    """
    if in_list and text.startswith(
        ("[", "("), bracket_pos := _TOKEN_GAP_PATTERN.match(text, pos).end()
    ):
        pos = bracket_pos + 1
    terms: list[_Operand] = []
    prev_kind, depth = None, 0
    while token := _TOKEN_PATTERN.match(
        text, (gap := _TOKEN_GAP_PATTERN.match(text, pos)).end()
    ):
        if "\n" in gap[0] and not _is_line_continuation(token, gap, prev_kind, depth):
            break
        if (
            token["word"]
            and prev_kind in ("string", "word", "close")
            or token["close"]
            and not depth
        ):
            break
        if token["call"]:
            return terms, token.end()
        if token["string"]:
            quote_len = 3 if token["string"][:3] in _TRIPLE_QUOTES else 1
            terms += _split_interpolation(
                token["string"][quote_len:-quote_len],
                token.start("string") + quote_len,
                quoted=True,
            )
        elif token["word"] and "$" in token["word"]:
            terms += _split_interpolation(
                token["word"], token.start("word"), quoted=False
            )
        elif token["word"]:
            bare_literal = (
                None
                if terms
                else Literal(
                    token.start("word"), token["word"].rstrip("."), quoted=False
                )
            )
            terms.append(_Operand(token["word"].lstrip("*"), bare_literal))
        prev_kind = token.lastgroup
        depth = depth + bool(token["open"]) - bool(token["close"])
        pos = token.end()
    return terms, pos


def _is_line_continuation(
    token: re.Match, gap: re.Match, prev_kind: str | None, depth: int
) -> bool:
    """Return whether a token on a new line continues an expression whose previous token was of kind ``prev_kind``.

    An expression continues inside parentheses or next to an operator. A value may also start on the next line if it
    is quoted or indented, unless it is a docstring following a colon.
    """
    text = token.string
    if _NEXT_TARGET_PATTERN.match(text, token.start()):
        return False
    if prev_kind:
        return depth > 0 or "link" in (prev_kind, token.lastgroup)
    is_docstring = text[gap.start() - 1] == ":" and (token["string"] or "").startswith(
        _TRIPLE_QUOTES
    )
    return (
        bool(token["string"] or gap["indent"])
        and gap[0].count("\n") == 1
        and not is_docstring
    )


def _split_interpolation(value: str, start: int, quoted: bool) -> Iterator[_Operand]:
    """Split a value at placeholders such as ``${name}``. ``$name`` is literal text unless that constant is defined."""
    pos = 0
    for match in _PLACEHOLDER_PATTERN.finditer(value):
        if match.start() > pos:
            yield _Operand(
                None, Literal(start + pos, value[pos : match.start()], quoted)
            )
        yield _Operand(
            match[1] or match[2],
            Literal(start + match.start(), match[0], quoted) if match[2] else None,
        )
        pos = match.end()
    if pos < len(value):
        yield _Operand(None, Literal(start + pos, value[pos:], quoted))
