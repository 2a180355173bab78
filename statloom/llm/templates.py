"""A small template language, compiled to Python closures.

Templates look like those that chat models are published with::

    {% for turn in messages %}{{ turn.role }}: {% if turn.role == 'assistant' %}
    {% generation %}{{ turn.text }}{% endgeneration %}{% endif %}{% endfor %}

They hold text, ``{{ expression }}``, the blocks ``if``/``elif``/``else``,
``for``, ``set`` and ``generation``, and comments (``{# #}``); a dash next to
a brace (``{%-``, ``-%}``) drops white space there. A template can read the
values that it is given and nothing else: it has no calls, and a dot or
brackets look up keys, never attributes of Python objects.

A template is parsed into a tree of tuples, what depends on no value is
computed once, and each node that is left becomes a closure.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

Scope = dict[str, Any]
#: A piece of output and whether a ``generation`` block holds it.
Piece = tuple[str, bool]

TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
TOKEN = re.compile(r"""\s*('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\d+|\w+|[=!<>]=|[-+~<>()\[\]|.=])""", re.DOTALL)
#: Binary operators, those that bind least first.
LEVELS = [["or"], ["and"], ["==", "!=", "<", "<=", ">", ">=", "in"], ["~"], ["+", "-"]]
NAMES = {"true": True, "false": False, "none": None}
WORDS = {"or", "and", "in", "not"}


class TemplateError(ValueError):
    """A template that doesn't follow the language, or asks for a value that isn't there."""


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


APPLY: dict[str, Callable[[Any, Any], Any]] = {
    "==": operator.eq, "!=": operator.ne, "<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
    "in": lambda a, b: a in b, "~": lambda a, b: as_text(a) + as_text(b), "+": operator.add, "-": operator.sub}
FILTERS: dict[str, Callable[[Any], Any]] = {
    "trim": lambda v: as_text(v).strip(), "upper": lambda v: as_text(v).upper(), "lower": lambda v: as_text(v).lower(),
    "length": len}


class _Expression:
    """Reads the expression in a tag, token by token."""

    def __init__(self, source: str) -> None:
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append(found[1])
            at = found.end()

    def take(self, *wanted: str) -> str | None:
        """The next token, if it is one of ``wanted``."""
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in wanted else None

    def need(self, wanted: str) -> None:
        if not self.take(wanted):
            raise TemplateError(f"{wanted!r} is missing before {' '.join(self.tokens)!r}")

    def name(self) -> str:
        if not self.tokens or not self.tokens[0].isidentifier() or self.tokens[0] in WORDS:
            raise TemplateError(f"a name is missing before {' '.join(self.tokens)!r}")
        return self.tokens.pop(0)

    def whole(self) -> tuple:
        tree = self.binary(0)
        if self.tokens:
            raise TemplateError(f"cannot read {' '.join(self.tokens)!r}")
        return tree

    def binary(self, level: int) -> tuple:
        if level == len(LEVELS):
            return self.operand()
        if level == 2 and self.take("not"):
            return ("not", self.binary(2))
        tree = self.binary(level + 1)
        while True:
            if level == 2 and self.tokens[:2] == ["not", "in"]:
                del self.tokens[:2]
                tree = ("not", ("binary", "in", tree, self.binary(level + 1)))
            elif symbol := self.take(*LEVELS[level]):
                tree = ("binary", symbol, tree, self.binary(level + 1))
            else:
                return tree

    def operand(self) -> tuple:
        if self.take("("):
            tree = self.binary(0)
            self.need(")")
        elif self.tokens and (self.tokens[0][0] in "'\"" or self.tokens[0].isdecimal()):
            tree = ("value", ast.literal_eval(self.tokens.pop(0)))
        else:
            name = self.name()
            tree = ("value", NAMES[name]) if name in NAMES else ("name", name)
        while symbol := self.take(".", "[", "|"):
            if symbol == "[":
                tree = ("item", tree, self.binary(0))
                self.need("]")
            else:
                tree = ("item", tree, ("value", self.name())) if symbol == "." else ("filter", self.name(), tree)
        return tree


def parse(source: str) -> list[tuple]:
    """The syntax tree of a template: a list of statements."""
    pieces = TAG.split(source)
    for i in range(1, len(pieces), 2):
        if pieces[i][2] == "-":
            pieces[i - 1] = pieces[i - 1].rstrip()
        if pieces[i][-3] == "-":
            pieces[i + 1] = pieces[i + 1].lstrip()
    pieces.reverse()
    body, end = _body(pieces)
    if end:
        raise TemplateError(f"{end[0]!r} ends nothing")
    return body


def _body(pieces: list[str]) -> tuple[list[tuple], tuple[str, _Expression] | None]:
    """Statements up to the tag that ends their block, and that tag."""
    body: list[tuple] = []
    while pieces:
        piece = pieces.pop()
        inner = piece[2:-2].strip("-").strip()
        if not TAG.fullmatch(piece):
            body.append(("text", piece))
        elif piece.startswith("{{"):
            body.append(("put", _Expression(inner).whole()))
        elif piece.startswith("{%"):
            tag = _Expression(inner)
            word = tag.name()
            if word == "set":
                name = tag.name()
                tag.need("=")
                body.append(("set", name, tag.whole()))
            elif word == "for":
                name = tag.name()
                tag.need("in")
                body.append(("for", name, tag.whole(), _closed(pieces, "endfor")))
            elif word == "generation":
                body.append(("generation", _closed(pieces, "endgeneration")))
            elif word == "if":
                body.append(_choice(pieces, tag))
            else:
                return body, (word, tag)
    return body, None


def _closed(pieces: list[str], word: str) -> list[tuple]:
    body, end = _body(pieces)
    if not end or end[0] != word:
        raise TemplateError(f"{word!r} is missing")
    return body


def _choice(pieces: list[str], tag: _Expression) -> tuple:
    condition = tag.whole()
    body, end = _body(pieces)
    match end:
        case ("elif", following):
            return ("if", condition, body, [_choice(pieces, following)])
        case ("else", _):
            return ("if", condition, body, _closed(pieces, "endif"))
        case ("endif", _):
            return ("if", condition, body, [])
    raise TemplateError("'endif' is missing")


class Template:
    """A compiled template; ``filters`` adds to those of the language."""

    def __init__(self, source: str, filters: dict[str, Callable[[Any], Any]] | None = None) -> None:
        self.filters = {**FILTERS, **(filters or {})}
        self.tree = self.fold(parse(source))
        self.run = self.block(self.tree)

    def render(self, **values: Any) -> Iterator[Piece]:
        """The pieces of the output in order.

        They come while loops run, so a loop may read an iterator of any
        length. A loop knows ``loop.index0``, ``loop.index``, ``loop.first``
        and ``loop.last``; what its body sets ends with each turn of it.
        """
        return self.run(dict(values))

    def fold(self, body: list[tuple]) -> list[tuple]:
        """``body`` with constant expressions computed, constant choices made and neighbouring texts joined."""
        out: list[tuple] = []
        for statement in body:
            match statement:
                case ("put", tree):
                    tree = self.constant(tree)
                    found = [("text", as_text(tree[1])) if tree[0] == "value" else ("put", tree)]
                case ("if", condition, then, other):
                    condition, then, other = self.constant(condition), self.fold(then), self.fold(other)
                    found = (then if condition[1] else other) if condition[0] == "value" else [("if", condition, then, other)]
                case ("for", name, tree, inner):
                    found = [("for", name, self.constant(tree), self.fold(inner))]
                case ("set", name, tree):
                    found = [("set", name, self.constant(tree))]
                case ("generation", inner):
                    found = [("generation", self.fold(inner))]
                case _:
                    found = [statement]
            for node in found:
                if node[0] == "text" and out and out[-1][0] == "text":
                    node = ("text", out.pop()[1] + node[1])
                if node != ("text", ""):
                    out.append(node)
        return out

    def constant(self, tree: tuple) -> tuple:
        """An expression with every part that names no value computed."""
        tree = tuple(self.constant(t) if isinstance(t, tuple) else t for t in tree)
        parts = [t for t in tree if isinstance(t, tuple)]
        if parts and all(t[0] == "value" for t in parts):
            return ("value", self.expression(tree)({}))
        return tree

    def expression(self, tree: tuple) -> Callable[[Scope], Any]:
        match tree:
            case ("value", value):
                return lambda scope: value
            case ("name", name):
                return lambda scope: _look_up(scope, name)
            case ("item", of, key):
                of, key = self.expression(of), self.expression(key)
                return lambda scope: _look_up(of(scope), key(scope))
            case ("not", of):
                of = self.expression(of)
                return lambda scope: not of(scope)
            case ("filter", name, of):
                if name not in self.filters:
                    raise TemplateError(f"there is no filter {name!r}")
                change, of = self.filters[name], self.expression(of)
                return lambda scope: change(of(scope))
            case ("binary", symbol, a, b):
                a, b = self.expression(a), self.expression(b)
                if symbol == "and":
                    return lambda scope: a(scope) and b(scope)
                if symbol == "or":
                    return lambda scope: a(scope) or b(scope)
                apply = APPLY[symbol]
                return lambda scope: apply(a(scope), b(scope))
        raise TemplateError(f"cannot compile {tree!r}")

    def block(self, body: list[tuple]) -> Callable[[Scope], Iterator[Piece]]:
        steps = [self.statement(s) for s in body]

        def run(scope: Scope) -> Iterator[Piece]:
            for step in steps:
                yield from step(scope)
        return run

    def statement(self, statement: tuple) -> Callable[[Scope], Iterable[Piece]]:
        match statement:
            case ("text", text):
                pieces = ((text, False),)
                return lambda scope: pieces
            case ("put", tree):
                value = self.expression(tree)
                return lambda scope: ((as_text(value(scope)), False),)
            case ("set", name, tree):
                value = self.expression(tree)
                return lambda scope: scope.update({name: value(scope)}) or ()
            case ("if", condition, then, other):
                test, then, other = self.expression(condition), self.block(then), self.block(other)
                return lambda scope: (then if test(scope) else other)(scope)
            case ("generation", inner):
                inner = self.block(inner)
                return lambda scope: ((text, True) for text, _ in inner(scope))
            case ("for", name, tree, inner):
                items, inner = self.expression(tree), self.block(inner)

                def loop(scope: Scope) -> Iterator[Piece]:
                    for i, (item, last) in enumerate(_marking_last(items(scope))):
                        about = {"index0": i, "index": i + 1, "first": i == 0, "last": last}
                        yield from inner({**scope, name: item, "loop": about})
                return loop
        raise TemplateError(f"cannot compile {statement!r}")


def _look_up(of: Any, key: Any) -> Any:
    if not isinstance(of, (dict, list, tuple, str)):
        raise TemplateError(f"{type(of).__name__} holds no values to look up")
    try:
        return of[key]
    except (KeyError, IndexError, TypeError):
        raise TemplateError(f"there is no value {key!r}") from None


def _marking_last(items: Iterable[Any]) -> Iterator[tuple[Any, bool]]:
    """Each item, and whether it is the last one."""
    held: list[Any] = []
    for item in items:
        if held:
            yield held.pop(), False
        held.append(item)
    for item in held:
        yield item, True
