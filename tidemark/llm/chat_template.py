"""A small sandboxed template language for chat formats, compiled to closures.

A template mixes literal text with

* ``{{ expression }}`` for output,
* ``{% if %} / {% elif %} / {% else %} / {% endif %}``,
* ``{% for name in expression %} / {% endfor %}`` with ``loop.index0``,
  ``loop.first`` and ``loop.last``,
* ``{% set name = expression %}``,
* ``{% generation %} / {% endgeneration %}`` around text a model learns to write,
* ``{# comments #}``; a dash inside a tag (``{%-``, ``-%}``) trims white space.

Expressions know literals, names, ``.key`` and ``[key]`` lookups, ``and or not``,
``== != < <= > >= in``, ``+`` and filters. Lookups read mapping keys and sequence
items only, never Python attributes, and only the given filters can be called, so
a template reaches nothing but its context.

``compile_template`` parses the text into a syntax tree, folds constants, and
returns a function from a context to an iterator of ``(text, generated)`` pieces.
Loops pull their items one at a time, so a long conversation is never held whole.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template is malformed or asks for something it may not reach."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A function without side effects over evaluated arguments."""

    function: Callable
    args: tuple


@dataclass(frozen=True)
class Choice:
    """``and`` / ``or``: the right side is evaluated only if the left doesn't decide."""

    stop_on: bool
    left: object
    right: object


@dataclass(frozen=True)
class Output:
    expression: object


@dataclass(frozen=True)
class Assign:
    name: str
    expression: object


@dataclass(frozen=True)
class Branch:
    condition: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _lookup(holder, key):
    if isinstance(holder, Mapping):
        return holder.get(key)
    if isinstance(holder, Sequence) and isinstance(key, int):
        return holder[key] if -len(holder) <= key < len(holder) else None
    return None


def _add(a, b):
    return a + b if isinstance(a, int) and isinstance(b, int) else _text(a) + _text(b)


def _text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


FILTERS: dict[str, Callable] = {
    "trim": lambda v: _text(v).strip(),
    "upper": lambda v: _text(v).upper(),
    "lower": lambda v: _text(v).lower(),
    "length": lambda v: len(v or ()),
    "default": lambda v, other: other if v is None else v,
}

COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<=": operator.le,
    ">=": operator.ge,
    "<": operator.lt,
    ">": operator.gt,
    "in": lambda a, b: a in (b or ()),
}

TAG = re.compile(r"\{([{%#])(-?)(.*?)(-?)[}%#]\}", re.S)
TOKEN = re.compile(r"""\s*(?:(\d+)|('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*")|([A-Za-z_]\w*)|(==|!=|<=|>=|[-+<>()\[\].,|=]))""", re.S)
STRING_ESCAPE = re.compile(r"\\(.)", re.S)
LITERALS = {"true": True, "false": False, "none": None}


class _Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, text: str, filters: Mapping[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        text = text.rstrip()
        while at < len(text):
            m = TOKEN.match(text, at)
            if not m:
                raise TemplateError(f"unexpected {text[at:at + 10]!r}")
            number, string, name, sign = m.groups()
            if number:
                self.tokens.append(("const", int(number)))
            elif string:
                body = STRING_ESCAPE.sub(lambda e: {"n": "\n", "t": "\t"}.get(e[1], e[1]), string[1:-1])
                self.tokens.append(("const", body))
            else:
                self.tokens.append(("name", name) if name else ("sign", sign))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] != "const" and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def need(self, value: str) -> None:
        if not self.take(value):
            raise TemplateError(f"expected {value!r}")

    def name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("expected a name")
        return self.tokens.pop(0)[1]

    def whole(self):
        found = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return found

    def either(self):
        left = self.both()
        while self.take("or"):
            left = Choice(True, left, self.both())
        return left

    def both(self):
        left = self.negated()
        while self.take("and"):
            left = Choice(False, left, self.negated())
        return left

    def negated(self):
        return Apply(operator.not_, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self):
        left = self.summed()
        while sign := self.take(*COMPARISONS):
            left = Apply(COMPARISONS[sign], (left, self.summed()))
        return left

    def summed(self):
        left = self.filtered()
        while self.take("+"):
            left = Apply(_add, (left, self.filtered()))
        return left

    def filtered(self):
        value = self.looked_up()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            args = [value]
            if self.take("("):
                while not self.take(")"):
                    args.append(self.either())
                    self.take(",")
            value = Apply(self.filters[name], tuple(args))
        return value

    def looked_up(self):
        value = self.single()
        while sign := self.take(".", "["):
            if sign == ".":
                value = Apply(_lookup, (value, Const(self.name())))
            else:
                value = Apply(_lookup, (value, self.either()))
                self.need("]")
        return value

    def single(self):
        if self.take("("):
            inside = self.either()
            self.need(")")
            return inside
        if self.take("-"):
            return Apply(operator.neg, (self.single(),))
        if not self.tokens or self.tokens[0][0] == "sign":
            raise TemplateError("expected a value")
        kind, value = self.tokens.pop(0)
        if kind == "const":
            return Const(value)
        return Const(LITERALS[value]) if value in LITERALS else Name(value)


def parse(template: str, filters: Mapping[str, Callable] = FILTERS) -> tuple:
    """The template's syntax tree, a tuple of nodes."""
    parts: list[tuple[str, str]] = []
    at, trim = 0, False
    for tag in TAG.finditer(template):
        text = template[at : tag.start()]
        text = text.lstrip() if trim else text
        parts.append(("text", text.rstrip() if tag[2] else text))
        parts.append((tag[1], tag[3].strip()))
        at, trim = tag.end(), bool(tag[4])
    parts.append(("text", template[at:].lstrip() if trim else template[at:]))
    parts.reverse()

    def block(*ends: str) -> tuple[tuple, str, str]:
        """Nodes up to one of the closing words; that word and what follows it in its tag."""
        nodes = []
        while parts:
            kind, text = parts.pop()
            if kind == "text":
                nodes.append(Output(Const(text)))
            elif kind == "{":
                nodes.append(Output(_Expression(text, filters).whole()))
            elif kind == "%":
                word, _, rest = text.partition(" ")
                if word in ends:
                    return tuple(nodes), word, rest
                nodes.append(statement(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), "", ""

    def branch(condition: str) -> Branch:
        then, word, rest = block("elif", "else", "endif")
        otherwise: tuple = ()
        if word == "elif":
            otherwise = (branch(rest),)
        elif word == "else":
            otherwise = block("endif")[0]
        return Branch(_Expression(condition, filters).whole(), then, otherwise)

    def statement(word: str, rest: str):
        if word == "if":
            return branch(rest)
        if word == "generation":
            return Generation(block("endgeneration")[0])
        if word in ("for", "set"):
            inner = _Expression(rest, filters)
            name = inner.name()
            inner.need("in" if word == "for" else "=")
            value = inner.whole()
            return Loop(name, value, block("endfor")[0]) if word == "for" else Assign(name, value)
        raise TemplateError(f"unknown statement {word!r}")

    return block()[0]


def fold(node):
    """The same tree with constant expressions evaluated, dead branches cut and neighbouring text joined."""
    if isinstance(node, tuple):
        out: list = []
        for x in map(fold, node):
            for y in x if isinstance(x, tuple) else (x,):
                constant = isinstance(y, Output) and isinstance(y.expression, Const)
                if constant and not _text(y.expression.value):
                    continue
                if constant and out and isinstance(out[-1], Output) and isinstance(out[-1].expression, Const):
                    out[-1] = Output(Const(_text(out[-1].expression.value) + _text(y.expression.value)))
                else:
                    out.append(y)
        return tuple(out)
    if isinstance(node, Apply):
        args = tuple(map(fold, node.args))
        if all(isinstance(a, Const) for a in args):
            return Const(node.function(*(a.value for a in args)))
        return Apply(node.function, args)
    if isinstance(node, Choice):
        left, right = fold(node.left), fold(node.right)
        if isinstance(left, Const):
            return left if bool(left.value) is node.stop_on else right
        return Choice(node.stop_on, left, right)
    if isinstance(node, Output):
        return Output(fold(node.expression))
    if isinstance(node, Assign):
        return Assign(node.name, fold(node.expression))
    if isinstance(node, Branch):
        condition = fold(node.condition)
        if isinstance(condition, Const):
            return fold(node.then if condition.value else node.otherwise)
        return Branch(condition, fold(node.then), fold(node.otherwise))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.items), fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    return node


def _value(node) -> Callable[[dict], object]:
    """A closure that evaluates an expression in a context."""
    if isinstance(node, Const):
        return lambda env, v=node.value: v
    if isinstance(node, Name):
        return lambda env, n=node.name: env.get(n)
    if isinstance(node, Choice):
        left, right, stop = _value(node.left), _value(node.right), node.stop_on
        return lambda env: found if bool(found := left(env)) is stop else right(env)
    function, args = node.function, tuple(map(_value, node.args))
    if len(args) == 1:
        return lambda env, a=args[0]: function(a(env))
    return lambda env: function(*(a(env) for a in args))


def _pieces(nodes: tuple, generated: bool) -> Callable[[dict], Iterator[Piece]]:
    """A closure that renders nodes in a context."""
    steps = tuple(_step(n, generated) for n in nodes)

    def run(env: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(env)

    return run


def _step(node, generated: bool) -> Callable[[dict], Iterator[Piece]]:
    if isinstance(node, Generation):
        return _pieces(node.body, True)
    if isinstance(node, Output):
        value = _value(node.expression)
        return lambda env: iter(((_text(value(env)), generated),))
    if isinstance(node, Assign):
        value = _value(node.expression)

        def assign(env: dict) -> Iterator[Piece]:
            env[node.name] = value(env)
            return iter(())

        return assign
    if isinstance(node, Branch):
        condition, then, otherwise = _value(node.condition), _pieces(node.then, generated), _pieces(node.otherwise, generated)
        return lambda env: then(env) if condition(env) else otherwise(env)
    items, body = _value(node.items), _pieces(node.body, generated)

    def loop(env: dict) -> Iterator[Piece]:
        rest = iter(items(env) or ())
        end = object()
        item, index = next(rest, end), 0
        while item is not end:
            following = next(rest, end)
            inside = {**env, node.name: item, "loop": {"index0": index, "first": index == 0, "last": following is end}}
            yield from body(inside)
            item, index = following, index + 1

    return loop


def compile_template(template: str, filters: Mapping[str, Callable] | None = None) -> Callable[[Mapping], Iterator[Piece]]:
    """A renderer: context in, ``(text, generated)`` pieces out. ``filters`` adds to the built-in ones."""
    run = _pieces(fold(parse(template, {**FILTERS, **(filters or {})})), False)
    return lambda context: run(dict(context))
