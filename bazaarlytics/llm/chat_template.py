"""Compile chat templates and format conversations with them.

A template is text with ``{{ expression }}`` and the statements ``{% if %}``, ``{% elif %}``,
``{% else %}``, ``{% for x in list %}``, ``{% set x = expression %}`` and
``{% generation %}``, each block closed by its ``end...``; a ``-`` inside a tag strips the
white space beside it.  ``generation`` marks text that a model should learn to produce.  The
language is closed: expressions reach only the given values and their entries, and there are
no calls, only the filters named here.

The template is parsed into a syntax tree, constant parts are worked out, and the rest
becomes nested Python closures, so formatting a conversation interprets nothing.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.llm.groups import whole_groups

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# Marks turns; only the assistant's text is learnt.
CHAT_TEMPLATE = (
    "{% for message in messages %}"
    + TURN_START
    + "{{ message.role | control | line }}\n"
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | control }}{% endgeneration %}"
    + "{% else %}{{ message.text | control }}{% endif %}"
    + TURN_END
    + "\n{% endfor %}"
)


def escape_control(text: str) -> str:
    """Keep control strings in a text from acting: a backslash goes between ``<`` and ``|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape_control(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """Keep a text on one line."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def unescape_line(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "control": escape_control, "line": escape_line, "trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len, "string": str,
}
OPERATORS: dict[str, Callable[[Any, Any], Any]] = {
    "==": operator.eq, "!=": operator.ne, "+": operator.add, "in": lambda a, b: a in b, "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}
CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template isn't well formed or asks for something that isn't there."""


@dataclass
class Constant:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Entry:
    of: Any
    key: Any


@dataclass
class Apply:
    function: Callable
    arguments: list


@dataclass
class Output:
    value: Any


@dataclass
class If:
    condition: Any
    then: list
    otherwise: list


@dataclass
class For:
    name: str
    items: Any
    body: list


@dataclass
class Set:
    name: str
    value: Any


@dataclass
class Generation:
    body: list


_TAG = re.compile(r"(\s*)\{([{%])-|\{([{%])")
_WORD = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[-+|.,()\[\]=]))")


class _Expression:
    """Parses one tag's words by precedence: or, and, not, comparison, sum, filters."""

    def __init__(self, source: str):
        self.words, at = [], 0
        while source[at:].strip():
            word = _WORD.match(source, at)
            if not word:
                raise TemplateError(f"unexpected {source[at:].strip()!r}")
            self.words.append(word)
            at = word.end()
        self.at = 0

    def peek(self) -> str | None:
        return self.words[self.at][0].strip() if self.at < len(self.words) else None

    def take(self, expected: str | None = None) -> re.Match:
        if self.at == len(self.words) or expected and self.peek() != expected:
            raise TemplateError(f"expected {expected or 'more'}, found {self.peek()!r}")
        self.at += 1
        return self.words[self.at - 1]

    def name(self) -> str:
        word = self.take()
        if not word[3]:
            raise TemplateError(f"expected a name, found {word[0]!r}")
        return word[3]

    def binary(self, levels: tuple[tuple[str, ...], ...] = (("or",), ("and",), ("==", "!=", "in"), ("+",))) -> Any:
        if not levels:
            return self.filtered()
        if levels[0] == ("==", "!=", "in") and self.peek() == "not":
            self.take()
            return Apply(operator.not_, [self.binary(levels)])
        left = self.binary(levels[1:])
        while self.peek() in levels[0]:
            sign = self.take()[0].strip()
            left = Apply(OPERATORS[sign], [left, self.binary(levels[1:])])
        return left

    def filtered(self) -> Any:
        value = self.primary()
        while self.peek() in ("|", ".", "["):
            sign = self.take()[0].strip()
            if sign == "|":
                name = self.name()
                if name not in FILTERS:
                    raise TemplateError(f"no filter {name!r}")
                value = Apply(FILTERS[name], [value])
            elif sign == ".":
                value = Entry(value, Constant(self.name()))
            else:
                value = Entry(value, self.binary())
                self.take("]")
        return value

    def primary(self) -> Any:
        word = self.take()
        if word[1]:
            return Constant(re.sub(r"\\(.)", lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), word[1][1:-1]))
        if word[2]:
            return Constant(int(word[2]))
        if word[3]:
            return Constant(CONSTANTS[word[3]]) if word[3] in CONSTANTS else Name(word[3])
        if word[4] == "(":
            value = self.binary()
            self.take(")")
            return value
        raise TemplateError(f"unexpected {word[0]!r}")

    def whole(self) -> Any:
        value = self.binary()
        if self.peek() is not None:
            raise TemplateError(f"unexpected {self.peek()!r}")
        return value


def _pieces(source: str) -> Iterator[tuple[str, str]]:
    """Text, output tags and statement tags in order."""
    at, strip = 0, False
    while at < len(source):
        tag = _TAG.search(source, at)
        text = source[at : tag.start() if tag else len(source)]
        if tag and not tag[2]:
            text = source[at : tag.start()]
        yield "text", text.lstrip() if strip else text
        if not tag:
            return
        kind = tag[2] or tag[3]
        close = re.compile(r"((?:'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|[^'\"])*?)(-?)" + ("}}" if kind == "{" else "%}")).match(source, tag.end())
        if not close:
            raise TemplateError("a tag isn't closed")
        yield kind, close[1].strip()
        at, strip = close.end(), bool(close[2])


def parse(source: str) -> list:
    """The template's syntax tree."""
    pieces = _pieces(source)

    def body(*ends: str) -> tuple[list, str, str]:
        nodes: list = []
        for kind, content in pieces:
            if kind == "text":
                nodes.append(Output(Constant(content)))
                continue
            if kind == "{":
                nodes.append(Output(_Expression(content).whole()))
                continue
            word, _, rest = content.partition(" ")
            if word in ends:
                return nodes, word, rest
            nodes.append(statement(word, rest))
        if ends:
            raise TemplateError(f"expected {ends[-1]}")
        return nodes, "", ""

    def condition(rest: str) -> If:
        then, end, more = body("elif", "else", "endif")
        otherwise = [condition(more)] if end == "elif" else body("endif")[0] if end == "else" else []
        return If(_Expression(rest).whole(), then, otherwise)

    def statement(word: str, rest: str) -> Any:
        if word == "if":
            return condition(rest)
        if word == "generation":
            return Generation(body("endgeneration")[0])
        if word in ("for", "set"):
            expression = _Expression(rest)
            name = expression.name()
            expression.take("in" if word == "for" else "=")
            value = expression.whole()
            return For(name, value, body("endfor")[0]) if word == "for" else Set(name, value)
        raise TemplateError(f"unknown statement {word!r}")

    return body()[0]


def fold(node: Any) -> Any:
    """Work out what doesn't depend on the conversation."""
    match node:
        case list():
            out: list = []
            for part in map(fold, node):
                for p in part if isinstance(part, list) else [part]:
                    if isinstance(p, Output) and isinstance(p.value, Constant) and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
                        out[-1] = Output(Constant(out[-1].value.value + p.value.value))
                    elif p != Output(Constant("")):
                        out.append(p)
            return out
        case Apply(function, arguments):
            arguments = [fold(a) for a in arguments]
            if all(isinstance(a, Constant) for a in arguments):
                return Constant(function(*(a.value for a in arguments)))
            return Apply(function, arguments)
        case Entry(of, key):
            return Entry(fold(of), fold(key))
        case Output(value):
            value = fold(value)
            return Output(Constant(_text(value.value))) if isinstance(value, Constant) else Output(value)
        case If(condition, then, otherwise):
            condition = fold(condition)
            if isinstance(condition, Constant):
                return fold(then if condition.value else otherwise)
            return If(condition, fold(then), fold(otherwise))
        case For(name, items, body):
            return For(name, fold(items), fold(body))
        case Set(name, value):
            return Set(name, fold(value))
        case Generation(body):
            return Generation(fold(body))
    return node


def _text(value: Any) -> str:
    return "" if value is None else str(value)


@dataclass
class Formatted:
    """Text put together so far, and the ranges of it that are marked as generated."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


def _value(node: Any) -> Callable[[dict], Any]:
    match node:
        case Constant(value):
            return lambda names: value
        case Name(name):
            return lambda names: names.get(name)
        case Entry(of, key):
            of, key = _value(of), _value(key)

            def entry(names: dict) -> Any:
                inside, wanted = of(names), key(names)
                if isinstance(inside, dict):
                    return inside.get(wanted)
                if isinstance(inside, (list, str)) and isinstance(wanted, int):
                    return inside[wanted] if wanted < len(inside) else None
                raise TemplateError(f"nothing can be looked up in a {type(inside).__name__}")

            return entry
        case Apply(function, [one]):
            one = _value(one)
            return lambda names: function(one(names))
        case Apply(function, [left, right]):
            left, right = _value(left), _value(right)
            return lambda names: function(left(names), right(names))
    raise TemplateError(f"not a value: {node}")


def _writer(node: Any) -> Callable[[dict, Formatted], None]:
    match node:
        case list():
            writers = [_writer(n) for n in node]

            def write(names: dict, out: Formatted) -> None:
                for w in writers:
                    w(names, out)

        case Output(value):
            value = _value(value)

            def write(names: dict, out: Formatted) -> None:
                text = _text(value(names))
                out.parts.append(text)
                out.length += len(text)

        case If(condition, then, otherwise):
            condition, then, otherwise = _value(condition), _writer(then), _writer(otherwise)

            def write(names: dict, out: Formatted) -> None:
                (then if condition(names) else otherwise)(names, out)

        case For(name, items, body):
            items, body = _value(items), _writer(body)

            def write(names: dict, out: Formatted) -> None:
                every = items(names) or []
                for k, item in enumerate(every):
                    body({**names, name: item, "loop": {"index": k + 1, "index0": k, "first": k == 0, "last": k == len(every) - 1}}, out)

        case Set(name, value):
            value = _value(value)

            def write(names: dict, out: Formatted) -> None:
                names[name] = value(names)

        case Generation(body):
            body = _writer(body)

            def write(names: dict, out: Formatted) -> None:
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))

    return write


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of named values that returns the formatted text and its generated spans."""
    writer = _writer(fold(parse(source)))

    def render(**values: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Formatted()
        writer(dict(values), out)
        return "".join(out.parts), out.spans

    return render


def read_back(formatted: str, spans: list[tuple[int, int]]) -> tuple[list[tuple[str, str]], str]:
    """The turns (role, text) of a conversation formatted with ``CHAT_TEMPLATE``, and its learnt text."""
    turns = []
    for part in formatted.split(TURN_START)[1:]:
        role, _, text = part.removesuffix(TURN_END + "\n").partition("\n")
        turns.append((unescape_control(unescape_line(role)), unescape_control(text)))
    return turns, "".join(unescape_control(formatted[a:b]) for a, b in spans)


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Format each conversation (conv_id, turn, role, text), its rows in order of turn.

    Equal turns are ordered by role and text, and repeated rows stay; a null turn comes
    first, and null roles and texts are empty.  Rows without a conversation id form one
    conversation.  Returns conv_id, formatted, and spans (start and end of each generated
    stretch, in code points).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)
        for table, bounds in whole_groups(batches):
            messages = table.select(["role", "text"]).to_pylist()
            made = [render(messages=messages[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch(
                [table["conv_id"].combine_chunks().take(pa.array(bounds[:-1])), pa.array([m[0] for m in made], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in m[1]] for m in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "spans"],
            )

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key")
    rows = turns.select(key, "conv_id", "turn", text("role"), text("text")).repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(write, f"conv_id {kind}, formatted string, spans array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations again: conv_id, turns, learnt (the text in the spans), formatted_chars."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [read_back(t, [(s["start"], s["end"]) for s in spans]) for t, spans in zip(texts, batch.column(2).to_pylist())]
            yield pa.record_batch(
                [batch.column(0), pa.array([[{"role": r, "text": t} for r, t in turns] for turns, _ in found], kind),
                 pa.array([learnt for _, learnt in found], pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["conv_id", "turns", "learnt", "formatted_chars"],
            )

    kind = formatted.schema["conv_id"].dataType.simpleString()
    rows = formatted.select("conv_id", "formatted", "spans")
    return rows.mapInArrow(read, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learnt string, formatted_chars long")
