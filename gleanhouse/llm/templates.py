"""A sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}                                     writes a value
    {% if a %} .. {% elif b %} .. {% else %} .. {% endif %}
    {% for message in messages %} .. {% endfor %}        exactly once, at the top level
    {% generation %} .. {% endgeneration %}              marks text a model is trained to generate

Expressions are a subset of Python's: literals, names, comparisons, ``+``, ``-``, ``%``, ``and``,
``or``, ``not``, ``a if b else c`` and the functions below. The loop exposes ``message.role``,
``message.content``, ``loop.index0``, ``loop.first`` and ``loop.last``. These are plain names: a
template can't access attributes, items or callables of Python objects, and ``eval`` is never used.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from typing import Any, NamedTuple

LOOP_NAMES = (
    "message.role",
    "message.content",
    "loop.index0",
    "loop.first",
    "loop.last",
)
_FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_TAG = re.compile(
    r"\{\{(?P<value>.*?)\}\}|\{%\s*(?P<word>\w+)(?P<rest>.*?)%\}|\{[{%]", re.DOTALL
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Node(NamedTuple):
    """A syntax tree node. The node kinds, with their ``value`` and ``parts``, are:

    constant (the value), name (the name), call (a function; its arguments), choice (condition,
    then, otherwise), write (an expression), block (statements), loop and generation (a body).
    """

    kind: str
    value: Any = None
    parts: tuple["Node", ...] = ()


class RenderOutput:
    """A buffer of rendered text, with the code point ranges of its generation blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, value: Any) -> None:
        self.pieces.append(text := str(value))
        self.length += len(text)


Closure = Callable[[Mapping[str, Any], RenderOutput], Any]


class CompiledTemplate(NamedTuple):
    """Closures that render the sections before, inside and after the message loop."""

    opening: Closure
    message: Closure
    closing: Closure


def compile_template(source: str, constants: Mapping[str, Any]) -> CompiledTemplate:
    statements = parse(source, constants).parts
    loop_indices = [
        i for i, statement in enumerate(statements) if statement.kind == "loop"
    ]
    if len(loop_indices) != 1:
        raise TemplateError("A template needs exactly one loop over the messages.")
    (i,) = loop_indices
    sections = statements[:i], statements[i].parts, statements[i + 1 :]
    return CompiledTemplate(
        *(compile_node(fold(Node("block", parts=section))) for section in sections)
    )


def parse(source: str, constants: Mapping[str, Any]) -> Node:
    tokens = _tokenize(source)
    global_scope = {name: Node("constant", value) for name, value in constants.items()}

    def parse_block(scope: Mapping[str, Node], *end_tags: str) -> tuple[Node, str, str]:
        """Parse up to one of ``end_tags`` and return the block, that tag and its content."""
        statements = []
        for tag, content in tokens:
            if tag in end_tags:
                return Node("block", parts=tuple(statements)), tag, content
            if tag == "<text>":
                statements.append(Node("write", parts=(Node("constant", content),)))
            elif tag == "<value>":
                statements.append(
                    Node("write", parts=(_parse_expression(content, scope),))
                )
            elif tag == "if":
                statements.append(parse_if(content, scope))
            elif tag == "generation":
                statements.append(
                    Node("generation", parts=parse_block(scope, "endgeneration")[:1])
                )
            elif [tag, *content.split(), *end_tags] == [
                "for",
                "message",
                "in",
                "messages",
                "<end>",
            ]:
                loop_scope = {
                    **scope,
                    **{name: Node("name", name) for name in LOOP_NAMES},
                }
                statements.append(
                    Node("loop", parts=parse_block(loop_scope, "endfor")[:1])
                )
            else:
                break
        raise TemplateError(
            f"Expected {' or '.join(end_tags)} but found {tag}{content}."
        )

    def parse_if(condition: str, scope: Mapping[str, Node]) -> Node:
        then, end_tag, content = parse_block(scope, "elif", "else", "endif")
        if end_tag == "elif":
            otherwise = parse_if(content, scope)
        else:
            otherwise = (
                parse_block(scope, "endif")[0] if end_tag == "else" else Node("block")
            )
        return Node(
            "choice", parts=(_parse_expression(condition, scope), then, otherwise)
        )

    return parse_block(global_scope, "<end>")[0]


def fold(node: Node) -> Node:
    """Apply constant folding and merge adjacent text nodes."""
    parts = tuple(map(fold, node.parts))
    if node.kind == "call" and all(part.kind == "constant" for part in parts):
        try:
            return Node("constant", node.value(*(part.value for part in parts)))
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(str(error)) from error
    if node.kind == "choice" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind != "block":
        return node._replace(parts=parts)
    merged: list[Node] = []
    for statement in chain(
        *(part.parts if part.kind == "block" else [part] for part in parts)
    ):
        if merged and _is_text(statement) and _is_text(merged[-1]):
            text = f"{merged.pop().parts[0].value}{statement.parts[0].value}"
            statement = Node("write", parts=(Node("constant", text),))
        merged.append(statement)
    return node._replace(parts=tuple(merged))


def compile_node(node: Node) -> Closure:
    """Compile a node into nested closures so that rendering doesn't traverse the syntax tree."""
    value = node.value
    parts = [compile_node(part) for part in node.parts]

    def render_block(scope: Mapping, out: RenderOutput) -> None:
        for part in parts:
            part(scope, out)

    def render_generation(scope: Mapping, out: RenderOutput) -> None:
        start = out.length
        render_block(scope, out)
        out.marked.append((start, out.length))

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope[value],
        "call": lambda scope, out: value(*[part(scope, out) for part in parts]),
        "choice": lambda scope, out: parts[1 if parts[0](scope, out) else 2](
            scope, out
        ),
        "write": lambda scope, out: out.write(parts[0](scope, out)),
        "block": render_block,
        "generation": render_generation,
    }[node.kind]


def _is_text(statement: Node) -> bool:
    return statement.kind == "write" and statement.parts[0].kind == "constant"


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    position = 0
    for tag in _TAG.finditer(source):
        if not tag.lastgroup:
            raise TemplateError(f"The tag at character {tag.start()} is never closed.")
        yield "<text>", source[position : tag.start()]
        yield (tag["word"], tag["rest"]) if tag["word"] else ("<value>", tag["value"])
        position = tag.end()
    yield from [("<text>", source[position:]), ("<end>", "")]


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def build_call(function: Callable, *arguments: ast.expr) -> Node:
        return Node("call", function, tuple(map(convert, arguments)))

    def convert(expr: ast.expr) -> Node:
        match expr:
            case ast.Constant(str() | int() as value):
                return Node("constant", value)
            case ast.Name() | ast.Attribute() if ast.unparse(expr) in scope:
                return scope[ast.unparse(expr)]
            case ast.List(items) | ast.Tuple(items):
                return build_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return build_call(_FUNCTIONS[name], argument)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], a, b)
            case ast.IfExp(condition, then, otherwise):
                return Node(
                    "choice", parts=tuple(map(convert, (condition, then, otherwise)))
                )
            case ast.BoolOp(op, [first, *others]):
                rest = ast.BoolOp(op, others) if others[1:] else others[0]
                a, b = convert(first), convert(rest)
                return Node(
                    "choice", parts=(a, b, a) if isinstance(op, ast.And) else (a, a, b)
                )
        raise TemplateError(f"Templates can't use {ast.unparse(expr)} here.")

    try:
        return convert(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source.strip()!r} is not an expression.") from error
