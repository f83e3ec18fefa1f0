"""A small, sandboxed language for chat templates, compiled to Python closures.

``{{ expression }}`` outputs a value. ``{% if %}``, ``{% elif %}``, ``{% else %}`` and
``{% endif %}`` define conditionals. ``{% for message in messages %}`` ... ``{% endfor %}`` loops
over the messages and may appear once per template. ``{% generation %}`` ... ``{% endgeneration %}``
includes its body in the loss mask. ``{# ... #}`` is a comment, and a ``-`` inside a delimiter
strips the adjacent whitespace.

Expressions support literals, named constants, ``message.role``, ``message.content``,
``loop.index``, ``loop.first``, ``loop.last``, comparisons, ``and``, ``or``, ``not``,
``a if test else b``, string concatenation with ``+``, and the functions ``trim``, ``lower`` and
``upper``. Nothing else compiles, so a template cannot access Python objects and its running time
is bounded by the size of its input.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise

Message = tuple[str, str]

# An output fragment and whether it is included in the loss mask.
Piece = tuple[str, bool]
Renderer = Callable[..., Iterator[Piece]]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    """A compile-time constant. Rendered unescaped when used as a statement."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A field of the current message or loop. Rendered escaped when used as a statement."""

    name: str


@dataclass(frozen=True)
class Call:
    """An operator or function call. Its result is rendered escaped when used as a statement."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    """An if/else expression or statement."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Concatenation:
    """A sequence of strings or statements, concatenated in order."""

    parts: tuple["Node", ...]


@dataclass(frozen=True)
class Loop:
    """A loop that renders its body once per message."""

    body: "Node"


@dataclass(frozen=True)
class Generation:
    """A statement whose output a model is trained to produce."""

    body: "Node"


Node = Constant | Variable | Call | Conditional | Concatenation | Loop | Generation

# Skip over string literals so that a closing delimiter inside one does not end the tag.
_CODE = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?"""
_TAG = re.compile(
    r"(?:\s*\{\{-|\{\{)(?P<output>" + _CODE + r")(?:-\}\}\s*|\}\})"
    r"|(?:\s*\{%-|\{%)(?P<statement>" + _CODE + r")(?:-%\}\s*|%\})"
    r"|(?:\s*\{#-|\{#)(?P<comment>.*?)(?:-#\}\s*|#\})"
    r"|(?P<unclosed>\{[{%#])",
    re.DOTALL,
)
_LOOP_HEADER = "message in messages"
_VARIABLES = (
    "message.role",
    "message.content",
    "loop.index",
    "loop.first",
    "loop.last",
)
_FUNCTIONS = {
    "trim": lambda value: str(value).strip(),
    "lower": lambda value: str(value).lower(),
    "upper": lambda value: str(value).upper(),
}
_COMPARISONS = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


def compile_template(
    source: str, constants: Mapping[str, object], escape: Callable[[str], str]
) -> Renderer:
    """Compile a streaming renderer for (role, content) pairs, with one message of lookahead.

    To render a conversation in chunks, pass the renderer the number of preceding messages as
    ``before`` and whether further messages follow as ``more``. Concatenating the rendered chunks
    gives the same output as rendering the whole conversation.
    """
    render_root = _statement(fold(parse(source, constants)), escape, masked=False)

    def render(
        messages: Iterable[Message], before: int = 0, more: bool = False
    ) -> Iterator[Piece]:
        should_emit = before == 0

        def iter_scopes() -> Iterator[dict]:
            nonlocal should_emit
            should_emit = True
            for index, (message, next_message) in enumerate(
                pairwise(chain(messages, [None])), before
            ):
                is_last = next_message is None and not more
                yield dict(zip(_VARIABLES, (*message, index + 1, index == 0, is_last)))
            should_emit = not more

        return (
            piece for piece in render_root({"messages": iter_scopes()}) if should_emit
        )

    return render


def parse(source: str, constants: Mapping[str, object]) -> Node:
    """Parse a template into a syntax tree."""
    return _Parser(source, constants).body(until=("",))[0]


def fold(node: Node) -> Node:
    """Apply constant folding and merge adjacent string constants."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Concatenation(parts):
            return _concatenate_nodes(map(fold, parts))
        case Loop(body) | Generation(body):
            return type(node)(fold(body))
    return node


def _concatenate_nodes(nodes: Iterable[Node]) -> Node:
    parts = [Constant("")]
    for node in nodes:
        for part in node.parts if isinstance(node, Concatenation) else (node,):
            if isinstance(part, Constant) and isinstance(parts[-1], Constant):
                parts[-1] = Constant(f"{parts[-1].value}{part.value}")
            else:
                parts.append(part)
    if len(parts) == 1:
        return parts[0]
    return Concatenation(tuple(part for part in parts if part != Constant("")))


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, object]) -> None:
        self._tokens = self._tokenize(source)
        self._constants = constants
        self._in_loop = self._has_looped = False

    def body(self, until: tuple[str, ...]) -> tuple[Node, str, str]:
        """Parse up to a keyword in ``until``; return the body, that keyword and its argument."""
        parts = []
        for keyword, argument in self._tokens:
            if keyword in until:
                return Concatenation(tuple(parts)), keyword, argument
            parts.append(self._statement(keyword, argument, until))
        raise TemplateError("the template goes on after its end")

    def _statement(self, keyword: str, argument: str, until: tuple[str, ...]) -> Node:
        match keyword:
            case "<text>":
                return Constant(argument)
            case "<output>":
                return self._expression(argument)
            case "if":
                return self._choice(argument)
            case "generation":
                return Generation(self.body(until=("endgeneration",))[0])
            case "for" if (
                argument.split() == _LOOP_HEADER.split() and not self._has_looped
            ):
                self._in_loop = self._has_looped = True
                loop = Loop(self.body(until=("endfor",))[0])
                self._in_loop = False
                return loop
            case "":
                raise TemplateError(f"{{% {until[-1]} %}} is missing")
        raise TemplateError(f"{{% {keyword} {argument} %}} is not allowed here")

    def _choice(self, condition: str) -> Node:
        test = self._expression(condition)
        then, keyword, argument = self.body(until=("elif", "else", "endif"))
        if keyword == "elif":
            return Conditional(test, then, self._choice(argument))
        otherwise = (
            self.body(until=("endif",))[0] if keyword == "else" else Constant("")
        )
        return Conditional(test, then, otherwise)

    def _expression(self, source: str) -> Node:
        try:
            return self._convert(ast.parse(f"({source})", mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"cannot read the expression {source!r}") from error

    def _convert(self, node: ast.expr) -> Node:
        match node:
            case ast.Constant(value=str() | int() as value):
                return Constant(value)
            case ast.Name(id=name) if name in self._constants:
                return Constant(self._constants[name])
            case ast.Attribute() if self._in_loop and ast.unparse(node) in _VARIABLES:
                return Variable(ast.unparse(node))
            case ast.Tuple(elts=items) | ast.List(elts=items):
                return Call(lambda *values: values, self._convert_all(*items))
            case ast.Call(func=ast.Name(id=name), args=[value], keywords=[]) if (
                name in _FUNCTIONS
            ):
                return Call(_FUNCTIONS[name], self._convert_all(value))
            case ast.Compare(left=left, ops=[op], comparators=[right]) if (
                type(op) in _COMPARISONS
            ):
                return Call(_COMPARISONS[type(op)], self._convert_all(left, right))
            case ast.UnaryOp(op=ast.Not(), operand=operand):
                return Call(operator.not_, self._convert_all(operand))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return Concatenation(self._convert_all(left, right))
            case ast.IfExp(test=test, body=then, orelse=otherwise):
                return Conditional(*self._convert_all(test, then, otherwise))
            case ast.BoolOp(op=bool_op, values=[first, *others]):
                rest = others[0] if len(others) == 1 else ast.BoolOp(bool_op, others)
                first, rest = self._convert_all(first, rest)
                is_and = isinstance(bool_op, ast.And)
                return (
                    Conditional(first, rest, first)
                    if is_and
                    else Conditional(first, first, rest)
                )
        raise TemplateError(f"{ast.unparse(node)} is not allowed here")

    def _convert_all(self, *nodes: ast.expr) -> tuple[Node, ...]:
        return tuple(map(self._convert, nodes))

    @staticmethod
    def _tokenize(source: str) -> Iterator[tuple[str, str]]:
        """Yield (keyword, argument) tokens. An empty keyword marks the end of the template."""
        position = 0
        for tag in _TAG.finditer(source):
            yield "<text>", source[position : tag.start()]
            kind = tag.lastgroup
            content = tag[tag.lastgroup].strip()
            if kind == "unclosed":
                raise TemplateError("a tag is not closed")
            if kind == "output":
                yield "<output>", content
            elif kind == "statement":
                keyword, *argument = content.split(maxsplit=1) or ["<nothing>"]
                yield keyword, "".join(argument)
            position = tag.end()
        yield "<text>", source[position:]
        yield "", ""


def _statement(
    node: Node, escape: Callable, masked: bool
) -> Callable[[dict], Iterable[Piece]]:
    match node:
        case Constant(value):
            pieces = ((str(value), masked),)
            return lambda scope: pieces
        case Concatenation(parts):
            renderers = [_statement(part, escape, masked) for part in parts]
            return lambda scope: chain.from_iterable(
                renderer(scope) for renderer in renderers
            )
        case Conditional(test, then, otherwise):
            return _build_conditional(
                _compile_expression(test),
                *(_statement(n, escape, masked) for n in (then, otherwise)),
            )
        case Generation(body):
            return _statement(body, escape, masked=True)
        case Loop(body):
            renderer = _statement(body, escape, masked)
            return lambda scope: chain.from_iterable(map(renderer, scope["messages"]))
    value = _compile_expression(node)
    return lambda scope: ((escape(str(value(scope))), masked),)


def _compile_expression(node: Node) -> Callable[[dict], object]:
    match node:
        case Variable(name):
            return operator.itemgetter(name)
        case Call(function, arguments):
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
        case Concatenation(parts):
            evaluators = [_compile_expression(part) for part in parts]
            return lambda scope: "".join(
                str(evaluate(scope)) for evaluate in evaluators
            )
        case Conditional(test, then, otherwise):
            return _build_conditional(
                *map(_compile_expression, (test, then, otherwise))
            )
    return lambda scope: node.value


def _build_conditional(test: Callable, then: Callable, otherwise: Callable) -> Callable:
    return lambda scope: then(scope) if test(scope) else otherwise(scope)
