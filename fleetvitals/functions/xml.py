"""Extract typed values from XML using Spark's ``from_xml``.

A *layout* maps output fields to paths in a document. The parser schema, the typed projection and
the integer validation are all derived from one layout, which keeps them consistent. The builders
take and return SQL expressions.

Every attribute is parsed as a string and every element as an array. Otherwise, ``from_xml``
would discard a whole document because of one invalid number, and would keep the last occurrence
of a repeated element where we need the first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from fleetvitals.functions.text import (
    parse_integer,
    let,
    quote,
    struct,
    trim_whitespace,
)


@dataclass(frozen=True)
class Value:
    """An attribute (``a/@name``) or the direct text (``a/text()``) of the first ``a`` element.

    An unparseable integer invalidates the document if ``strict``; otherwise it becomes null.
    """

    path: str
    kind: str = "bigint"
    strict: bool = True


@dataclass(frozen=True)
class Repeated:
    """All elements matching the last step of ``path``, each parsed with ``layout``."""

    path: str
    layout: Layout


Layout = Mapping[str, Value | Repeated]

_TEXT_STEP = "text()"
# Element names cannot start with "#" or "@", so they never collide with text or attribute fields.
_TEXT_FIELD = "#text"
_PARSER_OPTIONS = f"'ignoreSurroundingSpaces', 'false', 'attributePrefix', '@', 'valueTag', '{_TEXT_FIELD}'"
_WRAPPER_TAG = "fleetvitals-document"
_DECLARATION = r"\A\x{FEFF}?(?:<\?xml\s[^>]*\?>)?"
_PROLOG = r"(?s)\A\x{FEFF}?(?>\s+|<\?.*?\?>|<!--.*?-->)*+"

# Maximum number of digits guaranteed not to overflow each type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def parse(xml: str, root: str, layout: Layout) -> str:
    """Parse the root of ``xml``, or yield null unless it is a single well-formed ``root`` element.

    The parser stops at the end of the first element, so the input is wrapped in an outer element
    to detect trailing content. Obviously truncated input is not parsed.
    """
    root_type = _build_struct_type(_build_schema_tree(layout, {}))
    extra_fields = f"xs_any string, `{_TEXT_FIELD}` string, _corrupt_record string"
    schema = f"`{root}` array<{root_type}>, {extra_fields}"
    prolog_pattern = quote(rf"{_PROLOG}<{root}[\s/>]")
    without_declaration = f"regexp_replace({xml}, {quote(_DECLARATION)}, '')"
    # XML forbids U+FFFE and U+FFFF, but the parser accepts them. Searching as binary is faster.
    has_forbidden_chars = (
        f"contains(binary({xml}), X'EFBFBE') OR contains(binary({xml}), X'EFBFBF')"
    )
    body = f"""CASE WHEN {has_forbidden_chars} THEN NULL
                    WHEN startswith({xml}, '<{root} ') AND endswith({xml}, '>') THEN {xml}
                    WHEN NOT endswith({trim_whitespace(xml)}, '>') THEN NULL
                    WHEN {xml} RLIKE {prolog_pattern} THEN {without_declaration}
               END"""
    wrapped = f"concat('<{_WRAPPER_TAG}>', {body}, '</{_WRAPPER_TAG}>')"
    parsed = f"from_xml({wrapped}, {quote(schema)}, map({_PARSER_OPTIONS}))"
    unexpected_content = (
        f"coalesce(parsed._corrupt_record, parsed.xs_any, parsed.`{_TEXT_FIELD}`)"
    )
    is_valid = f"{unexpected_content} IS NULL AND size(parsed.`{root}`) = 1"
    return let("parsed", parsed, f"IF({is_valid}, parsed.`{root}`[0], NULL)")


def first(element: str, path: str) -> str:
    """Select the attribute, text or element at ``path``, taking the first match at each step."""
    for step in filter(None, path.split("/")):
        field = f"{element}.`{_get_field_name(step)}`"
        if step == _TEXT_STEP:
            element = f"array_join({field}, '')"
        else:
            element = field if step.startswith("@") else f"get({field}, 0)"
    return element


def every(element: str, path: str) -> str:
    """Select the array of parsed elements matching the last step of ``path``."""
    parent, _, name = path.rpartition("/")
    return f"{first(element, parent)}.`{name}`"


def cast_to_layout(element: str, layout: Layout) -> str:
    """Convert a parsed element to a struct with the typed fields defined by ``layout``."""
    fields = {}
    for name, spec in layout.items():
        if isinstance(spec, Repeated) and (
            array_type := _get_castable_array_type(spec)
        ):
            fields[name] = f"try_cast({every(element, spec.path)} AS {array_type})"
        elif isinstance(spec, Repeated):
            lambda_var = f"each_{name}"
            fields[name] = (
                f"transform({every(element, spec.path)}, {lambda_var} -> {cast_to_layout(lambda_var, spec.layout)})"
            )
        elif spec.kind == "string":
            fields[name] = first(element, spec.path)
        elif spec.strict:
            fields[name] = f"try_cast({first(element, spec.path)} AS {spec.kind})"
        else:
            fields[name] = parse_integer(first(element, spec.path), spec.kind)
    return struct(fields)


def has_invalid_integer(element: str, layout: Layout) -> str:
    """Check whether any strict integer in ``layout`` is present in the element but unparseable."""
    conditions = []
    for name, spec in select_strict_integers(layout).items():
        if isinstance(spec, Repeated):
            lambda_var = f"each_{name}"
            predicate = (
                f"{lambda_var} -> {has_invalid_integer(lambda_var, spec.layout)}"
            )
            conditions.append(
                f"exists({every(element, spec.path)}, {predicate}) IS TRUE"
            )
        else:
            raw_value = first(element, spec.path)
            conditions.append(
                f"{raw_value} IS NOT NULL AND {parse_integer(raw_value, spec.kind)} IS NULL"
            )
    return f"({' OR '.join(conditions) or 'false'})"


def may_have_invalid_integer(xml: str, layout: Layout) -> str:
    """Build a cheap raw XML prefilter for :func:`has_invalid_integer`, with no false negatives.

    Matches attributes whose name has the suffix of a strict integer or is followed by whitespace,
    and whose value is not a number short enough to rule out overflow. Lookbehinds on equal-length
    suffixes are much cheaper for the regex engine than lookbehinds on full names.
    """
    alternatives = [r"(?<=\s=)\s*[\"']"]
    for data_type, max_digits in _SAFE_DIGITS.items():
        if names := _get_attribute_names(select_strict_integers(layout), data_type):
            suffixes = "|".join(
                sorted({name[-min(map(len, names)) :] for name in names})
            )
            alternatives.append(
                rf'(?!"-?[0-9]{{1,{max_digits}}}+")(?<=(?:{suffixes})=)'
            )
    pattern = rf"""=(?!"[0-9]{{1,9}}+")(?:{"|".join(alternatives)})"""
    return f"{xml} RLIKE {quote(pattern)}"


def select_strict_integers(layout: Layout) -> Layout:
    """Filter ``layout`` to its strict integers, the only fields that can invalidate a document."""
    strict_layout = {}
    for name, spec in layout.items():
        if isinstance(spec, Repeated):
            if nested_layout := select_strict_integers(spec.layout):
                strict_layout[name] = Repeated(spec.path, nested_layout)
        elif spec.kind != "string" and spec.strict:
            strict_layout[name] = spec
    return strict_layout


def _get_castable_array_type(repeated: Repeated) -> str | None:
    """Return the target array type if a single cast can convert the parsed array, else None."""
    field_types = {}
    for name, spec in repeated.layout.items():
        if "/" in spec.path:
            return None
        if isinstance(spec, Repeated):
            field_types[name] = _get_castable_array_type(spec)
        else:
            field_types[name] = (
                spec.kind if spec.strict and spec.path.startswith("@") else None
            )
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in field_types.items()
    )
    return f"array<struct<{fields}>>" if all(field_types.values()) else None


def _get_attribute_names(layout: Layout, data_type: str) -> set[str]:
    names = set()
    for spec in layout.values():
        if isinstance(spec, Repeated):
            names |= _get_attribute_names(spec.layout, data_type)
        elif spec.kind == data_type:
            names.add(spec.path.rpartition("@")[2])
    return names


def _get_field_name(step: str) -> str:
    return _TEXT_FIELD if step == _TEXT_STEP else step


def _build_schema_tree(layout: Layout, tree: dict) -> dict:
    """Merge the paths of ``layout`` into ``tree``, a nested dict with a data type at each leaf."""
    for spec in layout.values():
        *parent_steps, last_step = spec.path.split("/")
        node = tree
        for step in parent_steps:
            node = node.setdefault(step, {})
        if isinstance(spec, Repeated):
            _build_schema_tree(spec.layout, node.setdefault(last_step, {}))
        else:
            node[last_step] = "array<string>" if last_step == _TEXT_STEP else "string"
    return tree


def _build_struct_type(tree: dict) -> str:
    fields = (
        f"`{_get_field_name(step)}`: {node if isinstance(node, str) else f'array<{_build_struct_type(node)}>'}"
        for step, node in tree.items()
    )
    return f"struct<{', '.join(fields)}>"
