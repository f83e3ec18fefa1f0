"""SQL expression builders for text processing. Expressions are passed and returned as strings."""

from collections.abc import Iterable, Mapping

# Statement normalization rules, in order: string literals, numbers, whitespace, value lists.
_NORMALIZATION_RULES = (
    (r"'(?:[^']++|'')*+'?", "?"),
    (r"[0-9]+", "?"),
    (r"[ \t\r\n]+", " "),
    (r"\?(?: ?, ?\?)++", "?"),
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def quote(value: str) -> str:
    """Quote ``value`` as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def number(value: float) -> str:
    """Format a finite ``value`` as a SQL double literal with full precision."""
    return f"({float(value)!r}D)"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column names to expressions."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def struct(expressions: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"struct({', '.join(alias_expressions(expressions))})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once.

    SQL has no local variables, but ``aggregate`` over an empty array passes its initial value
    directly to the finish function.
    """
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse optionally signed digits as ``data_type``; return null if invalid or out of range."""
    integer_pattern = quote(r"\A[+-]?[0-9]+\z")
    return f"try_cast(regexp_extract({text}, {integer_pattern}, 0) AS {data_type})"


def clamp_to_bigint(value: str) -> str:
    """Cast the integral decimal ``value`` to bigint, clamping it to the bigint range."""
    return f"bigint(least(greatest({value}, {-(2**63)}), {2**63 - 1}))"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing spaces, tabs and line breaks from ``text``."""
    return rf"btrim({text}, ' \t\r\n')"


def digest(text: str) -> str:
    """Return the 32-byte SHA-256 digest of ``text``, to use in its place for comparisons."""
    return f"unhex(sha2({text}, 256))"


def file_name(path: str) -> str:
    """Return the basename of ``path``, treating both slashes and backslashes as separators."""
    return rf"substring_index(substring_index({path}, '/', -1), '\\', -1)"


def replace_all(text: str, rules: Iterable[tuple[str, str]]) -> str:
    """Apply each (pattern, replacement) regex rule to ``text`` in order."""
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"
    return text


def normalize_statement(statement: str) -> str:
    """Mask literals and normalize whitespace and case so executions of the same query match."""
    normalized = replace_all(statement, _NORMALIZATION_RULES)
    return (
        f"translate({normalized}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    )
