"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {expr}" for name, expr in fields.items())
        + ")"
    )


def case_when(*branches: tuple[str, str], otherwise: str = "NULL") -> str:
    """Return the value of the first matching ``(condition, value)`` branch, falling back to ``otherwise``.

    Inside lambda functions, nested ``if`` calls run measurably faster than ``CASE``.
    """
    for condition, value in reversed(branches):
        otherwise = f"if({condition}, {value}, {otherwise})"
    return otherwise


def switch(expr: str, branches: Mapping[str, str]) -> str:
    """Return the value of the branch whose key equals ``expr``, or null if none matches."""
    return case_when(
        *((f"{expr} = {literal(key)}", value) for key, value in branches.items())
    )


def one_of(expr: str, *values: str) -> str:
    """Check whether ``expr`` equals any of ``values``. Inside lambda functions this is faster than ``IN``."""
    return "(" + " OR ".join(f"{expr} = {literal(value)}" for value in values) + ")"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def derive_columns(name: str, value: str, columns: Mapping[str, str]) -> str:
    """Derive multiple columns from one expensive ``value`` expression, which they reference as ``name``.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse a
    document once per condition. Using a generator avoids this because its output is not inlined.
    """
    return f"inline(transform(array({value}), {name} -> {struct(columns)}))"
