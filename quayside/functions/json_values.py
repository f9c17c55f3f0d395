"""Strict JSON parsing that preserves the type information ``from_json`` discards.

Validation and record hashing must distinguish ``5``, ``5.0`` and ``"5"``, and a null field from an absent
one. ``from_json`` conflates these when parsing into string fields, so a regular expression first rewrites
every unquoted scalar as a tagged string. Each field is then parsed as a *token*:

=====================  ==========================================================
token                  source value
=====================  ==========================================================
SQL null               absent
``|12.50|``            the number, ``true``, ``false`` or ``null`` between the pipes
``{...`` or ``[...``   an object or an array
``||text``             a string that could be mistaken for one of the above
anything else          that string
=====================  ==========================================================
"""

from collections.abc import Callable, Sequence

from quayside.functions.numbers import format_double
from quayside.functions.sql import array, case_when, let, literal, struct

_PUNCTUATION = r"[ \t\r\n,:{}\[\]]*+"
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_PLAIN_STRING = rf'"\w[^"\\]*"|"(?![|{{\[\\]){_STRING_BODY}"'
_OBJECT_KEY = rf'"{_STRING_BODY}"(?=\s*:)'
_SCALAR = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null)(?!\s*:)"
_NON_BRACE_TOKEN = rf'[^"{{}}]++|"{_STRING_BODY}"'
_TYPICAL_NESTING_DEPTH = 6

# Each match starts where the previous one ended, skips text that needs no tag and captures one value to tag.
# Matching stops at the first invalid JSON text, and from_json rejects the document at that point.
_NEXT_VALUE_TO_TAG = (
    rf"(?s)\G((?:{_PUNCTUATION}(?:{_PLAIN_STRING}|{_OBJECT_KEY}))*+{_PUNCTUATION})"
    rf'(?:({_SCALAR})|"({_STRING_BODY})")'
)

_PARSER_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647',
    'columnNameOfCorruptRecord', 'corrupt')"""


def _parse_json(text: str, schema: str) -> str:
    """Parse a document with its values as tokens, returning null unless it is strict JSON matching ``schema``.

    ``from_json`` ignores trailing content after a complete value, so the document is wrapped in an array
    between two null sentinels. Its own nulls are all tagged and cannot be mistaken for the sentinels, which
    end up first and third only if exactly one value lies between them.
    """
    tagged_json = f"""regexp_replace({text}, r'{_NEXT_VALUE_TO_TAG}', '$1"|$2|$3"')"""
    wrapped_json = f"""concat('{{"doc":[null,', {tagged_json}, ',null]}}')"""
    is_single_value = (
        "size(parsed.doc) = 3 AND parsed.doc[0] IS NULL AND parsed.doc[2] IS NULL"
    )
    return let(
        "parsed",
        f"from_json({wrapped_json}, {literal(f'doc ARRAY<{schema}>, corrupt STRING')}, {_PARSER_OPTIONS})",
        f"if(parsed.corrupt IS NULL AND {is_single_value}, parsed.doc[1], NULL)",
    )


def _object_schema(field_names: Sequence[str]) -> str:
    return "STRUCT<" + ", ".join(f"`{name}`: STRING" for name in field_names) + ">"


def _fields_to_array(parsed_object: str, field_names: Sequence[str]) -> str:
    return array(f"{parsed_object}.`{name}`" for name in field_names)


def parse_object_tokens(text: str, field_names: Sequence[str]) -> str:
    """Extract the named fields of a JSON object as tokens; null if ``text`` is not a single object."""
    tokens = f"if(item IS NULL, NULL, {_fields_to_array('item', field_names)})"
    return let("item", _parse_json(text, _object_schema(field_names)), tokens)


def parse_array_tokens(text: str, field_names: Sequence[str]) -> str:
    """Extract the named fields of each object in a JSON array of objects as tokens; null for other input."""
    return f"transform({_parse_json(text, f'ARRAY<{_object_schema(field_names)}>')}, item -> {_fields_to_array('item', field_names)})"


def array_length(text: str) -> str:
    """Return the length of a JSON array of objects; null for other input."""
    return f"array_size({_parse_json(text, 'ARRAY<STRUCT<>>')})"


def parse_array_entries(text: str) -> str:
    """Return the ``(key, value)`` entries of each object in a JSON array of objects; null for other input.

    Keys are field names and values are tokens. For duplicate keys in an object, only the last entry is kept.
    """
    deduped_entries = """if(
        size(array_distinct(map_keys(item))) = size(item),
        map_entries(item),
        filter(reverse(map_entries(item)), (e, i) -> array_position(reverse(map_keys(item)), e.key) = i + 1))"""
    return f"transform({_parse_json(text, 'ARRAY<MAP<STRING, STRING>>')}, item -> {deduped_entries})"


def split_array_elements(text: str) -> str:
    """Split a valid JSON array of objects into the exact source text of each object.

    No JSON parser is used, so values have no length limit and numbers are not reformatted. A single regex matches
    the objects, with a fallback to counting braces when they are nested unusually deep.
    """
    object_pattern = rf"\{{(?:{_NON_BRACE_TOKEN})*+\}}"
    for _ in range(_TYPICAL_NESTING_DEPTH):
        object_pattern = rf"\{{(?:{_NON_BRACE_TOKEN}|{object_pattern})*+\}}"
    regex_split = (
        rf"regexp_extract_all({text}, r'(?s)\G[^{{\x22]*+({object_pattern}|\{{)', 1)"
    )
    brace_depth_split = rf"""aggregate(
        regexp_extract_all({text}, r'(?s)\G(?:{_NON_BRACE_TOKEN})*+[{{}}]', 0),
        named_struct('depth', 0, 'open', '', 'done', CAST(array() AS ARRAY<STRING>)),
        (s, chunk) -> if(
            s.depth = 1 AND endswith(chunk, '}}'),
            named_struct('depth', 0, 'open', '', 'done', array_append(s.done, s.open || chunk)),
            named_struct(
                'depth', s.depth + if(endswith(chunk, '}}'), -1, 1),
                'open', if(s.depth = 0, '{{', s.open || chunk),
                'done', s.done)),
        s -> s.done)"""
    return let(
        "objects",
        regex_split,
        f"if(array_contains(objects, '{{'), {brace_depth_split}, objects)",
    )


def token_kind(token: str) -> str:
    """Return the token's JSON kind: absent, null, string, integer, float, boolean, array or object."""
    return _dispatch_on_kind(token, lambda kind, text: literal(kind))


def decode_token(token: str) -> str:
    """Decode a token into a struct of its JSON ``kind`` and canonical ``text``.

    ``text`` is set only for strings, numbers and booleans. Floats are normalized regardless of source formatting.
    """
    return _dispatch_on_kind(
        token,
        lambda kind, text: struct(
            {"kind": literal(kind), "text": text or "string(NULL)"}
        ),
    )


def _dispatch_on_kind(token: str, build_expr: Callable[[str, str | None], str]) -> str:
    number = f"btrim({token}, '|')"
    is_float = " OR ".join(f"contains({token}, '{char}')" for char in ".eE")
    tagged_expr = case_when(
        (f"startswith({token}, '||')", build_expr("string", f"substring({token}, 3)")),
        (f"{token} = '|null|'", build_expr("null", None)),
        (f"{token} = '|true|'", build_expr("boolean", "'True'")),
        (f"{token} = '|false|'", build_expr("boolean", "'False'")),
        (is_float, build_expr("float", format_double(f"double({number})"))),
        otherwise=build_expr("integer", f"if({token} = '|-0|', '0', {number})"),
    )
    return case_when(
        (f"{token} IS NULL", build_expr("absent", None)),
        (f"startswith({token}, '|')", tagged_expr),
        (f"startswith({token}, '{{')", build_expr("object", None)),
        (f"startswith({token}, '[')", build_expr("array", None)),
        otherwise=build_expr("string", token),
    )
