"""SQL expressions for casting, validating and fingerprinting a single record."""

from collections.abc import Callable
from dataclasses import dataclass

from quayside.endpoints import HASH_COLUMN, Endpoint, Field
from quayside.functions.json_values import decode_token
from quayside.functions.sql import array, case_when, let, literal, one_of, struct


@dataclass(frozen=True)
class RecordExpressions:
    """Builder for the SQL expressions available while parsing a record."""

    endpoint: Endpoint

    def sent(self, field: Field) -> str:
        """Return the field's raw JSON value as a struct of ``kind`` and ``text``."""
        return f"sent[{self.endpoint.fields.index(field)}]"

    def value(self, column: str) -> str:
        """Return the column's typed value, or null if it is missing or invalid."""
        return f"typed.{column}"

    def accepts(self, field: Field) -> str:
        """Return a predicate that checks whether the field is valid. Key fields must also be non-null."""
        is_not_null = f"{self.value(field.column)} IS NOT NULL"
        if field.column in self.endpoint.keys:
            return is_not_null
        return f"({is_not_null} OR {field.type.means_null(self.sent(field))})"

    def problem(self, field: Field) -> str:
        """Return the field's validation error (nested, null_number, null_key or bad_value), or null if valid."""
        kind = f"{self.sent(field)}.kind"
        return case_when(
            (self.accepts(field), "NULL"),
            (one_of(kind, "array", "object"), "'nested'"),
            (one_of(kind, "absent", "null"), literal(field.type.null_problem)),
            otherwise="'bad_value'",
        )

    def conversion(self, field: Field) -> str:
        """Return the name of the implicit conversion applied to a valid field, or null if there was none."""
        rules = field.type.conversions(self.sent(field), self.value(field.column))
        return case_when(
            *((condition, literal(name)) for name, condition in rules.items()),
            otherwise="string(NULL)",
        )

    def findings(self, check: Callable[[Field], str], name: str) -> str:
        """Apply ``check`` to every field and return an array of the non-null results.

        Each element is a struct of ``field_name``, the result aliased as ``name``, and ``sent_text``.
        """
        results = array(
            struct(
                {
                    "field_name": literal(f.sent_name),
                    name: check(f),
                    "sent_text": f"{self.sent(f)}.text",
                }
            )
            for f in self.endpoint.fields
        )
        return f"filter({results}, finding -> finding.{name} IS NOT NULL)"

    @property
    def is_valid(self) -> str:
        return (
            "("
            + " AND ".join(self.accepts(field) for field in self.endpoint.fields)
            + ")"
        )

    @property
    def first_bad_field(self) -> str:
        """The source name of the first invalid field."""
        return case_when(
            *(
                (f"NOT {self.accepts(f)}", literal(f.sent_name))
                for f in self.endpoint.fields
            )
        )

    @property
    def fingerprint(self) -> str:
        """The MD5 of the concatenated field text, using the endpoint's hash settings. Undefined for invalid records."""
        hash_config = self.endpoint.recipe
        hash_inputs = []
        for field in self.endpoint.fields:
            raw = self.sent(field)
            placeholder = literal(hash_config.null_text)
            if hash_config.absent_text != hash_config.null_text:
                placeholder = f"if({raw}.kind = 'absent', {literal(hash_config.absent_text)}, {placeholder})"
            hash_inputs.append(
                f"coalesce({field.type.hashed_text(raw, self.value(field.column))}, {placeholder})"
            )
        return _md5_concat(hash_inputs, hash_config.separator)


MemberBuilder = Callable[[RecordExpressions], dict[str, str]]
"""Selects a record's output fields as a name-to-expression map. Types must match across endpoints read together."""


def nothing_more(record: RecordExpressions) -> dict[str, str]:
    """Select no fields beyond the validity flag and key, which are always included."""
    return {}


def fingerprint_only(record: RecordExpressions) -> dict[str, str]:
    """Select the fingerprint."""
    return {HASH_COLUMN: record.fingerprint}


def whole_row(record: RecordExpressions) -> dict[str, str]:
    """Select all typed data columns and the fingerprint."""
    return {
        column: record.value(column) for column in record.endpoint.data_columns
    } | fingerprint_only(record)


def problems(record: RecordExpressions) -> dict[str, str]:
    """Select ``problems``: each invalid field's ``field_name``, ``reason`` and ``sent_text``, or null if none."""
    return {
        "problems": f"if({record.is_valid}, NULL, {record.findings(record.problem, 'reason')})"
    }


def decode_tokens(tokens: str) -> str:
    """Decode an array of JSON tokens into structs of ``kind`` and ``text``."""
    return f"transform({tokens}, token -> {decode_token('token')})"


def parse_record(
    endpoint: Endpoint, member_builder: MemberBuilder, **leading_fields: str
) -> str:
    """Build a struct of ``leading_fields``, ``is_valid``, ``key_id``, ``key_no`` and the ``member_builder`` fields.

    The SQL name ``sent`` must be bound to the output of ``decode_tokens`` for the endpoint's fields.
    """
    record = RecordExpressions(endpoint)
    typed_values = struct(
        {field.column: field.type.read(record.sent(field)) for field in endpoint.fields}
    )
    key_values = [record.value(column) for column in endpoint.keys] + ["0"]
    base_fields = {
        "is_valid": record.is_valid,
        "key_id": key_values[0],
        "key_no": key_values[1],
    }
    return let(
        "typed",
        typed_values,
        struct(leading_fields | base_fields | member_builder(record)),
    )


def stored_fingerprint(endpoint: Endpoint) -> str:
    """Recompute a staging row's fingerprint from its data columns.

    The result matches the load-time fingerprint as long as casting preserved the hashed text.
    """
    null_text = literal(endpoint.recipe.null_text)
    hash_inputs = [
        f"coalesce({field.type.stored_text(field.column)}, {null_text})"
        for field in endpoint.fields
    ]
    return _md5_concat(hash_inputs, endpoint.recipe.separator)


def _md5_concat(exprs: list[str], separator: str) -> str:
    return f"md5(concat_ws({literal(separator)}, {', '.join(exprs)}))"
