"""Rules for converting raw JSON values to staging column types.

In every method, ``raw`` is a struct of JSON ``kind`` and ``text`` (see ``json_values.decode_token``), and
``value`` is the result of ``read``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from quayside.functions.dates import parse_timestamp, format_timestamp, format_us_minute
from quayside.functions.numbers import format_double
from quayside.functions.sql import case_when, one_of

_DECIMAL = "decimal(38,18)"
_INTEGER_STRING = r"r'^ *+[+-]?\d++ *\z'"
_NUMBER_STRING = r"r'^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z'"


def _is_kind(raw: str, *kinds: str) -> str:
    return one_of(f"{raw}.kind", *kinds)


def _is_missing(raw: str) -> str:
    return _is_kind(raw, "absent", "null")


def _is_string_matching(raw: str, pattern: str) -> str:
    return f"{_is_kind(raw, 'string')} AND {raw}.text RLIKE {pattern}"


def _coerce_number(raw: str, number: str) -> str:
    """Coerce an absent value to 0 and a boolean to 1 or 0; otherwise return ``number``."""
    return case_when(
        (_is_kind(raw, "absent"), "0"),
        (_is_kind(raw, "boolean"), f"int({raw}.text = 'True')"),
        otherwise=number,
    )


class FieldType(ABC):
    """Parsing, hashing and serialization rules for a column type."""

    sql_type: str
    null_problem = "null_key"
    """Error code for a null or absent value where one is not allowed."""

    @abstractmethod
    def read(self, raw: str) -> str:
        """Return the typed value, or null if it is missing or invalid for this type."""

    def means_null(self, raw: str) -> str:
        """Check whether a null result is legitimate rather than a sign of an invalid value."""
        return _is_missing(raw)

    def hashed_text(self, raw: str, value: str) -> str:
        """Return the string used as input to the record hash."""
        return f"{raw}.text"

    def stored_text(self, value: str) -> str:
        """Reconstruct the hash input from a stored value, as far as possible."""
        return f"string({value})"

    def to_send(self, value: str) -> str:
        """Serialize a stored value in a format that ``read`` accepts."""
        return value

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        """Map each coercion that can alter a valid value during ingestion to its SQL condition."""
        return {}


class Text(FieldType):
    """Any scalar, cast to a string."""

    sql_type = "string"

    def read(self, raw: str) -> str:
        return f"if({raw}.kind = 'boolean', string({raw}.text = 'True'), {raw}.text)"

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        return {"made_text": _is_kind(raw, "integer", "float", "boolean")}


class Integer(FieldType):
    """A 32-bit integer, parsed from a number (rounded half away from zero) or a string of digits."""

    sql_type = "int"

    def read(self, raw: str) -> str:
        return case_when(
            (
                f"{_is_kind(raw, 'integer')} OR {_is_string_matching(raw, _INTEGER_STRING)}",
                f"try_cast({raw}.text AS INT)",
            ),
            (
                _is_kind(raw, "float"),
                f"try_cast(try_cast({raw}.text AS DECIMAL(10, 0)) AS INT)",
            ),
        )

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        return {
            "fraction_lost": f"{raw}.kind = 'float' AND try_cast({raw}.text AS DOUBLE) != {value}"
        }


class Numeric(FieldType):
    """A number or plain numeric string with magnitude below 1e20, rounded to 18 decimal places."""

    sql_type = _DECIMAL

    def read(self, raw: str) -> str:
        # Check a string's magnitude as a double first: rescaling "1e-999999999" would stall the task.
        magnitude = f"abs(double({raw}.text))"
        decimal_cast = f"try_cast({raw}.text AS {_DECIMAL})"
        guarded_cast = case_when(
            (f"{magnitude} < 1e-19", "0"), (f"{magnitude} <= 1e20", decimal_cast)
        )
        return case_when(
            (_is_kind(raw, "float", "integer"), decimal_cast),
            (_is_string_matching(raw, _NUMBER_STRING), guarded_cast),
        )


class CoercedInteger(Integer):
    """A non-nullable integer that defaults to 0 when absent, truncates fractions and is hashed after casting."""

    null_problem = "null_number"

    def read(self, raw: str) -> str:
        truncated = f"try_cast(double({raw}.text) AS INT)"
        return _coerce_number(
            raw, f"if({_is_kind(raw, 'float')}, {truncated}, {super().read(raw)})"
        )

    def means_null(self, raw: str) -> str:
        return "false"

    def hashed_text(self, raw: str, value: str) -> str:
        return self.stored_text(value)

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        return {
            "defaulted": f"{raw}.kind = 'absent'",
            **super().conversions(raw, value),
        }


class CoercedAmount(FieldType):
    """A non-nullable amount that defaults to 0 when absent and is parsed and hashed as a double."""

    sql_type = _DECIMAL
    null_problem = "null_number"

    def read(self, raw: str) -> str:
        return f"try_cast({self._as_double_text(raw)} AS {_DECIMAL})"

    def means_null(self, raw: str) -> str:
        return "false"

    def hashed_text(self, raw: str, value: str) -> str:
        return self._as_double_text(raw)

    def stored_text(self, value: str) -> str:
        return format_double(f"double({value})")

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        return {"defaulted": f"{raw}.kind = 'absent'"}

    @staticmethod
    def _as_double_text(raw: str) -> str:
        is_number = (
            f"{_is_kind(raw, 'integer')} OR {_is_string_matching(raw, _NUMBER_STRING)}"
        )
        amount = _coerce_number(raw, f"if({is_number}, double({raw}.text), NULL)")
        return f"if({raw}.kind = 'float', {raw}.text, {format_double(amount)})"


@dataclass(frozen=True)
class Timestamp(FieldType):
    """A timestamp string in one of the given formats; any other value is invalid."""

    forms: tuple[str, ...]
    sql_type = "timestamp_ntz"

    def read(self, raw: str) -> str:
        return parse_timestamp(f"{raw}.text", self.forms)

    def stored_text(self, value: str) -> str:
        return format_timestamp(value)

    def to_send(self, value: str) -> str:
        return (
            format_timestamp(value) if "iso" in self.forms else format_us_minute(value)
        )


def _is_blank(raw: str) -> str:
    """Check whether a date value is blank: missing, an empty string, zero or false."""
    is_zero = f"NOT {_is_kind(raw, 'string')} AND {one_of(f'{raw}.text', '0', '0.0', '-0.0', 'False')}"
    return f"coalesce({raw}.text = '' OR {is_zero}, {_is_missing(raw)})"


class StrictTimestamp(Timestamp):
    """A timestamp that may be blank and is hashed after parsing."""

    def means_null(self, raw: str) -> str:
        return _is_blank(raw)

    def hashed_text(self, raw: str, value: str) -> str:
        return self.stored_text(value)


class TolerantTimestamp(Timestamp):
    """A timestamp that may be blank. Unparseable strings become null."""

    def means_null(self, raw: str) -> str:
        return f"({raw}.kind = 'string' OR {_is_blank(raw)})"

    def conversions(self, raw: str, value: str) -> dict[str, str]:
        return {
            "date_dropped": f"{value} IS NULL AND {raw}.kind = 'string' AND {raw}.text != ''"
        }
