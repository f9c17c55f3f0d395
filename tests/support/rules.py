"""Plain Python reference implementation of the casting and validation rules for values, records and responses."""

import hashlib
import json
import math
import re
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

FIELDS = {
    "users": "user_name:text email:text first_name:text last_name:text signup_date:signup",
    "sellers": "seller_id:text seller_zip_code_prefix:text seller_city:text seller_state:text",
    "products": "product_id:text product_category_name:text product_name_length:int product_description_length:int "
    "product_photos_qty:int product_weight_g:decimal product_length_cm:decimal product_height_cm:decimal "
    "product_width_cm:decimal",
    "orders": "order_id:text product_id:text customer_id:text quantity:int order_date:tolerant",
    "order_items": "order_id:text order_item_id:int product_id:text seller_id:text shipping_limit_date:tolerant "
    "price:decimal freight_value:decimal",
    "payments": "order_id:text payment_sequential:count payment_type:text payment_installments:count "
    "payment_value:amount",
    "feedback": "feedback_id:text order_id:text customer_id:text rating:int comments:text feedback_date:strict",
}
FIELDS = {
    endpoint: dict(field.split(":") for field in fields.split())
    for endpoint, fields in FIELDS.items()
}
KEYS = {
    name: list(fields)[: 2 if name in ("order_items", "payments") else 1]
    for name, fields in FIELDS.items()
}
INSERT_ONLY = {
    "orders": ["product_id", "customer_id"],
    "feedback": ["order_id", "customer_id"],
}
TIMESTAMPED_ENDPOINTS = ("orders", "order_items", "feedback")
PAGED_ENDPOINTS = ("users", "sellers", "products", "payments")
TOPICS = ("orders", "order_items", "payments", "feedback")

# Supported date formats, and the formats that each date rule accepts.
DATE_FORMATS = {
    "iso": "%Y-%m-%d %H:%M:%S",
    "us_minute": "%m/%d/%Y %H:%M",
    "us_day": "%m/%d/%Y",
    "iso_day": "%Y-%m-%d",
    "iso_t": "%Y-%m-%dT%H:%M:%S",
}
DATE_RULES = {
    "signup": list(DATE_FORMATS),
    "tolerant": ["iso", "us_minute", "us_day"],
    "strict": ["us_minute"],
}

ABSENT, INVALID = object(), object()
HIGH_PRECISION_CONTEXT = Context(prec=80, rounding=ROUND_HALF_UP)


def sent_name(column):
    return "feedback_score" if column == "rating" else column


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def get_key(endpoint, row):
    """Return a row's primary key as (id, sequence number), using 0 as the number for single-column keys."""
    return tuple([row[column] for column in KEYS[endpoint]] + [0])[:2]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def get_json_type(value):
    names = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return "absent" if value is ABSENT else names.get(type(value), "null")


def detect_date_format(text):
    """Return a date string's format name and parsed datetime, or (None, None) if no format matches."""
    if "t" not in text and all(
        character.isascii() or character.isspace() for character in text
    ):
        for date_format, pattern in DATE_FORMATS.items():
            try:
                return date_format, datetime.strptime(text, pattern)
            except ValueError:
                pass
    return None, None


def _as_decimal(text):
    if not abs(float(text)) <= 1e20:
        return INVALID
    number = (
        Decimal(text).quantize(Decimal("1e-18"), context=HIGH_PRECISION_CONTEXT)
        if abs(float(text)) > 1e-30
        else Decimal(0)
    )
    return number if number.copy_abs() < 10**20 else INVALID


def _as_integer(rule, value):
    if isinstance(value, str) and not re.fullmatch(r" *[+-]?[0-9]+ *", value):
        return INVALID
    if isinstance(value, float) and math.isinf(value):
        return INVALID
    number = (
        int(value)
        if rule == "count"
        else int(Decimal(str(value)).to_integral_value(ROUND_HALF_UP))
    )
    return number if -(2**31) <= number < 2**31 else INVALID


def _as_date(rule, value):
    if not value:
        return INVALID if rule == "signup" else None
    if not isinstance(value, str):
        return INVALID
    date_format, timestamp = detect_date_format(value)
    if date_format in DATE_RULES[rule]:
        return timestamp
    return None if rule == "tolerant" else INVALID


def cast_value(rule, value):
    """Cast a raw JSON value to its column type, or return INVALID."""
    coerced = rule in ("count", "amount")
    if value is ABSENT:
        value = 0 if coerced else None
    if value is None:
        return INVALID if coerced else None
    if isinstance(value, (list, dict)):
        return INVALID
    if rule == "text":
        return str(value).lower() if isinstance(value, bool) else str(value)
    if rule in DATE_RULES:
        return _as_date(rule, value)
    if isinstance(value, bool) and not coerced:
        return INVALID
    if rule in ("int", "count"):
        return _as_integer(rule, value)
    if isinstance(value, str) and not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
    ):
        return INVALID
    return _as_decimal(str(float(value)) if coerced else str(value))


@dataclass
class Record:
    """An endpoint's JSON record and its position: (time, response ID or partition, record index or offset)."""

    endpoint: str
    raw: dict
    position: tuple

    def __post_init__(self):
        rules = FIELDS[self.endpoint]
        self.time = self.position[0]
        self.sent = {
            column: self.raw.get(sent_name(column), ABSENT) for column in rules
        }
        parsed = {
            column: cast_value(rule, self.sent[column])
            for column, rule in rules.items()
        }
        self.bad = [
            c
            for c, value in parsed.items()
            if value is INVALID or value is None and c in KEYS[self.endpoint]
        ]
        self.values = {
            column: None if value is INVALID else value
            for column, value in parsed.items()
        }
        self.key = get_key(self.endpoint, self.values)
        self.hash = (
            None
            if self.bad
            else md5(
                ("|" if self.endpoint == "orders" else "").join(
                    map(self._hashed, rules)
                )
            )
        )

    def _hashed(self, column):
        rule = FIELDS[self.endpoint][column]
        value = self.sent[column]
        if rule == "amount":
            return str(float(0 if value is ABSENT else value))
        if rule in ("count", "strict"):
            value = self.values[column]
        if value is ABSENT:
            return "None" if self.endpoint == "orders" else ""
        if value is None:
            return "None" if self.endpoint in ("orders", "order_items") else ""
        return str(value)

    @property
    def row(self):
        timestamp_field = (
            {"dv_load_timestamp": self.time}
            if self.endpoint in TIMESTAMPED_ENDPOINTS
            else {}
        )
        return {**self.values, "md5_hash": self.hash, **timestamp_field}


def has_duplicate_key_in_page(records):
    pages = [records[start : start + 100] for start in range(0, len(records), 100)]
    return any(len({record.key for record in page}) < len(page) for page in pages)


@dataclass
class Response:
    """A landed API response, validated and checked against the stored payment hashes."""

    response_id: int
    endpoint: str
    fetched_at: datetime
    status_code: int | None
    body: str | None
    known_hashes: frozenset = frozenset()

    def __post_init__(self):
        document = parse_strict_json(self.body)
        self.failure = None
        if not self._passes_gate():
            self.failure = "bad_status"
        elif not isinstance(document, list) or not all(
            isinstance(item, dict) for item in document
        ):
            self.failure = "bad_body"
        items = [] if self.failure else document
        arrival = self.fetched_at, self.response_id
        self.records = [
            Record(self.endpoint, raw, (*arrival, index))
            for index, raw in enumerate(items)
        ]
        self.valid = [record for record in self.records if not record.bad]
        self.fresh = [
            r
            for r in self.valid
            if self.endpoint != "payments" or r.hash not in self.known_hashes
        ]
        self.outcome = self.failure or self._outcome()
        self.accepted = self.outcome in ("loaded", "nothing_new")

    def _passes_gate(self):
        if self.endpoint not in FIELDS or self.status_code is None:
            return False
        if self.endpoint in ("users", "sellers"):
            return self.status_code not in range(400, 600)
        return self.status_code == 200

    def _outcome(self):
        if len(self.valid) < len(self.records):
            return "invalid_record"
        if self.endpoint in PAGED_ENDPOINTS and has_duplicate_key_in_page(self.fresh):
            return "duplicate_key"
        return "loaded" if self.fresh else "nothing_new"


@dataclass
class Message:
    """A parsed and validated message from a topic that carries endpoint records."""

    topic: str
    partition_no: int
    msg_offset: int
    msg_time: datetime
    msg_key: bytes | None
    msg_value: bytes | None

    def __post_init__(self):
        self.record, self.failure = None, None
        try:
            document = parse_strict_json((self.msg_value or b"").decode())
        except UnicodeDecodeError:
            self.failure = "bad_utf8"
            return
        if isinstance(document, dict):
            self.record = Record(
                self.topic,
                document,
                (self.msg_time, self.partition_no, self.msg_offset),
            )
            self.failure = "invalid_record" if self.record.bad else None
        else:
            self.failure = "bad_json" if self.msg_value else "no_value"


def apply_upserts(table, records):
    """Return a copy of a table (a dict of key to row) with the records upserted in order."""
    table = dict(table)
    for record in records:
        old = table.get(record.key, record.row)
        table[record.key] = record.row | {
            column: old[column] for column in INSERT_ONLY.get(record.endpoint, [])
        }
    return table
