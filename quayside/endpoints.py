"""Definitions of the seven API endpoints and their staging tables, which drive every job."""

from dataclasses import dataclass

from quayside.functions.field_types import (
    CoercedAmount,
    CoercedInteger,
    FieldType,
    Integer,
    Numeric,
    StrictTimestamp,
    Text,
    Timestamp,
    TolerantTimestamp,
)

HASH_COLUMN = "md5_hash"
LOAD_TIME_COLUMN = "dv_load_timestamp"


@dataclass(frozen=True)
class Field:
    """A data column, with the name of its source JSON field if that differs."""

    column: str
    type: FieldType
    sent_as: str | None = None

    @property
    def sent_name(self) -> str:
        return self.sent_as or self.column


@dataclass(frozen=True)
class HashSpec:
    """Settings for concatenating a record's field values before hashing."""

    separator: str = ""
    null_text: str = ""
    absent_text: str = ""


@dataclass(frozen=True)
class Endpoint:
    """An API collection, the topic of the same name, and their target staging table.

    Attributes:
        keys: The primary key: a string column, optionally followed by an integer column.
        insert_only: Columns that are set on insert and never updated.
        stamps_load_time: Whether the table records when each row was last loaded.
        lenient_status: Accept every HTTP status outside 400-599 instead of 200 only.
        page_size: Write batch size. A response is rejected if a batch of consecutive records has a duplicate key.
        skips_known_hashes: Whether to skip records whose hash is already stored.
    """

    name: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...]
    recipe: HashSpec = HashSpec()
    insert_only: tuple[str, ...] = ()
    stamps_load_time: bool = False
    lenient_status: bool = False
    page_size: int | None = None
    skips_known_hashes: bool = False

    @property
    def data_columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def audit_types(self) -> dict[str, str]:
        load_time_type = (
            {LOAD_TIME_COLUMN: "timestamp_ntz"} if self.stamps_load_time else {}
        )
        return {HASH_COLUMN: "string", **load_time_type}

    @property
    def column_types(self) -> dict[str, str]:
        """The staging table's column types, in order: data columns, then audit columns."""
        return {
            field.column: field.type.sql_type for field in self.fields
        } | self.audit_types

    @property
    def columns(self) -> list[str]:
        return list(self.column_types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.column_types.items()
        )

    @property
    def common_key(self) -> list[str]:
        """SQL expressions that alias the primary key to ``key_id`` and ``key_no`` for cross-table reports."""
        numeric_key = self.keys[1] if len(self.keys) > 1 else "0"
        return [f"{self.keys[0]} AS key_id", f"{numeric_key} AS key_no"]


_PAGE_SIZE = 100
_BUSINESS_DATE = TolerantTimestamp(("iso", "us_minute", "us_day"))

# Column names, order, keys and hash specs match the existing staging tables. Changing any of them
# changes the record hashes, so stored rows would no longer match.
USERS = Endpoint(
    "users",
    (
        Field("user_name", Text()),
        Field("email", Text()),
        Field("first_name", Text()),
        Field("last_name", Text()),
        Field(
            "signup_date", Timestamp(("iso", "us_minute", "us_day", "iso_day", "iso_t"))
        ),
    ),
    keys=("user_name",),
    lenient_status=True,
    page_size=_PAGE_SIZE,
)

SELLERS = Endpoint(
    "sellers",
    (
        Field("seller_id", Text()),
        Field("seller_zip_code_prefix", Text()),
        Field("seller_city", Text()),
        Field("seller_state", Text()),
    ),
    keys=("seller_id",),
    lenient_status=True,
    page_size=_PAGE_SIZE,
)

PRODUCTS = Endpoint(
    "products",
    (
        Field("product_id", Text()),
        Field("product_category_name", Text()),
        Field("product_name_length", Integer()),
        Field("product_description_length", Integer()),
        Field("product_photos_qty", Integer()),
        Field("product_weight_g", Numeric()),
        Field("product_length_cm", Numeric()),
        Field("product_height_cm", Numeric()),
        Field("product_width_cm", Numeric()),
    ),
    keys=("product_id",),
    page_size=_PAGE_SIZE,
)

ORDERS = Endpoint(
    "orders",
    (
        Field("order_id", Text()),
        Field("product_id", Text()),
        Field("customer_id", Text()),
        Field("quantity", Integer()),
        Field("order_date", _BUSINESS_DATE),
    ),
    keys=("order_id",),
    recipe=HashSpec(separator="|", null_text="None", absent_text="None"),
    insert_only=("product_id", "customer_id"),
    stamps_load_time=True,
)

ORDER_ITEMS = Endpoint(
    "order_items",
    (
        Field("order_id", Text()),
        Field("order_item_id", Integer()),
        Field("product_id", Text()),
        Field("seller_id", Text()),
        Field("shipping_limit_date", _BUSINESS_DATE),
        Field("price", Numeric()),
        Field("freight_value", Numeric()),
    ),
    keys=("order_id", "order_item_id"),
    recipe=HashSpec(null_text="None"),
    stamps_load_time=True,
)

PAYMENTS = Endpoint(
    "payments",
    (
        Field("order_id", Text()),
        Field("payment_sequential", CoercedInteger()),
        Field("payment_type", Text()),
        Field("payment_installments", CoercedInteger()),
        Field("payment_value", CoercedAmount()),
    ),
    keys=("order_id", "payment_sequential"),
    page_size=_PAGE_SIZE,
    skips_known_hashes=True,
)

FEEDBACK = Endpoint(
    "feedback",
    (
        Field("feedback_id", Text()),
        Field("order_id", Text()),
        Field("customer_id", Text()),
        Field("rating", Integer(), sent_as="feedback_score"),
        Field("comments", Text()),
        Field("feedback_date", StrictTimestamp(("us_minute",))),
    ),
    keys=("feedback_id",),
    insert_only=("order_id", "customer_id"),
    stamps_load_time=True,
)

ENDPOINTS = (USERS, SELLERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
TOPIC_ENDPOINTS = (ORDERS, ORDER_ITEMS, PAYMENTS, FEEDBACK)
ENDPOINTS_BY_NAME = {endpoint.name: endpoint for endpoint in ENDPOINTS}
