"""Validation of primary keys and declared column types, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.endpoints import Endpoint


class ConstraintError(ValueError):
    """Raised when rows violate a table's primary key or schema."""


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        rows.groupBy(*keys)
        .agg(F.expr("count(1) AS row_count"))
        .filter(f"row_count > 1 OR {has_null}")
    )


def check_key(rows: DataFrame, endpoint: Endpoint) -> None:
    """Raise ``ConstraintError`` unless the primary key is non-null and unique across all rows."""
    violations = find_key_violations(rows, endpoint.keys)
    count = violations.count()
    if count:
        raise ConstraintError(
            f"{endpoint.name}: {count} keys are null or repeated, such as {violations.first()}"
        )


def conform_to_schema(
    rows: DataFrame, endpoint: Endpoint, extra_types: Mapping[str, str]
) -> DataFrame:
    """Select columns in table order, filling missing audit and ``extra_types`` columns with typed nulls.

    Raises ``ConstraintError`` if a data column is missing or a declared column has the wrong type.
    """
    dtypes = dict(rows.dtypes)
    for name, expected in endpoint.column_types.items():
        if dtypes.get(name, endpoint.audit_types.get(name)) != expected:
            raise ConstraintError(
                f"{endpoint.name}.{name} must be {expected}, but is {dtypes.get(name, 'missing')}"
            )
    target_types = endpoint.column_types | dict(extra_types)
    return rows.selectExpr(
        *(
            name if name in dtypes else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in target_types.items()
        )
    )
