"""Exact, overflow-safe sums of decimal amounts.

A valid amount can be close to its type's maximum, so just two can overflow a plain ``sum`` and fail a report or
streaming query. A *total* is therefore a struct of two decimals that accumulate the ``whole`` and ``fraction``
parts of the amounts separately. Neither part is ever rounded.
"""

from quayside.functions.sql import struct


def to_total(amount: str) -> str:
    """Convert an amount to a total by splitting it into integer and fractional parts."""
    whole = f"CAST(if({amount} < 0, ceil({amount}), floor({amount})) AS DECIMAL(28, 0))"
    return struct(
        {"whole": whole, "fraction": f"CAST({amount} % 1 AS DECIMAL(28, 18))"}
    )


def negate_total(total: str) -> str:
    return struct({"whole": f"-{total}.whole", "fraction": f"-{total}.fraction"})


def sum_totals(total: str) -> str:
    """Build an aggregate that sums totals, ignoring nulls."""
    return struct(
        {"whole": f"sum({total}.whole)", "fraction": f"sum({total}.fraction)"}
    )


def normalize_total(total: str) -> str:
    """Normalize the fraction to [0, 1) so that totals compare in numeric order. An empty total becomes 0."""
    return struct(dict(zip(("whole", "fraction"), _normalize_parts(total))))


def total_to_double(total: str) -> str:
    """Convert a total to the nearest double, or 0 if it is empty or null."""
    whole, fraction = _normalize_parts(total)
    # When the total overflows a single decimal, double precision is so coarse that the fraction only breaks ties.
    fallback = f"CAST({whole} AS DECIMAL(36, 0)) + if({fraction} > 0, 0.5, 0.0)"
    return f"coalesce(double(try_cast({whole} AS DECIMAL(19, 0)) + {fraction}), double({fallback}))"


def exact_sum(amount: str) -> str:
    """Build an aggregate that sums amounts exactly as decimals and returns a double."""
    return total_to_double(sum_totals(to_total(amount)))


def _normalize_parts(total: str) -> tuple[str, str]:
    whole = f"coalesce({total}.whole, 0)"
    fraction = f"coalesce({total}.fraction, 0)"
    return (
        f"({whole} + floor({fraction}))",
        f"CAST(pmod({fraction}, 1) AS DECIMAL(18, 18))",
    )
