"""A distributed Bloom filter stored as a DataFrame, so it never has to fit on one machine.

All bits for a value fall in one 64-bit word, so building takes one aggregation and probing takes one equi-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.5%.
VALUES_PER_WORD = 4
BITS_PER_VALUE = 6


def num_filter_words(num_values: int) -> int:
    """Return the number of 64-bit words needed for a filter of ``num_values`` values."""
    return num_values // VALUES_PER_WORD + 1


def _word_index(value_expr: str, num_words: int) -> str:
    return f"pmod(xxhash64('word', {value_expr}), {num_words})"


def _bit_mask(value_expr: str) -> str:
    """Return SQL for the value's bit mask within its word. Each 6-bit slice of a single hash selects one bit."""
    return " | ".join(
        f"shiftleft(1L, int(xxhash64({value_expr}) >> {6 * i} & 63))"
        for i in range(BITS_PER_VALUE)
    )


def build_filter(df: DataFrame, value_expr: str, num_words: int) -> DataFrame:
    """Build a Bloom filter over the non-null values and return its non-zero words (``word_no``, ``bits``)."""
    return (
        df.filter(f"{value_expr} IS NOT NULL")
        .groupBy(F.expr(f"{_word_index(value_expr, num_words)} AS word_no"))
        .agg(F.expr(f"bit_or({_bit_mask(value_expr)}) AS bits"))
    )


def probe_filter(
    df: DataFrame, value_expr: str, bloom_filter: DataFrame, num_words: int
) -> DataFrame:
    """Add ``maybe_known``, which is true for every value in the filter and for occasional false positives."""
    return (
        df.selectExpr(
            "*",
            f"{_word_index(value_expr, num_words)} AS word_no",
            f"{_bit_mask(value_expr)} AS mask",
        )
        .join(bloom_filter, "word_no", "left")
        .selectExpr(*df.columns, "(bits & mask) <=> mask AS maybe_known")
    )
