"""Join helpers for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.bloom import build_filter, probe_filter, num_filter_words
from quayside.operators.frames import estimate_input_bytes

LARGE_TABLE_BYTES = 256 * 1024**2
BROADCAST_BYTES = 64 * 1024**2
SIEVED_TABLE_BYTES = 16 * 1024**2

# Only a Bloom filter's non-zero words are broadcast, so oversizing it for a small key set costs nothing.
MIN_BLOOM_WORDS = 2**16
MAX_SIEVE_WORDS = 2**20

_BYTES_PER_BROADCAST_ROW = 48


def is_large(table: DataFrame) -> bool:
    """Return whether the table is large enough to justify a few extra jobs to avoid shuffling it."""
    return estimate_input_bytes(table) > LARGE_TABLE_BYTES


def broadcast_size_expr(keys: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the memory, in bytes, needed to broadcast the key columns."""
    return f"coalesce(sum(octet_length(concat_ws('', {', '.join(keys)})) + {_BYTES_PER_BROADCAST_ROW}), 0)"


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` ahead of a join or window, keeping at least every row whose key appears in ``rows``.

    If the table is large and the keys are small enough to broadcast, unmatched rows are dropped during the scan.
    Otherwise the table is returned unchanged. ``rows`` should be cheap to read.
    """
    if (
        is_large(table)
        and rows.selectExpr(broadcast_size_expr(keys)).first()[0] <= BROADCAST_BYTES
    ):
        return table.join(F.broadcast(rows.select(*keys)), list(keys), "left_semi")
    return table


def split_by_bloom_filter(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into candidate matches for ``rows`` and definite non-matches, without shuffling it.

    Uses a size-capped broadcast Bloom filter. There are no false negatives, but false positives increase beyond
    roughly ten million keys. For a small table, every row is a candidate. ``rows`` should be cheap to read.
    """
    if not _should_use_bloom_filter(table):
        return table, table.limit(0)
    dtypes = dict(table.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast({key} AS {dtypes[key]})" for key in keys)
    )
    num_words = min(
        max(num_filter_words(rows.count()), MIN_BLOOM_WORDS), MAX_SIEVE_WORDS
    )
    probed = probe_filter(
        table, key_hash, F.broadcast(build_filter(rows, key_hash, num_words)), num_words
    )
    return probed.filter("maybe_known").drop("maybe_known"), probed.filter(
        "NOT maybe_known"
    ).drop("maybe_known")


def bloom_semi_join(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the exact semi join of ``table`` with ``rows``, shuffling only ``split_by_bloom_filter`` candidates."""
    if not _should_use_bloom_filter(table):
        return table.join(rows, list(keys), "left_semi")
    candidates, _ = split_by_bloom_filter(table, rows, keys)
    # Use an inner join: Spark would push a semi join below the Bloom filter and shuffle the whole table.
    return candidates.join(rows.select(*keys).distinct(), list(keys))


def _should_use_bloom_filter(table: DataFrame) -> bool:
    return estimate_input_bytes(table) > SIEVED_TABLE_BYTES


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` that was aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate already partitioned by the join keys is not reshuffled, so a hot key would stay in one
    task. Adding the key hash as an extra join key forces a new shuffle on both sides. Spark can still
    broadcast the table if it is small enough.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")
