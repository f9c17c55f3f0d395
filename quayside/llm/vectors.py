"""Shared vector search utilities: sharding vectors, splitting queries into blocks and merging per-shard top-k hits.

A shard is a few rows that store several thousand vectors and their index as arrays. Each (shard, query block) pair is
processed as a separate cogroup, so neither side is broadcast or collected and both can be arbitrarily large.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import run_bounds, expand_groups

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096

_QUERY_BATCH_SIZE = 256
_MERGE_FAN_IN = 256


class Hits(NamedTuple):
    """Scored candidates as parallel arrays of query row index, candidate id and score."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    @staticmethod
    def joined(parts: list["Hits"]) -> "Hits":
        return Hits(*map(np.concatenate, zip(*parts)))

    def best(self, k: int) -> "Hits":
        """Return the top k hits per query in descending score order, breaking ties by smallest id."""
        order = np.lexsort((self.vec_id, -self.score, self.query))
        order = order[expand_groups(np.diff(run_bounds(self.query[order])))[1] < k]
        return Hits(*(column[order] for column in self))


Arrays = dict[str, np.ndarray]
ShardSearch = Callable[[Arrays, np.ndarray, np.ndarray], Hits]


def finite_vectors(df: DataFrame) -> DataFrame:
    """Return (``vec_id``, ``vector`` as doubles) for rows with a non-null id and an all-finite ``embedding``."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return vectors.filter(
        F.isnotnull("vec_id")
        & F.forall("vector", lambda value: F.abs(value) < float("inf"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector and to at least ``min_width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def build_shards(
    vectors: DataFrame, build_index: Callable[[np.ndarray], Arrays], shard_size: int
) -> DataFrame:
    """Hash-partition the vectors into shards by id and build an index for each shard.

    Returns one (``shard``, ``name``, ``dtype``, ``shape``, ``data``) row per array: the shard's ``ids`` in ascending
    order, its ``vectors``, and the arrays returned by ``build_index``.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = as_matrix(rows["vector"])
        arrays = {"ids": rows["vec_id"].to_numpy(), "vectors": matrix} | build_index(
            matrix
        )
        serialized = (
            (name, array.dtype.str, array.shape, array.tobytes())
            for name, array in arrays.items()
        )
        table = pa.table(
            list(zip(*serialized)), names=["name", "dtype", "shape", "data"]
        )
        return table.add_column(0, "shard", pa.repeat(rows["shard"][0], len(arrays)))

    sharded = vectors.withColumn(
        "shard", _hash_partition_id(_parts(vectors, shard_size))
    )
    schema = "shard BIGINT, name STRING, dtype STRING, shape ARRAY<BIGINT>, data BINARY"
    return sharded.groupBy("shard").applyInArrow(build_shard, schema)


def search_shards(
    shards: DataFrame, queries: DataFrame, search: ShardSearch, k: int, block_size: int
) -> DataFrame:
    """Search all shards and return the top k hits per query as (``query_id``, ``rank``, ``vec_id``, ``score``).

    ``search`` receives a shard's arrays and the ids and vectors of a batch of queries. Queries are deduplicated by
    id, keeping the lexicographically smallest vector.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shard_count = (shards.agg(F.max("shard")).first()[0] or 0) + 1
    block_count = _parts(queries, block_size)

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        hit_type = pa.struct(
            {"cost": block["vector"].type.value_type, "vec_id": pa.int64()}
        )
        tables = [
            pa.schema(
                {
                    "query_id": pa.int64(),
                    "shard": pa.int64(),
                    "hits": pa.list_(hit_type),
                }
            ).empty_table()
        ]
        arrays = {
            row["name"]: np.frombuffer(row["data"], row["dtype"]).reshape(row["shape"])
            for row in shard.to_pylist()
        }
        for batch in block.to_batches(_QUERY_BATCH_SIZE) if arrays else ():
            query_ids = batch["vec_id"].to_numpy()
            width = arrays["vectors"].shape[1]
            hits = search(
                arrays, query_ids, as_matrix(batch["vector"], width)[:, :width]
            ).best(k)
            bounds = run_bounds(hits.query)
            entries = pa.StructArray.from_arrays(
                [0 - hits.score, hits.vec_id], fields=hit_type
            )
            query_idx = hits.query[bounds[:-1]]
            columns = [
                query_ids[query_idx],
                batch["shard"].take(query_idx),
                pa.ListArray.from_arrays(bounds, entries),
            ]
            tables.append(pa.table(columns, schema=tables[0].schema))
        return pa.concat_tables(tables)

    def replicate_and_group(df: DataFrame, column: str, count: int):
        partition_ids = F.sequence(F.lit(0).cast("long"), F.lit(count - 1))
        return df.withColumn(column, F.explode(partition_ids)).groupBy("shard", "block")

    score_type = queries.schema["vector"].dataType.elementType.simpleString()
    blocks = replicate_and_group(
        queries.withColumn("block", _hash_partition_id(block_count)),
        "shard",
        shard_count,
    )
    results = replicate_and_group(shards, "block", block_count).cogroup(blocks)
    schema = f"query_id BIGINT, shard BIGINT, hits ARRAY<STRUCT<cost: {score_type}, vec_id: BIGINT>>"
    results = results.applyInArrow(search_tile, schema)

    while shard_count > 1:
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        results = results.groupBy(
            "query_id", F.expr(f"shard div {_MERGE_FAN_IN} AS shard")
        ).agg(top_k.alias("hits"))
        shard_count = -(-shard_count // _MERGE_FAN_IN)
    ranked = results.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
    )


def _parts(vectors: DataFrame, partition_size: int) -> int:
    return max(-(-vectors.count() // partition_size), 1)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))
