"""Mix sources to target weights by sampling each source's documents up to an exact word budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import (
    doc_id,
    unique_column_name,
    repartition_if_small,
    text,
    with_derived_columns,
    with_lookup_columns,
)
from quayside.llm.prefix_sums import with_prefix_sum
from quayside.llm.scratch import Scratch
from quayside.llm.units import SPACE, WORD


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return (``source``, ``weight``), assigning weights round-robin to sources in code point order, nulls last."""
    with Scratch(documents.sparkSession, "weights") as scratch:
        sources = scratch.step(
            documents.select("source", F.isnull("source").alias("unnamed")).distinct()
        )
        indexed_sources = with_prefix_sum(
            sources, [], ["unnamed", "source"], F.lit(1), "number", scratch
        )
        weight = F.lit([float(weight) for weight in weight_cycle])[
            F.col("number") % len(weight_cycle)
        ]
        return scratch.result(indexed_sources.select("source", weight.alias("weight")))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document (``doc_id``, ``source``, ``text``) contributes to the mix.

    The budget is ``budget_ratio`` times the total word count, allocated by ``weights`` (``source``, ``weight``). Each
    target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. A source is
    repeated for as many full epochs as fit its target. The remainder is sampled in seeded hash order until the
    cumulative word count matches the target exactly.

    Returns one row per input row with ``doc_id``, ``source``, ``draw`` (sampling sort key), ``size`` (word count),
    ``source_size``, ``target`` and ``taken`` (words sampled across all epochs). Other columns are ignored. Null is
    treated as a regular source, sources without a positive weight contribute nothing, and duplicate rows count as
    separate documents.
    """
    with Scratch(documents.sparkSession, "mix") as scratch:
        word_count = F.regexp_count(text(), F.lit(WORD)).cast("long")
        input_docs = repartition_if_small(documents.select("doc_id", "source", "text"))
        doc_sizes = scratch.step(
            input_docs.select(
                "doc_id",
                "source",
                _sampling_hash(seed).alias("draw"),
                word_count.alias("size"),
            )
        )
        targets = _compute_source_targets(
            doc_sizes, weights, budget_ratio, max_epochs, scratch
        )
        doc_offsets = with_prefix_sum(
            doc_sizes, ["source"], ["draw", "doc_id"], F.col("size"), "before", scratch
        )

        def allocate_words(source: Column) -> dict[str, Column]:
            budget = F.round(source["target"]).cast("long")
            epoch_size = F.greatest(source["source_size"], F.lit(1))
            partial_epoch_words = F.least(
                F.col("size"),
                F.greatest(budget % epoch_size - F.col("before"), F.lit(0)),
            )
            allocated_words = (
                F.call_function("div", budget, epoch_size) * F.col("size")
                + partial_epoch_words
            )
            return {
                "source_size": source["source_size"],
                "target": source["target"],
                "taken": allocated_words,
            }

        return scratch.result(
            with_lookup_columns(
                doc_offsets, targets, {"key": F.struct("source")}, allocate_words
            ).drop("before")
        )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``, returning one row per document for each zero-based ``epoch`` in which it is sampled.

    In each source, the document that exhausts the budget has its ``text`` truncated after the last sampled word.
    Documents without words are dropped.
    """
    plan = plan_mix(documents, weights, budget_ratio, max_epochs, seed).filter(
        "taken > 0"
    )
    allocations = plan.groupBy(doc_id().alias("id"), "draw", "size").agg(
        F.sum("taken").alias("taken")
    )

    # Duplicate rows share a plan key, so keep one to carry their combined allocation. The join reuses this shuffle.
    id_col, hash_col, allocation_col = (
        unique_column_name(documents, name) for name in ("id", "draw", "share")
    )
    keyed_docs = documents.withColumns(
        {id_col: doc_id(), hash_col: _sampling_hash(seed)}
    )
    deduplicated = keyed_docs.repartition(id_col, hash_col).dropDuplicates(
        [id_col, hash_col]
    )
    allocated_docs = with_lookup_columns(
        deduplicated,
        allocations,
        {"id": F.col(id_col), "draw": F.col(hash_col)},
        lambda match: {allocation_col: match},
    )

    word_count = F.col(allocation_col)["size"]
    allocated_words = F.col(allocation_col)["taken"]
    epochs = F.sequence(
        F.lit(0), F.call_function("div", allocated_words - 1, word_count).cast("int")
    )
    exploded_docs = allocated_docs.withColumn("epoch", F.explode(epochs))
    remaining_words = allocated_words - F.col("epoch") * word_count

    def truncate_text(max_words: Column) -> dict[str, Column]:
        words = F.regexp_extract_all("text", F.lit(f"\\G{SPACE}*{WORD}"), 0)
        return {
            "text": F.when(
                max_words < word_count, F.array_join(F.slice(words, 1, max_words), "")
            ).otherwise(F.col("text"))
        }

    return with_derived_columns(
        exploded_docs, F.least(remaining_words, word_count).cast("int"), truncate_text
    ).drop(id_col, hash_col, allocation_col)


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), doc_id(), "source", text())


def _compute_source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: float,
    scratch: Scratch,
) -> DataFrame:
    """Return ``key``, ``source_size`` and ``target`` for each source.

    Uses water-filling: all uncapped sources get the same number of words per unit of weight. That rate is raised
    iteratively until no additional source reaches its cap.
    """
    source_sizes = doc_sizes.groupBy(F.struct("source").alias("key")).agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy(F.struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = scratch.step(source_sizes.join(weights, "key", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget_ratio)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.select(
                "key",
                "source_size",
                F.least(cap, weight * words_per_weight).alias("target"),
            )
        words_per_weight = remaining_budget / uncapped_weight
