"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last preserve
the document columns, so a stage can be skipped, or rerun from the previous stage's Parquet table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.mixing import mix_documents, assign_cyclic_weights
from quayside.llm.packing import pack_documents
from quayside.llm.queries import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    read_table,
    train_toxicity_model,
)
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.tokenizing import read_tokenizer
from quayside.llm.toxicity import score_toxicity
from quayside.llm.units import WORD
from quayside.workspace import materialize

# Fifty words of prose take about 300 bytes and rarely under 200, so 200 is the minimum match length.
MIN_REPEAT_BYTES = 200
LONG_PASSAGE_WORDS = 51
LONG_PASSAGE_BYTES = 400

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    scored_df = score_toxicity(
        _pack_passthrough_columns(docs), train_toxicity_model(docs, sf_dir)
    )
    return _unpack_passthrough_columns(scored_df.filter("predicted = 0"), docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of over 50 words or at least 400 bytes, and drop documents left with no words.

    A passage is a maximal span covered by repeated 200-byte substrings. Shorter boilerplate is kept, as are wordless
    documents from which nothing was removed. Null text becomes an empty string.
    """
    deduped_df = remove_repeated_bytes(
        _pack_passthrough_columns(docs), MIN_REPEAT_BYTES, only=_is_long_passage
    )
    deduped_df = deduped_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(WORD)
    )
    return _recompute_n_chars(_unpack_passthrough_columns(deduped_df, docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight. A document appears once per epoch that selects it, with its original id."""
    mixed_df = mix_documents(
        _pack_passthrough_columns(docs),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    return _recompute_n_chars(_unpack_passthrough_columns(mixed_df, docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their positions in 2048-token sequences."""
    return pack_documents(docs, read_tokenizer(TOKENIZER_FILE), with_ids=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _is_long_passage(passage: Column) -> Column:
    return (F.octet_length(passage) >= LONG_PASSAGE_BYTES) | (
        F.regexp_count(passage, F.lit(WORD)) >= LONG_PASSAGE_WORDS
    )


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Pack the columns that no operator reads into a struct, so output columns cannot overwrite them."""
    passthrough_columns = [
        docs[f"`{name}`"]
        for name in docs.columns
        if name not in _OPERATOR_INPUT_COLUMNS
    ]
    return docs.select(
        *_OPERATOR_INPUT_COLUMNS, F.struct(*passthrough_columns).alias("others")
    )


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        [
            (
                name
                if name in _OPERATOR_INPUT_COLUMNS
                else packed_df["others"][name].alias(name)
            )
            for name in docs.columns
        ]
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
