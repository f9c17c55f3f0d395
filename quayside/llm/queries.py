"""Predefined jobs that run each operator on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.html_extraction import extract_main_text
from quayside.llm.jaccard_join import link_near_duplicates
from quayside.llm.mixing import plan_mix, assign_cyclic_weights
from quayside.llm.packing import pack_documents
from quayside.llm.permutation_index import PermutationIndex
from quayside.llm.substring_dedup import remove_repeated_passages
from quayside.llm.suffix_dedup import remove_repeated_bytes
from quayside.llm.threshold_search import exact_top_k
from quayside.llm.tokenizing import read_tokenizer
from quayside.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from quayside.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, match_longest_rule

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Keywords used to label a URL as gambling, pornography, drug or advertising spam.
SPAM_WORDS = "ads adult bets betting casino escort lottery payday pills poker porn spam viagra xxx".split()

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents using the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's path templates.

    The pages are unlabelled, so the templates are trained on weak labels: the verdict of a matching rule, or
    otherwise the presence of a spam keyword in the URL.
    """
    has_spam_word = F.lower("url").rlike(
        rf"(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])"
    )
    weak_label = F.coalesce(
        match_longest_rule(URL_RULES)["verdict"] == BLOCK, F.when(has_spam_word, True)
    )
    verdicts = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        weak_label,
        URL_RULES,
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix of 150% of the corpus, capped at two epochs."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 80% of the labels, then score every document and count its toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and output checksum."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        read_tokenizer(TOKENIZER_FILE),
        with_ids=False,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and return removal counts and output checksums."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 quantized inner products for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard similarity threshold of 0.8."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"))
