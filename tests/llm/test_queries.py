"""Test the predefined queries against brute-force references on the smallest sample corpus."""

import html
import os
import re
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import queries
from tests.llm import brute_force
from tests.support.compare import rows_of


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def columns(corpus, table, *column_names):
    return (
        pq.read_table(f"{corpus}/{table}.parquet", columns=list(column_names))
        .to_pydict()
        .values()
    )


def test_page_texts_match_article_content(spark, corpus):
    def extract_article(page):
        blocks = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    ids, pages = columns(corpus, "pages", "page_id", "html")
    actual_df = queries.page_texts(spark, corpus).select("page_id", "text")
    assert dict(rows_of(actual_df)) == dict(zip(ids, map(extract_article, pages)))


def test_repeated_bytes_digests_match_brute_force(spark, corpus):
    ids, texts = columns(corpus, "documents", "doc_id", "text")
    assert sorted(rows_of(queries.repeated_bytes(spark, corpus))) == sorted(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force.remove_repeated_bytes_naive(texts, 400)
        )
    )


def test_repeated_passages_digests_match_brute_force(spark, corpus):
    rows = list(zip(*columns(corpus, "documents", "doc_id", "text")))
    word_counts = [len(brute_force.split_words(text)) for _, text in rows]
    assert sorted(rows_of(queries.repeated_passages(spark, corpus))) == sorted(
        (
            doc_id,
            word_count,
            word_count - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, _), word_count, (_, kept_words) in zip(
            rows, word_counts, brute_force.remove_repeated_passages_naive(rows, 13)
        )
    )


def test_exact_and_approximate_search_against_brute_force(spark, corpus):
    ids, vectors = map(np.array, columns(corpus, "embeddings", "vec_id", "embedding"))
    exact_hits = brute_force.top_inner_products(
        ids, np.floor(256 * vectors).astype(int), ids[ids % 50 == 0], 5
    )
    assert sorted(rows_of(queries.top_inner_products(spark, corpus))) == sorted(
        exact_hits
    )
    exact_hits = brute_force.top_inner_products(ids, vectors, ids[ids % 20 == 0], 20)
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in exact_hits}
    actual = rows_of(
        queries.nearest_neighbours(spark, corpus).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_held_out_labels_do_not_affect_scores(spark, corpus, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    labels_df = queries.read_table(spark, corpus, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    scores, scores_after_flip = (
        sorted(rows_of(queries.toxicity_scores(spark, str(data_dir))))
        for data_dir in (corpus, tmp_path)
    )
    assert scores == scores_after_flip
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )


def test_urls_without_matching_rule_are_blocked_only_on_spam_hosts(spark):
    verdicts_df = queries.url_verdicts(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    hosts = rows_of(
        verdicts_df.filter("rule IS NULL AND verdict = 'block'").select("host")
    )
    assert hosts and all(
        set(re.split(r"\W", host)) & set(queries.SPAM_WORDS) for (host,) in hosts
    )
