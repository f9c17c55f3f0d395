"""Small test corpora. All texts, pages and addresses here are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

# Column names that the operators use internally. Input columns with these names must pass through unchanged.
CLASHING_COLUMNS = "scope digest anchor count node row size draw key shape first _value _match _class _id others".split()


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a text of random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'é', 'ß', '語'])}{rng.randrange(vocabulary)}"
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_COLUMNS))


def assert_clashing_columns_kept(rows):
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, source]) rows, with clashing columns and up to three partitions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def make_repetitive_corpus():
    """Build a corpus of exact and near duplicates, shared passages, periodic texts, a very long text and edge cases."""
    passage = generate_text("passage", 120)
    base = generate_text("base", 400)
    repeated_passage = generate_text("twice", 90)
    texts = [generate_text(seed, 150) for seed in range(10)]
    texts += [
        f"{generate_text(-seed, 40 + seed)}\n{passage}\t {generate_text(seed + 100, 70)}"
        for seed in range(1, 25)
    ]
    texts += (
        [base] * 4
        + [replace_random_words(base, seed, 2) for seed in range(8)]
        + [base.replace(" ", " \r\n")]
    )
    texts += [
        f"{repeated_passage} {generate_text('between', 30)} {repeated_passage}",
        "a" * 401,
        "ab" * 3000,
        "la " * 700,
        "la " * 14,
        "\0" * 900,
    ]
    texts += [generate_text(seed, 300, vocabulary=1) for seed in range(3)]
    texts += [f"{generate_text('long', 60_000)} {passage[5:]}", "x", "", " \n", None]
    ids = random.Random(1).sample(range(-20, 200), len(texts))
    duplicate_row = (500, generate_text("repeated", 100))
    return [
        *zip(ids, texts),
        duplicate_row,
        duplicate_row,
        (501, generate_text("one", 99)),
        (501, base),
        (None, base),
        (None, None),
    ]
