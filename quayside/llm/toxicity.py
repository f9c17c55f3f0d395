"""Toxicity scoring based on maximum-scoring segments.

Each token is scored by its log-odds of coming from a toxic rather than a clean document, under Dirichlet priors
(Monroe, Colaresi and Quinn, 2008). A linear scan finds all maximal segments of those scores (Ruzzo and Tompa, 1999).
In clean text, segment scores follow an extreme value distribution (Karlin and Altschul, 1990), which gives the
significance of a passage relative to its document's length. This detects a short insult in a long text without
flagging documents just for being long.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.frames import repartition_if_small, text, with_derived_columns
from quayside.llm.lexicon import NUM_FOLDS, Lexicon, fit_lexicons
from quayside.llm.scratch import Scratch
from quayside.llm.segments import Segment, scan_texts

MAX_TRAINING_ROWS = 30_000
SIGNIFICANCE = 0.05

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_SCORE_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})
_SCORE_SCHEMA = "score DOUBLE, passages ARRAY<STRUCT<start: BIGINT, end: BIGINT, log_odds: DOUBLE, p_value: DOUBLE>>"


class ExtremeValueDistribution(NamedTuple):
    """Null model: a clean text of n tokens has on average ``rate * n * exp(-decay * s)`` segments with score >= s."""

    rate: float
    decay: float

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log of the expected number of segments scoring at least ``score`` (the E-value)."""
        return self.decay * score - math.log(self.rate * num_tokens)

    def p_value(self, score: float, num_tokens: int) -> float:
        """Return the Gumbel probability that the best segment of a clean text scores at least ``score``."""
        return -math.expm1(-math.exp(-self.surprise(score, num_tokens)))

    def evidence(self, scores: list[float], num_tokens: int) -> float:
        """Return ``log1p`` of the total ``surprise`` of the segments with an E-value below 1."""
        return math.log1p(
            sum(max(self.surprise(score, num_tokens), 0.0) for score in scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the null distribution of segment scores, and a logistic mapping from evidence to probability."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def judge(
        self, num_tokens: int, segments: list[Segment], significance: float
    ) -> dict:
        evidence = self.law.evidence(
            [segment.score for segment in segments], num_tokens
        )
        passages = [
            (*segment, self.law.p_value(segment.score, num_tokens))
            for segment in segments
        ]
        return {
            "score": 0.5
            + 0.5 * math.tanh((self.intercept + self.slope * evidence) / 2),
            "passages": [
                passage for passage in passages if passage[-1] <= significance
            ],
        }


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on the ``text`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_rows`` labels are sampled, by a hash of their id. Label rows containing nulls are dropped, and
    conflicting labels resolve to toxic. Identical texts are deduplicated. Both calibration steps use out-of-fold
    segments, found with a lexicon fitted without that text. With no toxic examples, the model flags nothing.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = (
        documents.select("doc_id", text().alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    with Scratch(documents.sparkSession, "toxicity") as scratch:
        examples = scratch.step(examples)
        lexicon, fold_lexicons = fit_lexicons(examples)
        scanned = _scan_out_of_fold(examples, fold_lexicons)

    # A pseudo-observation of score 1 smooths the estimate towards the theoretical decay for exact log-odds.
    clean_rows = [row for row in scanned if not row.toxic]
    scores = [1.0, *(score for row in clean_rows for score in row.scores)]
    null_dist = ExtremeValueDistribution(
        len(scores) / (1 + sum(row.tokens for row in clean_rows)),
        len(scores) / math.fsum(scores),
    )
    points = np.array(
        sorted(
            (null_dist.evidence(row.scores, row.tokens), row.toxic) for row in scanned
        )
    ).reshape(-1, 2)
    return ToxicityModel(lexicon, null_dist, *_fit_logistic(*points.T))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add ``score`` (toxicity probability), ``predicted`` (1 if the score is >= 0.5) and the significant ``passages``.

    Each passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. Scoring uses the full
    ``text`` and no other column, so identical texts get the same score. An empty text gets the same score as any
    other text with no toxic terms.
    """

    @F.arrow_udf(_SCORE_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                model.judge(*scan, significance)
                for scan in scan_texts(texts, model.lexicon)
            ],
            _SCORE_TYPE,
        )

    def build_columns(result: Column) -> dict[str, Column]:
        score = result["score"]
        return {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "passages": result["passages"],
        }

    return with_derived_columns(
        repartition_if_small(documents), score_texts(text()), build_columns
    )


def _scan_out_of_fold(examples: DataFrame, fold_lexicons: list[Lexicon]) -> list:
    """Collect each training text's label, ``tokens`` and segment ``scores``, using its out-of-fold lexicon."""

    def scan_folds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(fold_lexicons):
                fold_rows = batch.filter(pa.array(batch["fold"].to_numpy() == fold))
                scans = list(scan_texts(fold_rows["text"], lexicon))
                scores = [
                    [segment.score for segment in segments] for _, segments in scans
                ]
                yield pa.record_batch(
                    {
                        "toxic": fold_rows["toxic"],
                        "tokens": pa.array(
                            [num_tokens for num_tokens, _ in scans], pa.int64()
                        ),
                        "scores": pa.array(scores, pa.list_(pa.float64())),
                    }
                )

    return examples.mapInArrow(
        scan_folds, "toxic BOOLEAN, tokens BIGINT, scores ARRAY<DOUBLE>"
    ).collect()


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope of a logistic regression with Newton's method.

    A weak prior keeps both finite and favours the clean class when there is little data.
    """
    features = np.column_stack([np.ones(len(evidence)), evidence])
    prior = np.array([-1.0, 0.0])
    reg_param = 0.1
    weights = prior.copy()
    for _ in range(100):
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (labels - probs) - reg_param * (weights - prior)
        step = np.linalg.solve(
            (features.T * (probs * (1 - probs))) @ features + reg_param * np.eye(2),
            gradient,
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
