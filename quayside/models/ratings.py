"""Low rating prediction from customer comments."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import FEEDBACK
from quayside.functions.sql import let
from quayside.models.registry import report_quality, save_model
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize, new_scratch_path

TRAIN_BEFORE = date(2025, 4, 1)

# Unigrams (words and symbols such as emoji), plus bigrams to capture negation.
_TERMS = let(
    "words",
    r"regexp_extract_all(lower(upper(comments)), r'[\p{L}\p{M}\p{N}]+|\p{So}', 0)",
    "concat(words, transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1))))",
)


def train_rating_model(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes in one pass to predict ``is_low`` from the hashed terms of ``comments``."""
    examples = train_df.selectExpr(f"{_TERMS} AS terms", "double(is_low) AS label")
    # One empty comment per label acts as a prior, so the model can be fitted even if a label is missing from the data.
    prior = train_df.sparkSession.sql(
        "SELECT CAST(array() AS ARRAY<STRING>), explode(array(0D, 1D))"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
    )
    return Pipeline(stages=[hashing_tf, NaiveBayes(smoothing=0.05)]).fit(
        examples.union(prior)
    )


def score_comments(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``low_probability``, predicted from ``comments`` only."""
    scored = PipelineModel.load(model_path).transform(
        df.selectExpr("*", f"{_TERMS} AS terms")
    )
    return scored.select(
        *df.columns, vector_to_array(scored.probability)[1].alias("low_probability")
    )


def predict_low_rating(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on rated comments before ``train_before`` and predict the probability of 1 or 2 stars for all others.

    The output includes feedback without a valid rating, for which ``is_low`` is null.
    """
    comments = (
        Dataset(spark, data_dir)
        .staged(FEEDBACK)
        .filter(r"comments RLIKE r'[^ \t\r\n]'")
        .selectExpr("*", "if(rating BETWEEN 1 AND 5, rating <= 2, NULL) AS is_low")
    )
    is_training = f"(is_low IS NOT NULL AND feedback_date < TIMESTAMP_NTZ'{train_before}') IS TRUE"
    model_path = save_model(
        train_rating_model(comments.filter(is_training)),
        output or new_scratch_path(spark, "rating-model"),
    )
    scored = score_comments(comments.filter(f"NOT {is_training}"), model_path)
    scored = materialize(
        scored.select("feedback_id", "is_low", "low_probability"), "scored-comments"
    )

    test_df = scored.filter("is_low IS NOT NULL").selectExpr(
        "double(is_low) AS label", "low_probability"
    )
    test_count = test_df.count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="low_probability").evaluate(
            test_df
        )
        if test_count
        else None
    )
    report_quality(
        spark, model_path, {"tested_rows": test_count, "area_under_roc": auc}
    )
    return scored
