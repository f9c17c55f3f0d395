"""Product category prediction from numeric product attributes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import PRODUCTS
from quayside.functions.sql import array
from quayside.models.registry import report_quality, save_model
from quayside.sources.dataset import Dataset
from quayside.workspace import new_scratch_path

CATEGORY_COLUMN = "product_category_name"
MEASURE_COLUMNS = [
    field.column for field in PRODUCTS.fields if field.type.sql_type != "string"
]

# Deterministically hold out a quarter of the products as the test set.
IS_HELD_OUT = "left(md5(product_id), 1) IN ('0', '1', '2', '3')"

# Assign each measure to one coarse and one fine log-scale bin. Null measures produce no features.
_MEASURE_BINS = "array_compact({})".format(
    array(
        f"concat('{measure}/{bins_per_log_unit}/', floor({bins_per_log_unit} * log1p(double({measure}))))"
        for measure in MEASURE_COLUMNS
        for bins_per_log_unit in (1.5, 4)
    )
)


def train_category_model(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on the binned measures. With no training rows, the model always predicts null."""
    if train_df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, string(NULL) AS suggested_category FROM __THIS__"
                )
            ]
        )
    indexer = StringIndexer(inputCol=CATEGORY_COLUMN, outputCol="label").fit(train_df)
    stages = [
        HashingTF(inputCol="bands", outputCol="features", numFeatures=2**12),
        NaiveBayes(smoothing=0.02),
        IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(
        indexer.transform(
            train_df.selectExpr(CATEGORY_COLUMN, f"{_MEASURE_BINS} AS bands")
        )
    )


def suggest_categories(products: DataFrame, model_path: str) -> DataFrame:
    """Add ``suggested_category``, predicted from the measure columns only."""
    predictions = PipelineModel.load(model_path).transform(
        products.selectExpr("*", f"{_MEASURE_BINS} AS bands")
    )
    return predictions.select(*products.columns, "suggested_category")


def infer_product_category(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a category for uncategorised products and for the holdout set used to measure accuracy."""
    products = Dataset(spark, data_dir).staged(PRODUCTS)
    is_training = f"({CATEGORY_COLUMN} IS NOT NULL AND NOT {IS_HELD_OUT})"
    model_path = save_model(
        train_category_model(products.filter(is_training)),
        output or new_scratch_path(spark, "category-model"),
    )
    predictions = suggest_categories(products.filter(f"NOT {is_training}"), model_path)
    metrics = predictions.selectExpr(
        f"count({CATEGORY_COLUMN}) AS tested_rows",
        f"avg(double({CATEGORY_COLUMN} = suggested_category)) AS accuracy",
    )
    report_quality(spark, model_path, metrics.first().asDict())
    return predictions.select("product_id", CATEGORY_COLUMN, "suggested_category")
