"""Freight cost estimation from item weight, volume, price and seller state."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from quayside.endpoints import ORDER_ITEMS, PRODUCTS, SELLERS
from quayside.models.registry import report_quality, save_model
from quayside.sources.dataset import Dataset
from quayside.workspace import materialize, new_scratch_path

TRAIN_BEFORE = date(2025, 4, 1)

# Log transforms keep outliers from dominating the fit; squared and interaction terms capture upward curvature.
_MEASURES = {
    "weight": "double(product_weight_g)",
    "volume": "double(product_length_cm) * double(product_height_cm) * double(product_width_cm)",
    "worth": "double(price)",
}
_FEATURES = {
    **{f"log_{name}": f"coalesce({name}, 0)" for name in _MEASURES},
    **{f"lacks_{name}": f"double({name} IS NULL)" for name in _MEASURES},
    "weight_squared": "coalesce(weight * weight, 0)",
    "volume_squared": "coalesce(volume * volume, 0)",
    "weight_by_volume": "coalesce(weight * volume, 0)",
    "lone_measure": "if(weight IS NULL OR volume IS NULL, coalesce(weight, volume, 0), 0)",
    "origin": "seller_state",
}


def with_freight_features(
    items: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add the feature columns. Items with no matching product or seller are kept, with those features missing."""
    log_exprs = [
        f"if({sql} > 0, log1p({sql}), NULL) AS {name}"
        for name, sql in _MEASURES.items()
    ]
    return (
        items.join(products.select(*PRODUCTS.data_columns), "product_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .selectExpr("*", *log_exprs)
        .selectExpr(
            *items.columns, *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
    )


def train_freight_model(
    train_df: DataFrame, max_freight: float | None
) -> PipelineModel:
    """Fit a least-squares regression on log freight in one pass. Estimates are clipped to [0, ``max_freight``].

    If ``max_freight`` is None, meaning there are no training rows, the model always predicts 0.
    """
    if max_freight is None:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, 0D AS estimated_freight FROM __THIS__"
                )
            ]
        )
    estimate = f"greatest(0D, least(expm1(prediction), {max_freight!r}D))"
    stages = [
        FeatureHasher(inputCols=list(_FEATURES), outputCol="features", numFeatures=256),
        LinearRegression(solver="normal", regParam=1e-6),
        SQLTransformer(
            statement=f"SELECT *, {estimate} AS estimated_freight FROM __THIS__"
        ),
    ]
    return Pipeline(stages=stages).fit(
        train_df.selectExpr(*_FEATURES, "log1p(freight_value) AS label")
    )


def estimate_freight(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
) -> DataFrame:
    """Train on items with positive freight before ``train_before`` and estimate freight for all other items.

    The estimates can be used to impute missing values and detect outliers. The mean absolute error is reported
    alongside that of a baseline that always predicts the training median.
    """
    dataset = Dataset(spark, data_dir)
    items = dataset.staged(ORDER_ITEMS).selectExpr(
        *ORDER_ITEMS.keys,
        "product_id",
        "seller_id",
        "price",
        "double(freight_value) AS freight_value",
        f"(freight_value > 0 AND shipping_limit_date < TIMESTAMP_NTZ'{train_before}') IS TRUE AS is_training",
    )
    items = materialize(
        with_freight_features(items, dataset.staged(PRODUCTS), dataset.staged(SELLERS)),
        "freight-features",
    )
    train_df = items.filter("is_training")
    max_freight, median = train_df.selectExpr(
        "max(freight_value)", "percentile_approx(freight_value, 0.5)"
    ).first()
    model_path = save_model(
        train_freight_model(train_df, max_freight),
        output or new_scratch_path(spark, "freight-model"),
    )

    estimates = PipelineModel.load(model_path).transform(
        items.filter("NOT is_training")
    )
    metrics = estimates.filter("freight_value > 0").selectExpr(
        "count(1) AS tested_rows",
        "avg(abs(estimated_freight - freight_value)) AS mean_absolute_error",
        f"avg(abs({median or 0.0!r}D - freight_value)) AS baseline_error",
    )
    report_quality(spark, model_path, metrics.first().asDict())
    return estimates.select(*ORDER_ITEMS.keys, "freight_value", "estimated_freight")
