"""Persistence for trained models and their evaluation metrics."""

import json
import logging
from datetime import datetime, timezone
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from quayside.files import Location

logger = logging.getLogger(__name__)


def save_model(model: PipelineModel, base_path: str) -> str:
    """Save the model to a new timestamped directory and return its path. Earlier versions are kept."""
    model_path = f"{base_path.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    model.save(model_path)
    return model_path


def report_quality(
    spark: SparkSession, model_path: str, metrics: dict[str, Any]
) -> None:
    """Log the evaluation metrics and write them to ``quality.json`` in the model directory."""
    logger.info("%s: %s", model_path, metrics)
    Location(spark, f"{model_path}/quality.json").create_atomically(json.dumps(metrics))
