"""Save evaluation metrics alongside a model."""

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from cashloom.sources.filesystem import Folder

_LOG = logging.getLogger(__name__)


def publish_metrics(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, Any]
) -> None:
    """Log the figures and write them to ``quality.json`` in the model's folder."""
    Folder(spark, model_dir).publish_text("quality.json", json.dumps(metrics, indent=1))
    _LOG.info("quality of the model in %s: %s", model_dir, metrics)
