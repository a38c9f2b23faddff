"""Shared training utilities: the host holdout split and persistence of models and metrics."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetweave.storage.versions import VersionedFolder

HELD_OUT_ONE_IN = 5

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Predictions, held-out evaluation metrics and the fitted model, if any."""

    predictions: DataFrame
    scores: Mapping[str, Any]
    model: PipelineModel | None = None

    def publish(self, path: str) -> DataFrame:
        """Save the model and metrics to ``path``, log the metrics and return the predictions."""
        with VersionedFolder(self.predictions.sparkSession, path).publish() as version:
            if self.model is not None:
                self.model.save(f"{version.path}/model")
            version.manifest.update(
                scores=dict(self.scores), has_model=self.model is not None
            )
        logger.info(
            "Held-out scores, saved in %s: %s",
            version.path,
            json.dumps(dict(self.scores)),
        )
        return self.predictions


def load_published_model(
    spark: SparkSession, path: str
) -> tuple[PipelineModel | None, dict[str, Any]]:
    """Load the most recently published model and metrics from ``path``."""
    versions = VersionedFolder(spark, path)
    version_path = versions.current_path()
    manifest = versions.manifest()
    model = (
        PipelineModel.load(f"{version_path}/model") if manifest["has_model"] else None
    )
    return model, manifest["scores"]


def reached_max_iterations(
    model_name: str, iterations: int, max_iterations: int
) -> bool:
    """Return whether training hit the iteration limit, logging a convergence warning if so."""
    if iterations >= max_iterations:
        logger.warning(
            "%s had not converged after %d iterations.", model_name, max_iterations
        )
    return iterations >= max_iterations


def is_held_out() -> Column:
    """Return a predicate for held-out hosts, whose labels are used only for evaluation."""
    return col("host_id") % HELD_OUT_ONE_IN == 0
