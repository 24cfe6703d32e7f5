"""Model registry: versioned storage for fitted models and their test metrics."""

import logging
import uuid
from typing import TypeVar

from pyspark.ml import Model

from macrotide.operators.rows import create_small_df
from macrotide.storage.warehouse import MART, TableSpec, Warehouse

logger = logging.getLogger(__name__)

MODEL_SCORES = TableSpec(
    MART,
    "model_scores",
    "model_name string, metric string, test_rows bigint, score double, baseline double, scored_at timestamp_ntz",
)

FittedModel = TypeVar("FittedModel", bound=Model)


def new_version_path(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique path for a new model version under ``models/<model_name>``."""
    return f"{warehouse.location}/models/{model_name}/{warehouse.clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_and_load(
    warehouse: Warehouse, model_name: str, model: FittedModel
) -> FittedModel:
    """Save ``model`` as a new version and reload it, so that scoring uses the persisted model."""
    path = new_version_path(warehouse, model_name)
    model.save(path)
    return type(model).load(path)


def report_score(
    warehouse: Warehouse,
    model_name: str,
    metric: str,
    test_rows: int,
    score: float | None,
    baseline: float | None,
) -> None:
    """Log a model's test score and baseline score, and append both to ``MODEL_SCORES``."""
    logger.info(
        "%s: %s is %s against a baseline of %s on %d rows",
        model_name,
        metric,
        score,
        baseline,
        test_rows,
    )
    row = (model_name, metric, test_rows, score, baseline, warehouse.clock())
    warehouse.table(MODEL_SCORES).append(
        create_small_df(warehouse.spark, [row], MODEL_SCORES.schema)
    )
