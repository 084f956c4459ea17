"""Compute model evaluation metrics and store them alongside the predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.operators.conform import create_literal_df
from assayloom.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)

QUALITY_SCHEMA = "measure string, model double, baseline double"


def report_quality(
    predictions: StoredTable,
    metric: str,
    model_score: float | None,
    baseline_score: float | None,
) -> None:
    """Log the model and baseline scores, and write them to the ``<predictions>_quality`` table."""
    logger.info(
        "%s of %s: %s, against a baseline of %s",
        metric,
        predictions.path,
        model_score,
        baseline_score,
    )
    metric_row = {"measure": metric, "model": model_score, "baseline": baseline_score}
    report = create_literal_df(predictions.spark, [metric_row], QUALITY_SCHEMA)
    StoredTable(predictions.spark, f"{predictions.path}_quality").replace(report)


def compute_mean_absolute_errors(
    df: DataFrame, actual_col: str, *prediction_cols: str
) -> tuple[float | None, ...]:
    """Return the mean absolute error of each prediction column. Each value is None if there are no rows."""
    return tuple(
        df.agg(
            *(F.avg(F.abs(F.col(name) - F.col(actual_col))) for name in prediction_cols)
        ).first()
    )
