"""Report model evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from careroster.operators.frames import inline_table
from careroster.sources.storage import StoredTable
from careroster.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def report_evaluation(
    spark: SparkSession,
    model_name: str,
    metrics: Mapping[str, float | None],
    output_dir: str | None,
) -> None:
    """Log a model's metrics and append them as one row to `<output>/evaluations/<model>`."""
    logger.info("%s on held-out data: %s", model_name, metrics)
    metrics_df = inline_table(
        spark, [dict(metrics)], ", ".join(f"{name} double" for name in metrics)
    )
    folder = f"{resolve_output_folder(spark, model_name, output_dir)}/evaluations/{model_name}"
    StoredTable(spark, folder).write(metrics_df, "held-out")
