"""Shared dashboard helpers. A dashboard is a set of named panels, each a small table of labelled metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, to_column
from assayloom.functions.text import folded
from assayloom.operators.combine import union_with_labels
from assayloom.operators.histogram import histogram
from assayloom.sources.exports import export


def build_count_panel(
    df: DataFrame, label: ColumnOrName, sublabel: ColumnOrName | None = None
) -> DataFrame:
    """Build a panel whose ``figure`` is the row count per label, including null labels."""
    labels = (
        {"label": label} if sublabel is None else {"label": label, "sublabel": sublabel}
    )
    group_cols = [
        to_column(column).cast("string").alias(name) for name, column in labels.items()
    ]
    return df.groupBy(*group_cols).agg(F.count("*").alias("figure"))


def build_non_null_count_panel(df: DataFrame, label: ColumnOrName) -> DataFrame:
    """Build a panel like ``build_count_panel``, excluding null labels."""
    return build_count_panel(df, label).dropna(subset=["label"])


def build_histogram_panel(df: DataFrame, column: ColumnOrName, bins: int) -> DataFrame:
    """Build a histogram panel, labelled by bin number."""
    return histogram(df, column, bins).select(
        F.col("bin").cast("string").alias("label"),
        F.col("count").alias("figure"),
        "bin_low",
        "bin_high",
    )


def build_backlog_panels(orders: DataFrame) -> dict[str, DataFrame]:
    """Build panels of order counts by status, and by status and priority."""
    return {
        "orders_by_status": build_count_panel(orders, folded("status")),
        "priority_mix": build_count_panel(orders, folded("status"), folded("priority")),
    }


def publish_board(
    output_dir: str | None,
    name: str,
    panels: Mapping[str, DataFrame],
    metric_col: str = "row_count",
    **metadata: object,
) -> DataFrame:
    """Export the panels to ``<name>.parquet``, partitioned by panel, and return them with values in ``metric_col``.

    All panels are overwritten atomically, so readers never see a partial refresh.
    """
    df = union_with_labels("panel", panels)
    columns = [
        col
        for col in ("panel", "label", "sublabel", "figure", "bin_low", "bin_high")
        if col in df.columns
    ]
    board_df = df.select(*columns).withColumnRenamed("figure", metric_col)
    return export(board_df, output_dir, name, "parquet", "panel", **metadata)
