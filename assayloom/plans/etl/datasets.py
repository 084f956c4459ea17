"""Dataset definitions and target tables for the curated load."""

from __future__ import annotations

from dataclasses import dataclass

from assayloom.functions.numbers import MONEY


@dataclass(frozen=True)
class Dataset:
    """A curated dataset. ``fields`` are stored as strings, except those in ``amounts``, which must be numeric."""

    name: str
    fields: tuple[str, ...]
    amounts: tuple[str, ...] = ()

    @property
    def table_name(self) -> str:
        return f"{self.name}_curated"

    @property
    def schema(self) -> str:
        columns = (
            f"{name} {MONEY if name in self.amounts else 'string'}"
            for name in self.fields
        )
        return f"id string, {', '.join(columns)}"


DATASETS = {
    dataset.name: dataset
    for dataset in (
        Dataset(
            "orders",
            (
                "patient_id",
                "doctor_id",
                "test_type",
                "status",
                "performed_by_name",
                "created_at",
                "updated_at",
            ),
        ),
        Dataset(
            "invoices",
            ("order_id", "amount", "status", "created_at", "updated_at"),
            amounts=("amount",),
        ),
        Dataset(
            "results",
            (
                "order_id",
                "result_value",
                "result_status",
                "critical_flag",
                "performed_by_name",
                "created_at",
                "updated_at",
            ),
        ),
    )
}
