"""Flagging rules and value distributions for common lab tests, matched by keywords in the test name.

The thresholds are for demos and test environments. They are not medical guidance.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayloom.functions.columns import ColumnOrName, to_column, first_matching_label


@dataclass(frozen=True)
class GaussianDistribution:
    """Gaussian values, clamped to a range and formatted with a fixed number of decimal places."""

    mean: float
    deviation: float
    low: float
    high: float
    decimals: int
    absolute: bool = False

    def at(self, z_score: Column) -> Column:
        value = z_score * self.deviation + self.mean
        if self.absolute:
            value = F.abs(value)
        clamped = F.least(F.greatest(value, F.lit(self.low)), F.lit(self.high))
        return clamped.cast(f"decimal(10,{self.decimals})").cast("string")


@dataclass(frozen=True)
class BinaryDistribution:
    """Distribution of a qualitative test whose result is Negative or Positive."""

    negative_share: float

    def at(self, z_score: Column) -> Column:
        return first_matching_label(
            {"Negative": z_score < NormalDist().inv_cdf(self.negative_share)},
            "Positive",
        )


@dataclass(frozen=True)
class Analyte:
    """A group of related lab tests. A numeric result that is neither ``normal`` nor ``abnormal`` is critical."""

    words: tuple[str, ...]
    values: GaussianDistribution | BinaryDistribution
    normal: Callable[[Column], Column] | None = None
    abnormal: Callable[[Column], Column] | None = None
    needs_all_words: bool = False

    def matches(self, lower_name: Column) -> Column:
        return reduce(
            and_ if self.needs_all_words else or_,
            (lower_name.contains(word) for word in self.words),
        )

    def flag(self, text: Column, number: Column) -> Column:
        if isinstance(self.values, BinaryDistribution):
            return first_matching_label(
                {"normal": text == "Negative", "abnormal": text.isNotNull()}
            )
        if self.normal is None or self.abnormal is None:
            return F.lit("normal")
        return first_matching_label(
            {
                "normal": self.normal(number),
                "abnormal": self.abnormal(number),
                "critical": number.isNotNull(),
            }
        )


# Name keywords, value distribution, normal range and abnormal range. The first match wins.
ANALYTES = (
    Analyte(
        ("glucose",),
        GaussianDistribution(95, 12, 50, 240, 0),
        lambda v: v.between(70, 99),
        lambda v: v <= 180,
    ),
    Analyte(
        ("a1c",),
        GaussianDistribution(5.6, 0.7, 4, 14, 1),
        lambda v: v < 5.7,
        lambda v: v < 10,
    ),
    Analyte(
        ("ldl",),
        GaussianDistribution(110, 30, 30, 300, 0),
        lambda v: v < 100,
        lambda v: v < 190,
    ),
    Analyte(
        ("hdl",),
        GaussianDistribution(55, 12, 15, 120, 0),
        lambda v: v >= 40,
        lambda v: v >= 25,
    ),
    Analyte(
        ("trig",),
        GaussianDistribution(140, 60, 30, 800, 0),
        lambda v: v < 150,
        lambda v: v < 500,
    ),
    Analyte(
        ("cholesterol", "total"),
        GaussianDistribution(190, 35, 80, 400, 0),
        lambda v: v < 200,
        lambda v: v < 300,
        needs_all_words=True,
    ),
    Analyte(
        ("creatinine",),
        GaussianDistribution(1.0, 0.25, 0.3, 6, 2),
        lambda v: v.between(0.6, 1.3),
        lambda v: v < 3,
    ),
    Analyte(
        ("bun",),
        GaussianDistribution(14, 6, 3, 120, 0),
        lambda v: v.between(7, 20),
        lambda v: v < 60,
    ),
    Analyte(
        ("wbc",),
        GaussianDistribution(7, 1.8, 0.5, 40, 1),
        lambda v: v.between(4, 11),
        lambda v: v < 25,
    ),
    Analyte(
        ("hemoglobin", "hgb"),
        GaussianDistribution(14, 1.8, 4, 22, 1),
        lambda v: v.between(12, 17.5),
        lambda v: v < 20,
    ),
    Analyte(
        ("protein", "urine"),
        GaussianDistribution(10, 20, 0, 400, 0, absolute=True),
        lambda v: v < 15,
        lambda v: v < 200,
        needs_all_words=True,
    ),
    Analyte(("covid", "flu", "rapid"), BinaryDistribution(negative_share=0.85)),
)
DEFAULT_ANALYTE = Analyte((), GaussianDistribution(50, 15, 0, 999, 1))


def match_rule_number(test_name: ColumnOrName) -> Column:
    """Return the 1-based index of the first rule matching the test name, or ``len(ANALYTES) + 1`` if none match."""
    lower_name = F.lower(test_name)
    matches = (
        F.when(analyte.matches(lower_name), index)
        for index, analyte in enumerate(ANALYTES, start=1)
    )
    return F.coalesce(*matches, F.lit(len(ANALYTES) + 1))


def rule_flag(
    rule_no: ColumnOrName, text: ColumnOrName, number: ColumnOrName
) -> Column:
    """Return the flag that a rule assigns to a result, given its string and numeric values."""
    text, number = to_column(text), to_column(number)
    return _dispatch_by_rule(rule_no, lambda analyte: analyte.flag(text, number))


def generate_test_value(rule_no: ColumnOrName, z_score: ColumnOrName) -> Column:
    """Generate a plausible result string for the given rule. ``z_score`` is a standard normal sample."""
    return _dispatch_by_rule(
        rule_no, lambda analyte: analyte.values.at(to_column(z_score))
    )


def _dispatch_by_rule(
    rule_no: ColumnOrName, build_expr: Callable[[Analyte], Column]
) -> Column:
    rule_no = to_column(rule_no)
    case_expr = F.when(rule_no > len(ANALYTES), build_expr(DEFAULT_ANALYTE))
    for index, analyte in enumerate(ANALYTES, start=1):
        case_expr = case_expr.when(rule_no == index, build_expr(analyte))
    return case_expr
