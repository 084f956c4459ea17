"""Score invoices by their risk of non-payment.

Uses logistic regression on features available when an invoice is created: the invoice total and the
patient's age, admission status and payment history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayloom.functions.text import blank_to_null, folded
from assayloom.functions.times import DAYS_PER_YEAR, time_literal
from assayloom.operators.combine import union_by_name
from assayloom.operators.dedupe import get_latest_records
from assayloom.operators.lookup import lookup
from assayloom.plans.forecasts.reporting import report_quality
from assayloom.plans.model.cleaning import typed_invoices, typed_patients
from assayloom.sources.listings import Source, read_listings
from assayloom.sources.scratch import resolve_output_folder, stage
from assayloom.sources.stored_table import StoredTable, output_table

# Pseudo-count, in invoices, that shrinks a patient's unpaid rate toward the overall rate.
HISTORY_SMOOTHING = 5
REGULARIZATION = 0.01
MAX_AGE = 110
BASELINE_AUC = 0.5


@dataclass(frozen=True)
class UnpaidRiskModel:
    """Patient features, the overall unpaid rate, and a logistic regression if the training data has both classes."""

    patients: DataFrame
    unpaid_share: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, train_df: DataFrame, profiles: DataFrame) -> UnpaidRiskModel:
        """Fit the model on labelled invoices and patient profiles."""
        invoice_count, unpaid_count = train_df.agg(
            F.count("*"), F.count_if("unpaid")
        ).first()
        unpaid_share = (unpaid_count + 1) / (invoice_count + 2)
        patients = stage(_build_patient_features(train_df, profiles))
        if unpaid_count in (0, invoice_count):
            return cls(patients, unpaid_share, None)
        # Leave-one-out encoding: exclude each invoice from its patient's history to avoid target leakage.
        examples = _join_patient_features(train_df, patients).withColumns(
            {
                "billed": F.col("billed") - 1,
                "left_unpaid": F.col("left_unpaid") - F.col("unpaid").cast("int"),
            }
        )
        examples = examples.select(
            _build_feature_vector(unpaid_share),
            F.col("unpaid").cast("double").alias("label"),
        )
        return cls(
            patients,
            unpaid_share,
            LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(examples),
        )

    def save(self, path: str) -> None:
        """Save the model, atomically replacing any existing model at ``path``."""
        folder = f"regression-{uuid4().hex}" if self.regression else None
        if self.regression:
            self.regression.save(f"{path}/{folder}")
        table = StoredTable(self.patients.sparkSession, path)
        table.replace(self.patients, unpaid_share=self.unpaid_share, regression=folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UnpaidRiskModel:
        """Load the model most recently saved at ``path``."""
        table = StoredTable(spark, path)
        patients = table.read()
        folder = table.marks["regression"]
        return cls(
            patients,
            table.marks["unpaid_share"],
            folder and LogisticRegressionModel.load(f"{path}/{folder}"),
        )

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add a ``risk`` score between 0 and 1, based only on ``total``, ``created_at`` and ``patient_key``."""
        if self.regression is None:
            return invoices.withColumn("risk", F.lit(self.unpaid_share))
        features_df = _join_patient_features(invoices, self.patients).select(
            *invoices.columns, _build_feature_vector(self.unpaid_share)
        )
        risk = vector_to_array(F.col("probability"))[1]
        return self.regression.transform(features_df).select(
            *invoices.columns, risk.alias("risk")
        )


def predict_unpaid_invoices(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    train_before: date = date(2026, 1, 1),
    score_before: date = date(2026, 6, 1),
) -> DataFrame:
    """Train on invoices created before ``train_before`` and score those created from then until ``score_before``.

    The model is saved as ``unpaid_model``. ROC AUC is reported against a random baseline.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    invoices, profiles = read_listings(spark, source, "invoices", "patients")
    labelled = stage(label_invoices(invoices))
    is_train, before_score_cutoff = (
        F.col("created_at") < time_literal(day) for day in (train_before, score_before)
    )

    model_path = f"{output_dir}/unpaid_model"
    UnpaidRiskModel.fit(labelled.filter(is_train), profiles).save(model_path)
    scored = UnpaidRiskModel.load(spark, model_path).score(
        labelled.filter(~is_train & before_score_cutoff)
    )
    risks = output_table(spark, output_dir, "unpaid_risks").replace(
        scored.select("invoice_id", "unpaid", "risk")
    )
    report_quality(
        risks, "area under the ROC curve", _area_under_roc(risks.read()), BASELINE_AUC
    )
    return risks.read()


def label_invoices(invoices: DataFrame) -> DataFrame:
    """Return the latest record for each invoice, labelled ``unpaid`` unless its status is paid.

    Invoices without a creation timestamp or status are dropped.
    """
    return (
        get_latest_records(typed_invoices(invoices), "invoice_id")
        .withColumn("unpaid", blank_to_null(folded("status")) != "paid")
        .select("invoice_id", "patient_key", "total", "created_at", "unpaid")
        .dropna(subset=["created_at", "unpaid"])
    )


def _build_patient_features(train_df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate profiles and invoices into one feature row per patient."""
    inpatient = (
        (folded("current_status") == "inpatient").cast("double").alias("inpatient")
    )
    feature_sources = [
        typed_patients(profiles).select("patient_key", "date_of_birth", inpatient),
        train_df.select("patient_key", "unpaid"),
    ]
    return (
        union_by_name(feature_sources)
        .filter(F.col("patient_key").isNotNull())
        .groupBy("patient_key")
        .agg(
            F.min("date_of_birth").alias("date_of_birth"),
            F.avg("inpatient").alias("inpatient"),
            F.count("unpaid").alias("billed"),
            F.count_if("unpaid").alias("left_unpaid"),
        )
    )


def _join_patient_features(invoices: DataFrame, patients: DataFrame) -> DataFrame:
    return lookup(invoices, {"patient_key": patients}, spread_by=["invoice_id"])


def _build_feature_vector(unpaid_share: float) -> Column:
    """Build a vector of feature values with nulls imputed as 0, followed by their missing-value indicators."""
    age = F.datediff(F.col("created_at").cast("date"), "date_of_birth") / DAYS_PER_YEAR
    features = [
        F.when(F.col("total") > 0, F.log1p("total")),
        F.when(age.between(0, MAX_AGE), age),
        F.col("inpatient"),
        (F.col("left_unpaid") - unpaid_share * F.col("billed"))
        / (F.col("billed") + HISTORY_SMOOTHING),
    ]
    imputed_values = [F.coalesce(feature, F.lit(0.0)) for feature in features]
    missing_indicators = [feature.isNull().cast("double") for feature in features]
    return array_to_vector(F.array(*imputed_values, *missing_indicators)).alias(
        "features"
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC, or None if either class is missing."""
    if not predictions.agg(F.min("unpaid") != F.max("unpaid")).first()[0]:
        return None
    labelled = predictions.select("risk", F.col("unpaid").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
