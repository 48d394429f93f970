"""Linear and logistic regression models, fitted with MLlib and scored with plain column expressions."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwick.functions.columns import named
from emberwick.models.storage import load_model, save_model
from emberwick.operators.metrics import scores_to_labels
from emberwick.workspace import create_small_df

Terms = Mapping[str, Column]

# Finite replacement for an infinite logit: the other probability underflows to 0, and differences never become NaN.
_SATURATED_LOGIT = 1000.0


def _build_design_matrix(df: DataFrame, terms: Terms, label: str) -> DataFrame:
    values = F.array(*[term.cast("double") for term in terms.values()])
    return df.select(
        array_to_vector(values).alias("features"),
        named(label).cast("double").alias("label"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per named term."""

    terms: Terms
    intercept: float
    coefficients: Sequence[float]

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the terms."""
        products = (
            term * float(weight)
            for term, weight in zip(self.terms.values(), self.coefficients, strict=True)
        )
        return sum(products, F.lit(self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the linear predictor as ``predicted``."""
        return df.withColumn("predicted", self.value())

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Save the coefficients, intercept, term names and any extra ``metadata`` to a new directory."""
        coefficients = np.array(self.coefficients)
        save_model(
            spark,
            path,
            [coefficients],
            terms=[*self.terms],
            intercept=self.intercept,
            **metadata
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, derived_terms: Terms | None = None
    ) -> "LinearModel":
        """Load a model written by :meth:`save`. Terms not in ``derived_terms`` resolve to columns of the same name."""
        return _stored(spark, path, derived_terms)[0]


def _stored(
    spark: SparkSession, path: str, derived_terms: Terms | None = None
) -> tuple[LinearModel, dict]:
    (coefficients,), metadata = load_model(spark, path)
    terms = {
        name: (derived_terms or {}).get(name, named(name))
        for name in metadata.pop("terms")
    }
    return LinearModel(terms, metadata.pop("intercept"), coefficients), metadata


def linear_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, using normal equations aggregated in a single pass."""
    terms = {name: named(name) for name in features}
    if df.isEmpty():
        return LinearModel(terms, 0.0, np.zeros(len(terms)))
    # The iteration settings only matter when collinear features force MLlib to solve iteratively.
    fitted = LinearRegression(solver="normal", tol=1e-14, maxIter=1000).fit(
        _build_design_matrix(df, terms, label)
    )
    return LinearModel(terms, fitted.intercept, fitted.coefficients.toArray())


@dataclass(frozen=True)
class LinearClassifier:
    """A linear probability model: a least-squares fit of a 0/1 label with a decision threshold."""

    model: LinearModel
    threshold: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the unclipped ``score``, and ``predicted``, which is 1 when the score is at or above the threshold."""
        scored_df = df.withColumn("score", self.model.value())
        return scores_to_labels(
            scored_df, "score", threshold=self.threshold, strict=False
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its threshold to a new directory."""
        self.model.save(spark, path, threshold=self.threshold)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearClassifier":
        """Load a classifier written by :meth:`save`."""
        model, metadata = _stored(spark, path)
        return cls(model, **metadata)


def linear_probability(
    df: DataFrame, features: Sequence[str], label: str, threshold: float = 0.5
) -> LinearClassifier:
    """Fit a linear probability model by least squares on a 0/1 label."""
    return LinearClassifier(linear_regression(df, features, label), threshold)


@dataclass(frozen=True)
class Logit:
    """An unregularized logistic regression model. The first entry of ``std_errors`` is for the intercept."""

    model: LinearModel
    std_errors: Sequence[float | None]
    deviance: float

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1."""
        return df.withColumn("probability", 1 / (1 + F.exp(-self.model.value())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, its standard errors and its deviance to a new directory."""
        self.model.save(spark, path, std_errors=self.std_errors, deviance=self.deviance)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, derived_terms: Terms | None = None
    ) -> "Logit":
        """Load a model written by :meth:`save`, resolving terms as in :meth:`LinearModel.load`."""
        model, metadata = _stored(spark, path, derived_terms)
        return cls(model, **metadata)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, z-value and two-sided p-value, with model deviance and AIC."""
        names = ["intercept", *self.model.terms]
        estimates = [self.model.intercept, *self.model.coefficients]
        rows = []
        for name, estimate, std_error in zip(
            names, estimates, self.std_errors, strict=True
        ):
            z = estimate / std_error if std_error else None
            p = math.erfc(abs(z) / math.sqrt(2)) if std_error else None
            rows.append(
                (
                    name,
                    estimate,
                    std_error,
                    z,
                    p,
                    self.deviance,
                    self.deviance + 2 * len(names),
                )
            )
        return create_small_df(
            spark,
            rows,
            "term string, estimate double, std_error double, z_value double, p_value double, "
            "deviance double, aic double",
        )


def fit_binomial_glm(df: DataFrame, terms: Terms, label: str) -> Logit:
    """Fit a binomial GLM to a 0/1 label by maximum likelihood. Standard errors are ``None`` if terms are collinear."""
    null_std_errors = [None] * (len(terms) + 1)
    design_df = _build_design_matrix(df, terms, label).persist()
    try:
        if not design_df.count():
            return Logit(
                LinearModel(terms, 0.0, np.zeros(len(terms))), null_std_errors, 0.0
            )
        fitted = GeneralizedLinearRegression(family="binomial", link="logit").fit(
            design_df
        )
        try:
            *slope_errors, intercept_error = fitted.summary.coefficientStandardErrors
            std_errors = [intercept_error, *slope_errors]
        except UnsupportedOperationException:
            std_errors = null_std_errors
        model = LinearModel(terms, fitted.intercept, fitted.coefficients.toArray())
        return Logit(model, std_errors, fitted.summary.deviance)
    finally:
        design_df.unpersist()


@dataclass(frozen=True)
class SoftmaxModel:
    """A regularized logistic regression model on a feature array. If unfitted, it predicts uniform probabilities."""

    features: str
    classes: int
    fitted: LogisticRegressionModel | None
    train_rows: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array of class probabilities from class 0 to the highest seen in training."""
        if self.fitted is None:
            return df.withColumn(
                "probabilities", F.lit([1 / self.classes] * self.classes)
            )
        scored_df = self.fitted.transform(
            df.withColumn("_vector", array_to_vector(named(self.features)))
        )
        return scored_df.select(
            *map(named, df.columns),
            vector_to_array("probability").alias("probabilities")
        )

    def layer(self) -> list[np.ndarray]:
        """Return the kernel (one column per class) and bias of the equivalent softmax layer."""
        if self.fitted is None:
            return [np.zeros((0, self.classes)), np.zeros(self.classes)]
        kernel = self.fitted.coefficientMatrix.toArray().T
        bias = self.fitted.interceptVector.toArray()
        if len(bias) == 1:
            # A binomial model only stores the log odds of class 1.
            kernel = np.pad(kernel, ((0, 0), (1, 0)))
            bias = np.pad(bias, (1, 0))
        num_unseen = self.classes - len(bias)
        bias = np.pad(bias, (0, num_unseen), constant_values=-np.inf)
        return [
            np.pad(kernel, ((0, 0), (0, num_unseen))),
            np.nan_to_num(bias, posinf=_SATURATED_LOGIT, neginf=-_SATURATED_LOGIT),
        ]

    def losses(self) -> list[float]:
        """Return the objective (mean cross-entropy plus regularization) before training and after each iteration."""
        return [] if self.fitted is None else list(self.fitted.summary.objectiveHistory)


def fit_logistic_regression(
    df: DataFrame,
    features: str,
    label: str,
    classes: int = 2,
    inverse_reg_strength: float = 1.0,
    standardize: bool = False,
    tolerance: float = 1e-4,
) -> SoftmaxModel:
    """Fit an L2-regularized logistic regression on an array column, with labels from 0 to ``classes - 1``.

    Minimizes ``inverse_reg_strength`` times the summed cross-entropy plus half the sum of squared weights. The
    intercept is not regularized. Weights are penalized on the original feature scale unless ``standardize`` is set.
    """
    num_rows = df.count()
    if not num_rows:
        return SoftmaxModel(features, classes, None)
    # MLlib averages the loss, so divide the regularization parameter by the row count.
    estimator = LogisticRegression(
        featuresCol="_vector",
        regParam=1 / (inverse_reg_strength * num_rows),
        standardization=standardize,
        tol=tolerance,
    )
    train_df = df.select(
        array_to_vector(named(features)).alias("_vector"), named(label).alias("label")
    )
    return SoftmaxModel(features, classes, estimator.fit(train_df), num_rows)
