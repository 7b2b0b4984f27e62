"""Outcome models trained with Spark MLlib on standardised features.

Training is distributed (MLlib aggregates gradients across partitions); only the
per-feature means and standard deviations and the fitted coefficients, a few
numbers per feature, ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.numeric import col


@dataclass(frozen=True)
class Standardiser:
    """Training mean and population standard deviation of each feature; a feature
    with zero spread is centred but not scaled."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> Standardiser:
        aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]
        aggs += [F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(features)]
        row = train.agg(*aggs).first()
        means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(features)))
        stds = tuple(float(row[f"s{i}"] or 0.0) for i in range(len(features)))
        return cls(tuple(features), means, stds)

    def columns(self) -> list[Column]:
        out = []
        for c, m, s in zip(self.features, self.means, self.stds):
            scale = s if s > 0 else 1.0
            out.append(((col(c) - F.lit(m)) / F.lit(scale)).alias(f"_z_{c}"))
        return out


@dataclass(frozen=True)
class LogisticFit:
    standardiser: Standardiser
    coefficients: tuple[float, ...]
    intercept: float

    def probability(self) -> Column:
        """P(label = 1) as a column expression over the raw feature columns."""
        z = F.lit(self.intercept)
        for c, w in zip(self.standardiser.columns(), self.coefficients):
            z = z + c * F.lit(w)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_logistic(
    train: DataFrame,
    features: list[str],
    label: str,
    l2: float = 0.01,
    lower_bounds: list[float] | None = None,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> LogisticFit:
    """Logistic regression with intercept minimising mean log loss + l2 * sum(w^2)
    over standardised features (the intercept is not penalised).

    MLlib's penalty is regParam / 2 * sum(w^2), so regParam = 2 * l2; features are
    standardised here, so MLlib's own standardisation is switched off and the
    penalty applies to these coefficients exactly. The objective is strictly convex,
    so the fit is its unique minimiser.
    """
    std = Standardiser.fit(train, features)
    z_names = [f"_z_{c}" for c in features]
    rows = train.select(*std.columns(), col(label).cast("double").alias("_label"))
    assembled = VectorAssembler(inputCols=z_names, outputCol="_x").transform(rows)
    lr = LogisticRegression(
        featuresCol="_x",
        labelCol="_label",
        regParam=2.0 * l2,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    if lower_bounds is not None:
        from pyspark.ml.linalg import Matrices

        lr = lr.setLowerBoundsOnCoefficients(Matrices.dense(1, len(features), lower_bounds))
    model = lr.fit(assembled)
    return LogisticFit(std, tuple(float(w) for w in model.coefficients), float(model.intercept))


def predicted(df: DataFrame, fit: LogisticFit, name: str) -> DataFrame:
    """Append the model's probability as a column (no Python in the scoring path)."""
    return df.withColumn(name, fit.probability())

