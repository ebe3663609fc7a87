"""Median fill, standardization and principal components of a numeric table.

These work on any tall table of numeric columns. Column statistics are
single distributed aggregations; the principal components come from MLlib's
``PCA``, which builds the d x d covariance with a tree aggregation on the
executors and decomposes it on the driver (d is the number of features).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starlens.operators.quantiles import exact_quantiles

# relative rank error allowed by the approximate median fill
APPROX_RANK_ERROR = 0.01


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _fill(df: DataFrame, columns: Sequence[str], fills: dict[str, float | None]) -> DataFrame:
    empty = [c for c in columns if fills[c] is None]
    if empty:
        raise ValueError(f"cannot fill column(s) with no value at all: {', '.join(empty)}")
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(fills[c])))
                           for c in columns})


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in each numeric column with its exact median.

    The median of an even count is the mean of the two middle values. A
    column with no value at all is an error naming it.
    """
    columns = list(columns or numeric_columns(df))
    medians = exact_quantiles(df, columns, [0.5])
    return _fill(df, columns, {c: medians[c][0] for c in columns})


def approx_impute_median(df: DataFrame, columns: Sequence[str] | None = None,
                         rank_error: float = APPROX_RANK_ERROR) -> DataFrame:
    """Median fill from bounded quantile sketches, within ``rank_error`` x n ranks."""
    columns = list(columns or numeric_columns(df))
    accuracy = max(100, int(round(2.0 / rank_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in columns]).first()
    return _fill(df, columns, {c: row[c] for c in columns})


def standardize(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Z-score each numeric column with the population standard deviation.

    A column whose values are all equal becomes 0.
    """
    columns = list(columns or numeric_columns(df))
    stats = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns], *[F.max(c).alias(f"hi_{c}") for c in columns],
                   *[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None or sd is None:
            out[c] = F.lit(None).cast("double")
            continue
        out[c] = (F.lit(0.0) if stats[f"lo_{c}"] == stats[f"hi_{c}"] or not sd
                  else ((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)))
    return df.withColumns(out)


@dataclass
class PcaFit:
    """A fitted principal component model over named features."""

    features: list[str]
    loadings: list[list[float]]  # loadings[j][i]: component j, feature i
    explained: list[float]  # share of total variance, components 1..k

    @property
    def k(self) -> int:
        return len(self.loadings)

    def component_names(self) -> list[str]:
        return [f"PC{j + 1}" for j in range(self.k)]


def fit_pca(standardized: DataFrame, features: Sequence[str], n_components: int = 5) -> PcaFit:
    """Principal components of ``features`` with k = min(n_components, d, rows).

    Loadings are unit eigenvectors of the covariance, each signed so that
    its entry of largest absolute value is positive. The explained ratios
    divide each eigenvalue by the sum of all d eigenvalues.
    """
    features = list(features)
    rows = standardized.count()
    if rows == 0:
        raise ValueError("no rows to fit principal components on")
    k = min(n_components, len(features), rows)
    vectors = VectorAssembler(inputCols=features, outputCol="_features",
                              handleInvalid="error").transform(standardized.select(*features))
    model = PCA(k=k, inputCol="_features", outputCol="_scores").fit(vectors)
    pc = model.pc.toArray()  # d x k
    loadings = []
    for j in range(k):
        col = [float(pc[i, j]) for i in range(len(features))]
        lead = max(range(len(col)), key=lambda i: (abs(col[i]), -i))
        sign = -1.0 if col[lead] < 0 else 1.0
        loadings.append([sign * v for v in col])
    explained = [float(v) for v in model.explainedVariance.toArray()[:k]]
    return PcaFit(features, loadings, explained)


def loadings_frame(spark, fit: PcaFit) -> DataFrame:
    """One row per feature with its loading on PC1..PCk."""
    names = fit.component_names()
    rows = [(f, *[fit.loadings[j][i] for j in range(fit.k)]) for i, f in enumerate(fit.features)]
    schema = "feature string" + "".join(f", {n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def pca_scores(standardized: DataFrame, fit: PcaFit, keep: Sequence[str] = ("month",)) -> DataFrame:
    """Each row's projection on the components, as column expressions."""
    scores = []
    for j, name in enumerate(fit.component_names()):
        expr = None
        for i, f in enumerate(fit.features):
            term = F.col(f) * F.lit(fit.loadings[j][i])
            expr = term if expr is None else expr + term
        scores.append(expr.alias(name))
    return standardized.select(*keep, *scores)


def explained_variance(spark, fit: PcaFit) -> DataFrame:
    """component, explained_variance_ratio and the running total by component number."""
    rows = [(j + 1, f"PC{j + 1}", v) for j, v in enumerate(fit.explained)]
    frame = spark.createDataFrame(rows, "n int, component string, explained_variance_ratio double")
    running = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (frame.withColumn("cumulative_variance", F.sum("explained_variance_ratio").over(running))
            .orderBy("n").drop("n"))


def top_loadings(loadings: DataFrame, n: int = 8) -> DataFrame:
    """Per component, the ``n`` features with the largest absolute loading."""
    components = [c for c in loadings.columns if c != "feature"]
    long = loadings.unpivot("feature", components, "component", "loading")
    rank = Window.partitionBy("component").orderBy(F.desc("abs_loading"), F.asc("feature"))
    return (long.select("component", "feature", F.abs("loading").alias("abs_loading"))
            .withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= n)
            .select("component", F.col("rank").cast("int"), "feature", "abs_loading"))
