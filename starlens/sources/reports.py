"""CSV report tables: monthly features, explained variance and loadings."""

from __future__ import annotations

from pyspark.sql import DataFrame

REPORTS = ["features_monthly", "pca_explained_variance", "pca_loadings"]


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write one small report as a single CSV file with a header row.

    Reports have one row per month, component or feature, so one partition
    holds them easily and readers get one file.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def write_reports(features: DataFrame, variance: DataFrame, loadings: DataFrame,
                  report_dir: str) -> dict[str, str]:
    """Write the three report tables; features are ordered by month."""
    paths = {name: f"{report_dir.rstrip('/')}/{name}" for name in REPORTS}
    write_csv_report(features.orderBy("month"), paths["features_monthly"])
    write_csv_report(variance, paths["pca_explained_variance"])
    write_csv_report(loadings, paths["pca_loadings"])
    return paths


def read_report(spark, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
