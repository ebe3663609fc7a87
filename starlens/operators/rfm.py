"""RFM customer segmentation: metrics, quintile cuts, scores and labels.

Per customer: recency (whole days since the last sale), frequency (sale
lines) and monetary value (money spent). Each metric is cut at its exact 20,
40, 60 and 80 percent quantiles over customers, scored 1-5 against the cuts,
and the three scores add up to a segment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import quintile_score, segment_label, whole_days_between
from starlens.functions.numbers import merged_total, total_parts
from starlens.operators.quantiles import exact_quantiles, grouped_quantiles
from starlens.operators.star import add_unknown_row

METRICS = ["recency_days", "frequency", "monetary"]
QUINTILE_PROBS = [0.2, 0.4, 0.6, 0.8]
# rank error allowed by the approximate cuts, as a share of the customers
APPROX_RANK_ERROR = 0.01

CUSTOMER_COLUMNS = ["customer_key", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score", "segment_score", "segment_label"]


def default_today(sales: DataFrame) -> Column:
    """Latest non-null sale_date of all rows, customer or not, plus one day."""
    latest = sales.agg(F.max("sale_date")).scalar()
    return latest + F.expr("INTERVAL 1 DAY")


def _today_column(sales: DataFrame, today) -> Column:
    if today is None:
        return default_today(sales)
    if isinstance(today, Column):
        return today.cast("timestamp_ntz")
    if isinstance(today, (dt.datetime, dt.date)):
        today = today.isoformat()  # as text, so that no time zone shifts it
    return F.lit(str(today)).cast("timestamp_ntz")


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per non-null customer: last dated sale, sale lines with an id, exact spend.

    This is the additive part of RFM; it can be merged across batches.
    """
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.max("sale_date").alias("last_sale"),
                 F.count("sale_id").alias("frequency"),
                 *total_parts(F.col("sales_amount"), "monetary_exact")))


def metrics_from_totals(totals: DataFrame, today: Column) -> DataFrame:
    return totals.select(
        "customer_id",
        whole_days_between(F.col("last_sale"), today).alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        merged_total("monetary_exact").alias("monetary"),
    )


def rfm_metrics(sales: DataFrame, today=None) -> DataFrame:
    """Per customer: recency_days, frequency and monetary.

    ``today`` defaults to the latest sale date plus one day. Recency is null
    for a customer with no dated sale; monetary is 0 when no amount is known.
    Repeated staged lines each count.
    """
    return metrics_from_totals(customer_totals(sales), _today_column(sales, today))


def quintile_cuts(metrics: DataFrame, columns: Sequence[str] = METRICS,
                  probs: Sequence[float] = QUINTILE_PROBS) -> dict[str, list[float | None]]:
    """Exact interpolated cut points of each metric over customers."""
    return exact_quantiles(metrics, columns, probs)


def approx_quintile_cuts(metrics: DataFrame, columns: Sequence[str] = METRICS,
                         probs: Sequence[float] = QUINTILE_PROBS,
                         rank_error: float = APPROX_RANK_ERROR) -> dict[str, list[float | None]]:
    """Cut points within ``rank_error`` x n ranks of exact, from bounded sketches.

    One pass with a mergeable quantile sketch per metric: memory per task
    does not grow with the number of customers.
    """
    accuracy = max(100, int(round(2.0 / rank_error)))
    row = metrics.agg(*[
        F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c)
        for c in columns
    ]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}


def cuts_frame(spark, cuts: dict[str, list[float | None]],
               probs: Sequence[float] = QUINTILE_PROBS) -> DataFrame:
    """Cut points as rows (metric, p, cut)."""
    rows = [(m, float(p), None if v is None else float(v))
            for m in cuts for p, v in zip(probs, cuts[m])]
    return spark.createDataFrame(rows, "metric string, p double, cut double")


def score_customers(metrics: DataFrame, cuts: dict[str, list[float | None]]) -> DataFrame:
    """Add r_score, f_score and m_score against the cuts."""
    return metrics.withColumns({
        "r_score": quintile_score(F.col("recency_days"), cuts["recency_days"], descending=True),
        "f_score": quintile_score(F.col("frequency"), cuts["frequency"]),
        "m_score": quintile_score(F.col("monetary"), cuts["monetary"]),
    })


def label_segments(scored: DataFrame) -> DataFrame:
    """Add segment_score (sum of the three scores) and segment_label."""
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return scored.withColumn("segment_score", total).withColumn("segment_label",
                                                                segment_label(F.col("segment_score")))


def segment_customers(metrics: DataFrame, cuts: dict[str, list[float | None]]) -> DataFrame:
    """Metrics to the dimension's columns, without the unknown member."""
    return (label_segments(score_customers(metrics, cuts))
            .withColumnRenamed("customer_id", "customer_key")
            .select(*CUSTOMER_COLUMNS))


def dim_customer(sales: DataFrame, today=None, approximate: bool = False, reuse=None) -> DataFrame:
    """Customer dimension: RFM metrics, scores, segment, and the unknown member.

    Cuts are taken over the customers before key 0 (all other columns null)
    is added, and key 0 is added only when no customer has it. ``reuse``,
    when given, materializes the metrics, which the cuts and the scoring
    both read.
    """
    metrics = rfm_metrics(sales, today)
    if reuse is not None:
        metrics = reuse(metrics)
    cuts = approx_quintile_cuts(metrics) if approximate else quintile_cuts(metrics)
    return add_unknown_row(segment_customers(metrics, cuts), "customer_key", 0)


SNAPSHOT_COLUMNS = ["month", "customer_key", "recency_days", "frequency", "monetary", "r_score",
                    "f_score", "m_score", "segment_label"]


def month_end_metrics(sales: DataFrame) -> DataFrame:
    """Per month and customer: RFM metrics over the rows dated before the next month.

    Months run from the first to the last month with a dated sale; a customer
    appears from the month of its first dated purchase. Sales are reduced to
    one row per (customer, purchase month), running totals are taken over
    those rows, and each total is then repeated for the months until the
    customer's next purchase, so no window ever sees more than one row per
    purchase month.
    """
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    month = F.trunc(F.col("sale_date").cast("date"), "month")
    per_month = dated.groupBy("customer_id", month.alias("month")).agg(
        F.max("sale_date").alias("last_sale"),
        F.count("sale_id").alias("lines"),
        *total_parts(F.col("sales_amount"), "spent"))
    last_month = sales.agg(F.max(F.trunc(F.col("sale_date").cast("date"), "month"))).scalar()
    by_month = Window.partitionBy("customer_id").orderBy("month")
    running = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_month.select(
        "customer_id", "month",
        F.max("last_sale").over(running).alias("last_sale"),
        F.sum("lines").over(running).alias("frequency"),
        F.sum("spent").over(running).alias("spent"),
        F.sum("spent_rest").over(running).alias("spent_rest"),
        F.lead("month").over(by_month).alias("next_purchase"))
    until = F.coalesce(F.add_months(F.col("next_purchase"), -1), last_month)
    held = totals.select("customer_id", "last_sale", "frequency", "spent", "spent_rest",
                         F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    today = F.add_months(F.col("month"), 1).cast("timestamp_ntz")
    return held.select(
        "month", "customer_id",
        whole_days_between(F.col("last_sale"), today).alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        merged_total("spent").alias("monetary"))


def rfm_monthly_snapshots(sales: DataFrame, reuse=None) -> DataFrame:
    """RFM segmentation as it stood at each month end.

    For every month M from the first to the last month with a dated sale,
    each customer who had bought before the first day of the next month is
    scored on the rows dated before that day, with that day as ``today``
    and cuts (exact, per month) taken over those customers. ``reuse``, when
    given, materializes the month-end metrics, which both the cuts and the
    scoring read.
    """
    metrics = month_end_metrics(sales)
    if reuse is not None:
        metrics = reuse(metrics)
    cuts = grouped_quantiles(metrics, ["month"], METRICS, QUINTILE_PROBS, prefix="cut_")
    scored = metrics.join(cuts, "month", "left")

    def cut_cols(metric: str) -> list[Column]:
        return [F.col(f"cut_{metric}_{i}") for i in range(len(QUINTILE_PROBS))]

    scored = scored.withColumns({
        "r_score": quintile_score(F.col("recency_days"), cut_cols("recency_days"), descending=True),
        "f_score": quintile_score(F.col("frequency"), cut_cols("frequency")),
        "m_score": quintile_score(F.col("monetary"), cut_cols("monetary")),
    })
    return (label_segments(scored).withColumnRenamed("customer_id", "customer_key")
            .select(*SNAPSHOT_COLUMNS))


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Customers moving between segments from one month end to the next.

    For each month after the first, each customer present: from_label is the
    previous month's label, or 'New' when the customer was not yet present.
    """
    first_month = snapshots.agg(F.min("month")).scalar()
    previous = Window.partitionBy("customer_key").orderBy("month")
    moves = snapshots.select(
        "month", "customer_key", F.col("segment_label").alias("to_label"),
        F.lag("month").over(previous).alias("prev_month"),
        F.lag("segment_label").over(previous).alias("prev_label"))
    from_label = F.when(F.col("prev_month") == F.add_months(F.col("month"), -1),
                        F.col("prev_label")).otherwise(F.lit("New"))
    return (moves.where(F.col("month") > first_month)
            .groupBy("month", from_label.alias("from_label"), "to_label")
            .agg(F.count("*").alias("customers")))
