"""Month-end RFM snapshots and segment migration against brute-force recomputation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.config import SALES
from starlens.operators import rfm
from starlens.plans import jobs


@pytest.fixture(scope="module")
def sales(spark, data_root):
    return jobs.staged_rows(spark, f"{data_root}/odd", SALES).cache()


def test_snapshots_equal_direct_segmentation(spark, sales):
    snaps = rfm.rfm_monthly_snapshots(sales).cache()
    months = sorted(r.month for r in snaps.select("month").distinct().collect())
    first_sale = sales.agg(F.min(F.trunc(F.col("sale_date").cast("date"), "month"))).first()[0]
    last_sale = sales.agg(F.max(F.trunc(F.col("sale_date").cast("date"), "month"))).first()[0]
    assert months[0] == first_sale and months[-1] == last_sale
    for month in [months[0], months[len(months) // 2], months[-1]]:
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        before = sales.where(F.col("sale_date") < F.lit(dt.datetime(nxt.year, nxt.month, 1)))
        today = dt.datetime(nxt.year, nxt.month, 1)
        metrics = rfm.rfm_metrics(before.where(F.col("sale_date").isNotNull()), today)
        direct = rfm.segment_customers(metrics, rfm.quintile_cuts(metrics))
        want = sorted(tuple(r[c] for c in rfm.SNAPSHOT_COLUMNS[1:]) for r in direct.collect())
        got = sorted(tuple(r[c] for c in rfm.SNAPSHOT_COLUMNS[1:])
                     for r in snaps.where(F.col("month") == month).collect())
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:3] == w[:3] and g[3] == pytest.approx(w[3]) and g[4:] == w[4:]


def test_migration_counts_from_pairs(spark, sales):
    snaps = rfm.rfm_monthly_snapshots(sales).cache()
    moves = {(r.month, r.from_label, r.to_label): r.customers
             for r in rfm.segment_migration(snaps).collect()}
    rows = snaps.select("month", "customer_key", "segment_label").collect()
    label = {(r.month, r.customer_key): r.segment_label for r in rows}
    first = min(r.month for r in rows)
    want = {}
    for (month, key), to in label.items():
        if month == first:
            continue
        prev = (month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        frm = label.get((prev, key), "New")
        want[(month, frm, to)] = want.get((month, frm, to), 0) + 1
    assert moves == want
