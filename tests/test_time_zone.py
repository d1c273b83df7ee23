"""Results do not depend on the session time zone: invoice times carry no zone."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tillroll.operators import cleaning, dimensions, marts
from tillroll.streaming import late_cutoff

from edge_rows import EDGE, RAW_SCHEMA, edge_lines


@pytest.fixture
def far_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_and_hours_ignore_the_session_zone(far_zone):
    silver = cleaning.clean_sales(edge_lines(far_zone))
    days = sorted(r["DateKey"] for r in dimensions.dim_date(silver).collect())
    assert days == [20101231, 20110101, 20110102, 20110103]
    hours = sorted((r["Hour"], r["Lines"]) for r in marts.hourly_sales_profile(silver).collect())
    assert hours == [(0, 2), (8, 3), (23, 1)]


def test_hourly_windows_are_zone_less(far_zone):
    work = tempfile.mkdtemp(prefix="tillroll-zone-")
    rows = [r + ("edge.csv", dt.datetime(2011, 1, 6)) for r in EDGE]
    far_zone.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(f"{work}/landing")
    job = late_cutoff.HourlyLateCutoff(f"{work}/out")
    query = job.start(far_zone, f"{work}/landing", f"{work}/cp")
    query.awaitTermination()
    out = job.hourly_revenue(far_zone)
    assert dict(out.dtypes)["WindowStart"] == "timestamp_ntz"
    assert sorted(r["WindowStart"] for r in out.collect()) == [
        dt.datetime(2010, 12, 31, 8), dt.datetime(2011, 1, 2, 23), dt.datetime(2011, 1, 3, 0)]
