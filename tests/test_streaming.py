"""Streaming jobs give the batch answer after restarts, and the late cutoff drops only late lines."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tillroll.operators.cleaning import clean_sales
from tillroll.sources.landed import merge_landed_files
from tillroll.streaming import clean, complete_invoices, late_cutoff, merge, totals

from conftest import same_rows
from edge_rows import EDGE, RAW_SCHEMA, edge_lines


def land(spark, rows, folder):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def with_landing(rows, loaded):
    return [r + ("edge.csv", loaded) for r in rows]


def test_clean_stream_restarts_exactly_once(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    first, second = with_landing(EDGE[:7], dt.datetime(2011, 1, 6)), with_landing(EDGE[7:], dt.datetime(2011, 1, 7))
    for wave in (first, second):
        land(spark, wave, f"{work}/landing")
        run(clean.start_clean_sales(spark, f"{work}/landing", f"{work}/silver", f"{work}/cp"))
    # A restart with nothing new adds nothing.
    run(clean.start_clean_sales(spark, f"{work}/landing", f"{work}/silver", f"{work}/cp"))
    expected = clean_sales(spark.createDataFrame(first + second, RAW_SCHEMA)).collect()
    assert same_rows(clean.read_stream_silver(spark, f"{work}/silver").collect(), expected)


def test_daily_totals_take_late_lines(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    early = with_landing(EDGE[:3], dt.datetime(2011, 1, 1))
    late = with_landing(EDGE[3:6] + [EDGE[0]], dt.datetime(2011, 2, 1))
    for wave in (early, late):
        land(spark, wave, f"{work}/landing")
        run(totals.start_daily_revenue(spark, f"{work}/landing", f"{work}/changes", f"{work}/cp"))
    got = {r["Date"]: (r["Revenue"], r["Lines"], r["Units"], r["Orders"])
           for r in totals.daily_revenue(spark, f"{work}/changes").collect()}
    assert got == {dt.date(2010, 12, 31): (19.0, 4, 7, 1), dt.date(2011, 1, 2): (10.0, 1, 4, 1),
                   dt.date(2011, 1, 3): (12.25, 2, 4, 1)}


def test_merge_stream_keeps_latest_delivery(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    a1 = with_landing(EDGE[:2], dt.datetime(2011, 1, 1))
    a2 = with_landing(EDGE[2:3], dt.datetime(2011, 1, 5))
    for wave in (a1, a2):
        land(spark, wave, f"{work}/landing")
        run(merge.start_delivery_log(spark, f"{work}/landing", f"{work}/log", f"{work}/cp"))
    expected = merge_landed_files(spark.createDataFrame(a1 + a2, RAW_SCHEMA)).collect()
    got = merge.current_bronze(spark, f"{work}/log").collect()
    assert same_rows(got, expected) and len(got) == 1


def test_late_cutoff_counts_and_drops(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    line = ("1", "10", "mug", 1, None, 2.0, "9", "France")

    def at(ts, loaded):
        return line[:4] + (ts,) + line[5:] + ("f.csv", loaded)

    first = [at(dt.datetime(2011, 1, 10, 10, 30), dt.datetime(2011, 1, 11))]
    # Same delivery time as the line it trails: not late at all.
    first += [at(dt.datetime(2011, 1, 1, 9, 0), dt.datetime(2011, 1, 11))]
    second = [
        at(dt.datetime(2011, 1, 9, 9, 0), dt.datetime(2011, 1, 12)),    # 25.5 hours late: counted
        at(dt.datetime(2011, 1, 7, 12, 0), dt.datetime(2011, 1, 12)),   # 70.5 hours late: counted
        at(dt.datetime(2011, 1, 6, 0, 0), dt.datetime(2011, 1, 12)),    # 106.5 hours late: dropped
    ]
    job = late_cutoff.HourlyLateCutoff(f"{work}/out", allowed_lateness=dt.timedelta(hours=72))
    for wave in (first, second):
        spark.createDataFrame(wave, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        run(job.start(spark, f"{work}/landing", f"{work}/cp"))
    hours = {r["WindowStart"]: (r["Revenue"], r["Lines"]) for r in job.hourly_revenue(spark).collect()}
    assert hours == {dt.datetime(2011, 1, 10, 10): (2.0, 1), dt.datetime(2011, 1, 1, 9): (2.0, 1),
                     dt.datetime(2011, 1, 9, 9): (2.0, 1), dt.datetime(2011, 1, 7, 12): (2.0, 1)}
    assert job.dropped_lines(spark) == 1
    # Hours close once an invoice time before the newest delivery is 72 hours past their end (here 1/7 10:30).
    emitted = [r["WindowStart"] for r in job.emitted_hours(spark).collect()]
    assert emitted == [dt.datetime(2011, 1, 1, 9)]


@pytest.mark.parametrize("files_per_trigger", [1, 1000])
def test_closed_hours_are_complete_when_a_delivery_is_split(spark, files_per_trigger):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")

    def land_line(day, hour, loaded_day):
        land(spark, [("1", "10", "mug", 1, dt.datetime(2011, 1, day, hour), 2.0, "9", "France", "f.csv",
                      dt.datetime(2011, 1, loaded_day))], f"{work}/landing")

    job = late_cutoff.HourlyLateCutoff(f"{work}/out", allowed_lateness=dt.timedelta(hours=72))
    land_line(1, 9, 2)
    # One delivery in two files: its first line must not close the hour of its second.
    land_line(10, 10, 11)
    land_line(1, 9, 11)
    land_line(10, 10, 12)
    run(job.start(spark, f"{work}/landing", f"{work}/cp", files_per_trigger))
    nine, ten = dt.datetime(2011, 1, 1, 9), dt.datetime(2011, 1, 10, 10)
    assert sorted(tuple(r) for r in job.emitted_hours(spark).collect()) == [(nine, 4.0, 2)]
    assert sorted(tuple(r) for r in job.hourly_revenue(spark).collect()) == [(nine, 4.0, 2), (ten, 4.0, 2)]


@pytest.mark.parametrize("files_per_trigger", [1, 1000])
@pytest.mark.parametrize("restarts", [False, True])
def test_invoices_are_handed_on_once_after_a_quiet_day(spark, files_per_trigger, restarts):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")

    def line(invoice, day, hour, price=2.0, second=0):
        return (invoice, "10", "mug", 1, dt.datetime(2011, 1, 1), price, "9", "France", "f.csv",
                dt.datetime(2011, 1, day, hour, 0, second))

    deliveries = [
        [line("A", 1, 0), line("B", 1, 0), line("B", 1, 0), line(None, 1, 0)],
        [line("A", 2, 0, 0.1)],                    # exactly a day later: still in time
        [line("B", 2, 0, 5.0, second=1)],          # a second more than a day later: late
        [line("B", 2, 6, 7.0), line("C", 2, 6)],   # soon after a late line, yet late too
        [line("D", 3, 6, -1.0)],                   # dropped by cleaning, yet moves the feed: A is complete, C is not
    ]
    job = complete_invoices.CompleteInvoices(f"{work}/out")
    for rows in deliveries:
        land(spark, rows, f"{work}/landing")
        if restarts:
            run(job.start(spark, f"{work}/landing", f"{work}/cp", files_per_trigger))
    for _ in range(2):
        run(job.start(spark, f"{work}/landing", f"{work}/cp", files_per_trigger))
    first, second = dt.datetime(2011, 1, 1), dt.datetime(2011, 1, 2)
    assert sorted(tuple(r) for r in job.complete(spark).collect()) == [("A", first, second, 2, 2, 2.1), ("B", first, first, 2, 2, 4.0)]
    assert sorted(tuple(r) for r in job.late_lines(spark).collect()) == [
        ("B", second.replace(second=1), 1, 1, 5.0), ("B", second.replace(hour=6), 1, 1, 7.0)]


def test_invoices_are_followed_in_groups(spark):
    work = tempfile.mkdtemp(prefix="tillroll-stream-")
    job = complete_invoices.CompleteInvoices(f"{work}/out", groups=8)

    def line(invoice, day, hour=0):
        return (str(invoice), "10", "mug", 1, dt.datetime(2011, 1, 1), 2.0, "9", "France", "f.csv", dt.datetime(2011, 1, day, hour))

    # Number 7 goes on within a day, number 8 too late; the others end with their first delivery.
    waves = [[line(n, 1) for n in range(200)], [line(7, 1, 20), line("last", 1, 20)], [line(8, 3), line("last", 3)],
             [line("end", 5)]]
    for rows in waves:
        land(spark, rows, f"{work}/landing")
        query = job.start(spark, f"{work}/landing", f"{work}/cp")
        run(query)
        assert query.lastProgress.stateOperators[0].numRowsTotal <= 8
    found = {r["InvoiceNo"]: (r["LastLoadedAt"], r["Lines"]) for r in job.complete(spark).collect()}
    first = dt.datetime(2011, 1, 1)
    assert job.complete(spark).count() == len(found) == 201
    assert found == {str(n): (first, 1) for n in range(200)} | {"7": (first.replace(hour=20), 2), "last": (first.replace(hour=20), 1)}
    assert sorted(r["InvoiceNo"] for r in job.late_lines(spark).collect()) == ["8", "last"]


def test_edge_lines_helper_is_consistent(spark):
    assert edge_lines(spark).count() == len(EDGE)
