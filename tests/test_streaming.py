"""Streaming jobs: restarts neither lose nor repeat input, and final results equal the batch jobs."""

import datetime
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from parkledger.operators.merge import as_visits, visit_upsert_merge
from parkledger.plans.reports import long_format, reports_from_visits
from parkledger.schema import VISIT_LINES_SCHEMA, VISIT_UPDATES_SCHEMA, VISITS_TABLE_SCHEMA
from parkledger.sources.csv_lines import csv_drop_malformed
from parkledger.sources.tables import read_table
from parkledger.streaming import change_reports, daily, ingest, reports, upsert
from parkledger.streaming.jobs import csv_revenue_rows
from parkledger.operators.revenue import revenue_rows
from parkledger.streaming.sources import stream_folder

from .helpers import rows_of, visits_frame


def _land(df, landing, name):
    """Write ``df`` as one Parquet file and move it into the landing folder, as a producer would."""
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    part = glob.glob(f"{staging}/out/part-*.parquet")[0]
    os.makedirs(landing, exist_ok=True)
    shutil.move(part, f"{landing}/{name}.parquet")


def _chunks(df, column, n):
    """Split a small test table into ``n`` arrival chunks in ``column`` order."""
    ordered = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(column)))
    return [ordered.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(n)]


def test_report_stream_survives_restart(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    parts = _chunks(visits, "loaded_at", 4)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for i in range(2):
        _land(parts[i], landing, f"visits-{i}")

    def run():
        rows = revenue_rows(stream_folder(spark, landing, VISITS_TABLE_SCHEMA, max_files_per_trigger=1))
        reports.start_report_stream(rows, out, checkpoint).awaitTermination()

    run()
    for i in range(2, 4):
        _land(parts[i], landing, f"visits-{i}")
    run()
    run()  # nothing new: totals must not change
    expected = rows_of(long_format(reports_from_visits(visits)).collect())
    assert rows_of(spark.read.parquet(reports.report_table(out, "all")).collect()) == expected


def test_csv_ingest_stream_lands_each_line_once(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "visit_lines")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"

    def run():
        stream = stream_folder(spark, landing, VISIT_LINES_SCHEMA, max_files_per_trigger=1)
        ingest.start_csv_ingest(stream, out, checkpoint).awaitTermination()

    half = max(1, len(files) // 2)
    for i, name in enumerate(files[:half]):
        _land(lines.where(F.col("file_name") == name), landing, f"lines-{i}")
    run()
    for i, name in enumerate(files[half:], start=half):
        _land(lines.where(F.col("file_name") == name), landing, f"lines-{i}")
    run()
    run()
    landed = ingest.landed_visits(spark, out)
    assert rows_of(landed.collect()) == rows_of(csv_drop_malformed(lines).collect())
    counts = spark.read.parquet(f"{out}/batch_counts").agg(F.sum("read")).collect()[0][0]
    assert counts == lines.count()


def test_csv_report_stream_equals_batch(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "visit_lines")
    landing = f"{scratch}/landing"
    for i, part in enumerate(_chunks(lines, "line_no", 3)):
        _land(part, landing, f"lines-{i}")
    rows = csv_revenue_rows(stream_folder(spark, landing, VISIT_LINES_SCHEMA, max_files_per_trigger=1))
    reports.start_report_stream(rows, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    from parkledger.sources.conform import conform_visits

    batch = long_format(reports_from_visits(conform_visits(csv_drop_malformed(lines))))
    got = spark.read.parquet(reports.report_table(f"{scratch}/out", "all"))
    assert rows_of(got.collect()) == rows_of(batch.collect())


def test_upsert_stream_equals_batch_merge_and_retries_are_harmless(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    updates = read_table(spark, f"{data_root}/sf0.001", "visit_updates")
    table, landing = f"{scratch}/current", f"{scratch}/landing"
    upsert.initialise_table(visits, table, f"{scratch}/staging", ids_per_bucket=20_000)
    # Arrival order differs from update order: land the feed in shuffled thirds.
    shuffled = updates.withColumn("_arrival", F.xxhash64("update_id", "updated_at"))
    for i, part in enumerate(_chunks(shuffled, "_arrival", 3)):
        _land(part.drop("_arrival"), landing, f"updates-{i}")
    stream = stream_folder(spark, landing, VISIT_UPDATES_SCHEMA, max_files_per_trigger=1)
    upsert.start_visit_upsert(stream, table, f"{scratch}/staging", f"{scratch}/checkpoint", ids_per_bucket=20_000).awaitTermination()
    expected = rows_of(visit_upsert_merge(visits, updates).collect())
    assert rows_of(upsert.current_table(spark, table).collect()) == expected
    # Repeating the last batch (as after a crash before its commit) changes nothing.
    last = max(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{scratch}/staging/batch_id=*"))
    upsert.merge_batch(spark, updates.limit(0), table, f"{scratch}/staging", last, ids_per_bucket=20_000)
    assert rows_of(upsert.current_table(spark, table).collect()) == expected


def test_daily_revenue_drops_rows_behind_the_watermark(spark, scratch):
    t = datetime.datetime
    # Made up for the test: paid visits whose files land in a chosen order.
    row = lambda tid, entry, price: (tid, 1, 1, 1, "Payment Completed", entry, None, price, 0, entry)
    landing = f"{scratch}/landing"
    _land(visits_frame(spark, [row(1, t(2024, 1, 1, 10), 1.0), row(2, t(2024, 1, 2, 10), 2.0)]), landing, "a")
    _land(visits_frame(spark, [row(3, t(2024, 1, 10, 10), 4.0)]), landing, "b")
    # Spark drops late rows against the watermark of two batches back, so one more batch passes first.
    _land(visits_frame(spark, [row(7, t(2024, 1, 10, 12), 64.0)]), landing, "b2")
    # Lands after the watermark has moved past 1 January: dropped.
    _land(visits_frame(spark, [row(4, t(2024, 1, 1, 11), 8.0), row(5, t(2024, 1, 9, 12), 16.0)]), landing, "c")
    _land(visits_frame(spark, [row(6, t(2024, 1, 30, 10), 32.0)]), landing, "d")
    stream = stream_folder(spark, landing, VISITS_TABLE_SCHEMA, max_files_per_trigger=1)
    daily.start_daily_revenue(stream, f"{scratch}/out", f"{scratch}/checkpoint", lateness="2 days").awaitTermination()
    got = {(r.day_start.day, float(r.total)) for r in spark.read.parquet(f"{scratch}/out/daily_revenue").collect()}
    assert (1, 1.0) in got and (2, 2.0) in got
    assert (1, 9.0) not in got
    assert (9, 16.0) in got and (10, 68.0) in got
    assert all(day != 30 for day, _ in got)


def test_daily_revenue_closed_days_equal_batch_sums(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    landing = f"{scratch}/landing"
    _land(visits, landing, "all")
    stream = stream_folder(spark, landing, VISITS_TABLE_SCHEMA)
    daily.start_daily_revenue(stream, f"{scratch}/out", f"{scratch}/checkpoint", lateness="3 days").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/daily_revenue")
    from parkledger.functions.money import price_cents
    from parkledger.operators.eligibility import eligible_visits

    eligible = eligible_visits(visits)
    watermark = eligible.agg(F.max("entry_time")).collect()[0][0] - datetime.timedelta(days=3)
    day = F.window("entry_time", "1 day")
    expected = (
        eligible.groupBy("site_id", day.alias("d"))
        .agg(F.sum(price_cents(F.col("price"))).alias("cents"), F.count(F.lit(1)).alias("visits"))
        .where(F.col("d.end") <= F.lit(watermark))
        .select("site_id", F.col("d.start").alias("day_start"), "cents", "visits")
    )
    got_rows = rows_of(got.select("site_id", "day_start", (F.col("total") * 100).cast("long"), "visits").collect())
    assert got_rows == rows_of(expected.collect())
    assert len(got_rows) > 0


def test_initialising_again_keeps_staged_batches(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    updates = read_table(spark, f"{data_root}/sf0.001", "visit_updates")
    table, staging = f"{scratch}/current", f"{scratch}/staging"
    upsert.initialise_table(visits, table, staging, ids_per_bucket=20_000)
    upsert.merge_batch(spark, updates, table, staging, 0, ids_per_bucket=20_000)
    staged = spark.read.parquet(f"{staging}/batch_id=0").count()
    upsert.initialise_table(visits, table, staging, ids_per_bucket=20_000)
    assert spark.read.parquet(f"{staging}/batch_id=0").count() == staged > 0
    expected = rows_of(visit_upsert_merge(visits, updates).collect())
    assert rows_of(upsert.current_table(spark, table).collect()) == expected


def test_quarantine_stream_equals_batch_quarantine(spark, data_root, scratch):
    from parkledger.sources.csv_lines import malformed_line_quarantine, parse_lines

    lines = read_table(spark, f"{data_root}/odd", "visit_lines")
    landing = f"{scratch}/landing"
    for i, part in enumerate(_chunks(lines, "line_no", 3)):
        _land(part, landing, f"lines-{i}")
    stream = parse_lines(stream_folder(spark, landing, VISIT_LINES_SCHEMA, max_files_per_trigger=1))
    ingest.start_quarantine_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    ingest.start_quarantine_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/quarantine")
    assert rows_of(got.collect()) == rows_of(malformed_line_quarantine(lines).collect())


def test_upsert_shuffles_visits_once_for_merge_and_write(spark, data_root):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    winners = upsert.bucket_winners(upsert.base_versions(visits), ids_per_bucket=20_000)
    plan = winners._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(bucket" in plan


def test_staged_buckets_are_copied_without_a_shuffle(spark, data_root, scratch, monkeypatch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    updates = read_table(spark, f"{data_root}/sf0.001", "visit_updates")
    table, staging = f"{scratch}/current", f"{scratch}/staging"
    upsert.initialise_table(visits, table, staging, ids_per_bucket=20_000)
    upsert.merge_batch(spark, updates, table, staging, 0, ids_per_bucket=20_000)
    expected = rows_of(visit_upsert_merge(visits, updates).collect())
    # The batch is staged, so repeating it only copies.
    monkeypatch.setattr(type(visits), "repartition", lambda *_: pytest.fail("shuffled"))
    upsert.merge_batch(spark, updates, table, staging, 0, ids_per_bucket=20_000)
    assert rows_of(upsert.current_table(spark, table).collect()) == expected


def test_upsert_stages_again_after_a_partial_staging(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    updates = read_table(spark, f"{data_root}/sf0.001", "visit_updates")
    table, staging = f"{scratch}/current", f"{scratch}/staging"
    upsert.initialise_table(visits, table, staging, ids_per_bucket=20_000)
    # A stopped run left one staged row and no marker.
    left = spark.read.parquet(table).limit(1)
    left.write.partitionBy("bucket").parquet(f"{staging}/batch_id=0")
    upsert.merge_batch(spark, updates, table, staging, 0, ids_per_bucket=20_000)
    expected = rows_of(visit_upsert_merge(visits, updates).collect())
    assert rows_of(upsert.current_table(spark, table).collect()) == expected


def test_upsert_writes_the_table_again_after_a_partial_first_write(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    whole, table = f"{scratch}/whole", f"{scratch}/current"
    upsert.initialise_table(visits, whole, ids_per_bucket=20_000)
    spark.read.parquet(whole).limit(1).write.partitionBy("bucket").parquet(table)
    upsert.initialise_table(visits, table, ids_per_bucket=20_000)
    assert spark.read.parquet(table).count() == spark.read.parquet(whole).count()
    files = glob.glob(f"{table}/bucket=*/part-*.parquet")
    assert len(files) == len(glob.glob(f"{table}/bucket=*"))


def test_reports_follow_changes_through_restarts(spark, data_root, scratch):
    visits = read_table(spark, f"{data_root}/odd", "visits")
    updates = read_table(spark, f"{data_root}/odd", "visit_updates")
    ids = visits.select("transaction_id").union(updates.select("transaction_id")).distinct()
    per_bucket = ids.agg(F.max("transaction_id")).first()[0] // 4 + 1
    last = updates.agg(F.max("updated_at")).first()[0] + datetime.timedelta(days=1)
    # Made up for the test: at last, all visits of the first bucket are deleted.
    gone = ids.where(F.col("transaction_id") < per_bucket)
    gone = gone.select("transaction_id", F.lit("delete").alias("op"), F.lit(last).alias("updated_at"))
    gone = gone.withColumn("update_id", F.col("transaction_id") + 10**9)
    whole = updates.unionByName(gone, allowMissingColumns=True)
    landing = f"{scratch}/landing"
    for i, part in enumerate(_chunks(whole, "update_id", 3)):
        _land(part, landing, f"changes-{i}")
        stream = stream_folder(spark, landing, VISIT_UPDATES_SCHEMA, max_files_per_trigger=2)
        query = change_reports.start_change_reports(visits, stream, f"{scratch}/out", f"{scratch}/checkpoint", per_bucket)
        query.awaitTermination()
    expected = long_format(reports_from_visits(as_visits(visit_upsert_merge(visits, whole))))
    got = spark.read.parquet(f"{scratch}/out/tables/all")
    assert rows_of(got.collect()) == rows_of(expected.collect())
