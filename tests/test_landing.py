"""Landed CSV files read as numbered lines, and the main job run straight from files."""

import os

from parkledger.plans import jobs
from parkledger.sources.landing import read_csv_lines
from parkledger.sources.tables import read_table

from .helpers import rows_of


def test_line_numbers_are_exact_across_splits(spark, scratch):
    expected = []
    for f in range(3):
        # Made up for the test: a byte-order mark, carriage returns and a blank line.
        lines = ["﻿header"] + [f"{f},{i},text {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 400)] + [""]
        with open(f"{scratch}/file{f}.csv", "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        for i, line in enumerate(lines):
            expected.append((f"file{f}.csv", i + 1, line.lstrip("﻿")))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_csv_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 3
        rows = [(os.path.basename(r.file_name), r.line_no, r.line) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(rows) == sorted(expected)


def test_main_job_from_files_equals_job_from_stored_lines(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "visit_lines")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for i, (name, numbered) in enumerate(sorted(by_file.items())):
        with open(f"{landing}/part{i}.csv", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(line for _, line in sorted(numbered)) + "\n")
    from_files, counts = jobs.four_reports_from_csv_job(read_csv_lines(spark, landing, numbered=False), f"{scratch}/a")
    from_table, _ = jobs.four_reports_from_csv_job(lines, f"{scratch}/b")
    assert rows_of(from_files.collect()) == rows_of(from_table.collect())
    assert counts["read"] == lines.count()


def test_streaming_ingest_from_raw_files_equals_batch(spark, data_root, scratch):
    from parkledger.sources.csv_lines import csv_drop_malformed
    from parkledger.sources.landing import stream_csv_files
    from parkledger.streaming import ingest

    lines = read_table(spark, f"{data_root}/sf0.001", "visit_lines")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    for i, (name, numbered) in enumerate(sorted(by_file.items())):
        with open(f"{landing}/part{i}.csv", "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(line for _, line in sorted(numbered)) + "\n")
    stream = stream_csv_files(spark, landing, max_files_per_trigger=2)
    ingest.start_csv_ingest(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    landed = ingest.landed_visits(spark, f"{scratch}/out")
    expected = csv_drop_malformed(read_csv_lines(spark, landing))
    assert landed.count() == csv_drop_malformed(lines).count() > 0
    assert rows_of(landed.collect()) == rows_of(expected.collect())
