"""Report files and JSON outputs round-trip with headers, counts and order."""

import glob
import json
from decimal import Decimal

import pytest

from parkledger.plans import jobs
from parkledger.plans.sinks import ordered_results, report_files_folder, write_ordered_results
from parkledger.operators.weekly import weekly_revenue_by_site
from parkledger.sources.tables import read_table


def _file_lines(folder):
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as handle:
            lines += handle.read().splitlines()
    return lines


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("reports"))
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    long = jobs.four_reports_from_table_job(visits, out)
    return out, {name: long.where(f"report = '{name}'").collect() for name in "ABCD"}


def test_text_reports_have_headers_counts_and_order(published):
    out, rows = published
    for name in "ABC":
        lines = _file_lines(report_files_folder(out, f"reportResult{name}.txt"))
        assert lines[0] == f"Result {name}:"
        assert lines[1] == f"{len(rows[name])} items"
        assert len(lines) == 2 + len(rows[name])
    d_lines = _file_lines(report_files_folder(out, "reportResultD.txt"))
    assert d_lines[0] == f"Result D: {len(rows['D'])} items"
    assert len(d_lines) == 1 + len(rows["D"])
    a_sites = [int(line.split(":")[0]) for line in _file_lines(report_files_folder(out, "reportResultA.txt"))[2:]]
    assert a_sites == sorted(a_sites)
    c_keys = [
        (int(line.split(",")[0].split()[-1]), int(line.split(",")[1].split()[-1]))
        for line in _file_lines(report_files_folder(out, "reportResultC.txt"))[2:]
    ]
    assert c_keys == sorted(c_keys)


def test_text_lines_match_report_values(published):
    out, rows = published
    a = {r.site_id: r.total for r in rows["A"]}
    for line in _file_lines(report_files_folder(out, "reportResultA.txt"))[2:]:
        site, total = line.strip().split(": ")
        assert line.startswith("\t")
        assert Decimal(total) == a[int(site)]


def test_json_reports_are_site_ordered_and_without_zeros(published):
    out, rows = published
    docs = [json.loads(line) for line in _file_lines(f"{out}/json/report=C")]
    sites = [int(next(iter(d))) for d in docs]
    assert sites == sorted(sites)
    nonzero = {(r.site_id, r.week_year): r.total for r in rows["C"] if r.total != 0}
    seen = {(int(s), int(w)): Decimal(str(v)) for d in docs for s, weeks in d.items() for w, v in weeks.items()}
    assert seen == nonzero


def test_rerun_replaces_earlier_files(spark, data_root, published):
    out, rows = published
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    jobs.four_reports_from_table_job(visits, out)
    assert len(_file_lines(report_files_folder(out, "reportResultA.txt"))) == 2 + len(rows["A"])


def test_ordered_results_number_rows_without_gaps(spark, data_root):
    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    rows = ordered_results(weekly_revenue_by_site(visits)).collect()
    assert [r.row_no for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.site_id, r.week_year) for r in rows]
    assert keys == sorted(keys)


def test_written_ordered_results_keep_their_order(spark, data_root, scratch):
    import pyarrow.parquet as pq

    visits = read_table(spark, f"{data_root}/sf0.001", "visits")
    returned = write_ordered_results(weekly_revenue_by_site(visits), f"{scratch}/ordered")
    numbers = []
    for part in sorted(glob.glob(f"{scratch}/ordered/part-*.parquet")):
        numbers += pq.read_table(part, columns=["row_no"]).column("row_no").to_pylist()
    assert numbers == list(range(1, len(numbers) + 1))
    assert [r.row_no for r in returned.collect()] == numbers


def test_report_sink_replaces_earlier_reports(spark, data_root):
    from parkledger import queries
    from parkledger.plans.storage import shared_root

    for folder in ("sf0.01", "sf0.001"):
        lines = queries.report_sink(spark, f"{data_root}/{folder}").count()
    written = spark.read.text(f"{shared_root(spark)}/report_sink/latest/reports")
    assert written.count() == lines
