import os

import pytest
from pyspark.sql import functions as F

from feedline.plans import reports
from feedline.sources.key_value import read_written_lines, write_key_value
from feedline.sources.text_files import read_text_files
from tests.conftest import landing_rows


def test_key_value_lines_are_globally_sorted_across_files(spark, tmp_path):
    keys = ["b", "a", "", "Z", "10", "9", "é", "ab"] * 3
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k STRING, v BIGINT").repartition(5)
    counts = df.groupBy("k").agg(F.count("*").alias("n"))
    out = str(tmp_path / "kv")
    write_key_value(counts, out, "k", "n", max_lines_per_file=2)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    assert len(parts) >= 2
    lines = [r.line for r in read_written_lines(spark, out).orderBy("pos").collect()]
    expected_keys = sorted(set(keys), key=lambda s: s.encode("utf-8"))
    assert lines == [f"{k}\t3" for k in expected_keys]
    assert lines[0] == "\t3"


def test_writer_refuses_existing_folder(spark, tmp_path):
    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("old\n")
    df = spark.createDataFrame([("a", 1)], "k STRING, v BIGINT")
    with pytest.raises(Exception):
        write_key_value(df, str(out), "k", "v")
    assert sorted(os.listdir(out)) == ["keep.txt"]


def test_value_less_lines_keep_their_tab(spark, tmp_path):
    df = spark.createDataFrame([("Gold",), ("Golden",)], "title STRING")
    out = str(tmp_path / "titles")
    write_key_value(df, out, "title")
    assert [r.line for r in read_written_lines(spark, out).orderBy("pos").collect()] == ["Gold\t", "Golden\t"]


def test_summary_row_is_written_last(spark, tmp_path):
    lines = landing_rows(spark, ["zz yy zz", "AverageCount"])
    root = str(tmp_path / "out")
    report = next(r for r in reports.REPORTS if r.name == "token_count_with_average")
    reports.write_report(spark, report, report.build(lines), root)
    got = [r.line for r in read_written_lines(spark, f"{root}/{report.name}").orderBy("pos").collect()]
    assert got == ["AverageCount\t1", "yy\t1", "zz\t2", "AverageCount\t1"]


def test_runner_restart_writes_only_missing_reports(spark, tmp_path, data_dir):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "reports")
    from feedline.sources.landing import read_landing

    first = reports.REPORTS[0]
    assert reports.write_report(spark, first, first.build(read_landing(spark, root, first.table).select("line")), out)
    stamp = {p: os.path.getmtime(os.path.join(out, first.name, p)) for p in os.listdir(os.path.join(out, first.name))}
    result = {r.report: r.rows for r in reports.run_all_reports(spark, root, out).collect()}
    assert set(result) == {r.name for r in reports.REPORTS}
    assert {p: os.path.getmtime(os.path.join(out, first.name, p)) for p in stamp} == stamp
    again = {r.report: r.rows for r in reports.run_all_reports(spark, root, out).collect()}
    assert again == result
    assert result["token_count"] > 0


def test_read_text_files_keeps_source_and_odd_lines(spark, tmp_path):
    # Made-up files for the test, with control characters on purpose.
    root = tmp_path / "landing"
    (root / "a" / "b").mkdir(parents=True)
    (root / "a" / "b" / "one.txt").write_bytes("x y\n\n  \n\x0bvt\x0c\nno break\n".encode("utf-8"))
    (root / "two.txt").write_bytes(b"last line without newline")
    (root / "empty.txt").write_bytes(b"")
    got = sorted(tuple(r) for r in read_text_files(spark, str(root)).collect())
    assert got == sorted([
        ("a/b/one.txt", "x y"), ("a/b/one.txt", ""), ("a/b/one.txt", "  "),
        ("a/b/one.txt", "\x0bvt\x0c"), ("a/b/one.txt", "no break"),
        ("two.txt", "last line without newline"),
    ])


def test_readings_table_and_quarantine(spark, tmp_path):
    from feedline.plans import temperatures

    # Made-up readings for the test, some deliberately malformed.
    lines = landing_rows(spark, ["date,station,temp", "2020-01-05,S1,-3", "2021-02-01,S2,+4", "93,S1,1", None])
    temperatures.write_readings_table(temperatures.typed_readings(lines), str(tmp_path / "readings"))
    assert sorted(p for p in os.listdir(tmp_path / "readings") if p.startswith("year=")) == ["year=2020", "year=2021"]
    back = spark.read.parquet(str(tmp_path / "readings")).where("year = '2020'")
    assert [(r.station, r.temperature) for r in back.collect()] == [("S1", -3)]
    temperatures.quarantine_then_report(lines, str(tmp_path / "quarantine"), str(tmp_path / "report"))
    reasons = sorted(r.reason for r in spark.read.parquet(str(tmp_path / "quarantine")).collect())
    assert reasons == ["bad_temperature", "null_line", "short_date"]
    report = [r.line for r in read_written_lines(spark, str(tmp_path / "report")).orderBy("pos").collect()]
    assert report == ["2020\t-3", "2021\t4"]


def test_paths_of_text_files_are_decoded(spark, tmp_path):
    for name in ("my book.txt", "a+b %41.txt"):
        target = tmp_path / "root dir" / "sub dir" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("line\n")
    found = read_text_files(spark, str(tmp_path / "root dir")).collect()
    assert sorted(r["path"] for r in found) == ["sub dir/a+b %41.txt", "sub dir/my book.txt"]
