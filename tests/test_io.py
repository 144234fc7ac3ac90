"""Log files and text sinks: exact round trips through files on disk."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from sessionlens.functions.lines import bad_reason, is_good
from sessionlens.plans.jobs import run_int_median_job, run_session_stats_job
from sessionlens.sources.logs import bad_lines, parse_log, read_log_files, read_tsv_lines, tsv_lines, write_tsv


def write_files(root: str, files: dict[str, list[str]]) -> None:
    for rel, lines in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


# The known five-row example log, with two bad lines made up for the test.
LOG = {
    "2025-06-02/00/h1-0.tsv": ["A\t10\tword1 word2", "B\t10\tword1", "B\t20\tword2"],
    "2025-06-02/01/h1-1.tsv": ["C\t30\tword3", "C\t20030\tword4", "broken line", "D\tx\ty"],
}


def test_read_log_files_numbers_lines_per_file(spark, scratch):
    write_files(scratch, LOG)
    got = rows_of(read_log_files(spark, scratch).collect())
    expected = rows_of((f, i + 1, line) for f, lines in LOG.items() for i, line in enumerate(lines))
    assert got == expected


def test_session_stats_job_writes_sorted_report_and_quarantine(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, LOG)
    out = os.path.join(scratch, "out")
    report = run_session_stats_job(spark, src, out)
    assert rows_of(report.collect()) == [(0, 2, 1.5, 0.25, 1.5, 1, 2), (20000, 1, 2.0, 0.0, 2.0, 2, 2)]
    text = [line for f in sorted(os.listdir(out)) if f.startswith("part-") for line in open(os.path.join(out, f))]
    assert [t.split("\t")[0] for t in text] == ["0", "20000"]
    bad = rows_of(spark.read.parquet(out + "_bad_lines").collect())
    assert bad == [("2025-06-02/01/h1-1.tsv", 3, "broken line", "field_count"), ("2025-06-02/01/h1-1.tsv", 4, "D\tx\ty", "bad_time")]
    with pytest.raises(Exception, match="already exists"):
        run_session_stats_job(spark, src, out)


def test_int_median_job(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, LOG)
    report = run_int_median_job(spark, src, os.path.join(scratch, "out"), width_s=10)
    assert rows_of(report.collect()) == [(0, 2, 1.5, 1, 0.25, 1.0, 2.0), (20000, 1, 2.0, 2, 0.0, 2.0, 2.0)]
    with pytest.raises(ValueError):
        run_int_median_job(spark, src, os.path.join(scratch, "out2"), width_s=0)


def test_text_sink_keeps_text_verbatim(spark, scratch):
    rows = [("A", 1, "  two  spaces  "), (None, None, "café \"q\""), ("B", -5, None)]
    df = spark.createDataFrame(rows, "sid string, time long, words string")
    out = os.path.join(scratch, "sink")
    write_tsv(df, out)
    assert sorted(r.line for r in read_tsv_lines(spark, out).collect()) == sorted(r.line for r in tsv_lines(df).collect())
    assert sorted(r.line for r in read_tsv_lines(spark, out).collect()) == sorted(
        ["A\t1\t  two  spaces  ", "\t\tcafé \"q\"", "B\t-5\t"]
    )
    with pytest.raises(Exception, match="already exists"):
        write_tsv(df, out)


def test_fail_policy_raises_on_the_sample_log(spark, data_root):
    from sessionlens.plans import logs

    with pytest.raises(Exception, match="bad log line"):
        logs.typed_log_scan(spark, f"{data_root}/sf0.001", on_error="fail").select("sid").collect()
    with pytest.raises(Exception, match="group count check failed"):
        logs.check_group_counts(spark, f"{data_root}/sf0.01", raise_on_problem=True).collect()


def test_line_breaks_and_empty_files(spark, scratch):
    # Files made up for the test: carriage returns (ordinary text), no final break, an empty file.
    with open(os.path.join(scratch, "a.tsv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("A\t1\tx\r\nB\t2\ty\r\n")
    with open(os.path.join(scratch, "b.tsv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("C\t3\tz\n\nD\t4\tw")
    open(os.path.join(scratch, "c.tsv"), "w").close()
    got = rows_of(read_log_files(spark, scratch).collect())
    assert got == rows_of(
        [("a.tsv", 1, "A\t1\tx\r"), ("a.tsv", 2, "B\t2\ty\r"), ("b.tsv", 1, "C\t3\tz"), ("b.tsv", 2, ""), ("b.tsv", 3, "D\t4\tw")]
    )


def test_large_file_is_read_in_parts(spark, scratch):
    # Files made up for the test; a folder name with a space must survive too.
    files = {"a b/big.tsv": [f"A\t{i}\t{'x' * (i % 17)}" for i in range(3000)], "small.tsv": ["B\t1\ty"]}
    write_files(scratch, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        lines = read_log_files(spark, scratch)
        tasks = lines.where("file like 'a b/%'").select(F.spark_partition_id()).distinct().count()
        got = {(r.file, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks > 3
    assert got == {(f, i + 1): line for f, rows in files.items() for i, line in enumerate(rows)}


def test_job_command_line(spark, scratch):
    from sessionlens.plans.jobs import INT_MEDIAN_REPORT_SCHEMA, main, read_report

    src = os.path.join(scratch, "in")
    write_files(src, LOG)
    out = os.path.join(scratch, "out")
    main([src, out, "--int-median", "--width-s", "30"])
    assert rows_of(read_report(spark, out, INT_MEDIAN_REPORT_SCHEMA).collect()) == [(0, 3, 5 / 3, 2, 2 / 9, 1.0, 2.0)]


def test_kept_lines_need_their_files_once(spark, tmp_path):
    for name, text in {"a.tsv": "a\t1\tx\nb\t2\ty\n", "b.tsv": "c\t3\tz"}.items():
        (tmp_path / name).write_text(text)
    lines = read_log_files(spark, str(tmp_path), keep=True)
    (tmp_path / "a.tsv").write_text("changed\n")
    assert rows_of(lines.collect()) == [("a.tsv", 1, "a\t1\tx"), ("a.tsv", 2, "b\t2\ty"), ("b.tsv", 1, "c\t3\tz")]


# The lines of both tests are made up, the bad ones on purpose.
def test_lines_are_numbered_only_where_the_numbers_are_used(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("s\t1\tq\nbad\n")
    (tmp_path / "b.tsv").write_text("bad\nt\t2\tq\n")
    lines = read_log_files(spark, str(tmp_path))
    good = parse_log(lines, on_error="drop").select("sid", "time")
    assert "Join" not in good._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(good.collect()) == [("s", 1), ("t", 2)]
    assert rows_of(bad_lines(lines).select("file", "line_no").collect()) == [("a.tsv", 2), ("b.tsv", 1)]


def test_the_quick_judgement_of_a_line_agrees_with_its_reason(spark):
    times = ["1", "-1", "", "-", "+1", " 1", "1 ", "1\n", "1.0", "--1", "٣", "9" * 18, "9" * 19, "9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809", "0" * 30 + "7"]
    texts = [None, "", "\t", "\t\t", "a\t1", "a\t1\tq\t", "a\n\t1\tq\n", "\t1\t", "a\t1\tq\r"] + [f"a\t{t}\tq" for t in times]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    judged = lines.select("line", is_good(F.col("line")).alias("good"), bad_reason(F.col("line")).isNull().alias("no_reason")).collect()
    assert [r.line for r in judged if r.good is not r.no_reason] == []
    assert sum(r.good for r in judged) == 9
