"""Load delivered log files into a typed table of queries, each query once.

A file is loaded when it holds exactly the lines that its announcement states. Until then it is
held back whole and listed with the reason. Lines that were sent again, in the same or another
file, become one query with a number of copies. The job may be run again at any time: files
that are loaded already are left alone, so a run without new complete files changes nothing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.times import MS_PER_DAY, bucket_floor
from sessionlens.operators.checks import check_group_counts
from sessionlens.plans.logs import PARSED_LINES_CTE
from sessionlens.sources.logs import bad_lines, parse_log, read_log_files
from sessionlens.sources.tables import scratch_path
from sessionlens.sources.versions import VersionedParts

QUERIES = "file string, line_no long, sid string, time long, words string, copies long, day_ms long"
FILES = "file string"
BAD_LINES = "file string, line_no long, line string, reason string"
HELD_BACK = "file string, stated_lines long, actual_lines long, problem string"
LOADED_QUERIES_SQL = f"""WITH {PARSED_LINES_CTE},
complete AS (
  SELECT file FROM (SELECT file, count(*) AS n FROM log_lines GROUP BY file) l
  JOIN (SELECT DISTINCT file, stated_lines FROM log_manifest) m USING (file) WHERE n = stated_lines),
numbered AS (
  SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY sid, time, words) AS copies
  FROM good JOIN complete USING (file) WINDOW w AS (PARTITION BY sid, time, words ORDER BY file, line_no))
SELECT file, line_no, sid, time, words, copies, time - time % {MS_PER_DAY} AS day_ms FROM numbered WHERE place = 1"""

LAST_DAY_MS = 130 * 365 * MS_PER_DAY  # about the year 2100


class LogTable:
    """The loaded log under ``root``, as its last complete load left it."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedParts(spark, root)

    def _rows(self, kind: str, schema: str) -> DataFrame:
        return self.store.read([f for part, f in self.store.parts().items() if part.startswith(f"{kind}=")], schema)

    def queries(self) -> DataFrame:
        """``file, line_no`` of the first line, ``sid, time, words``, the number of ``copies``, and ``day_ms``."""
        return self._rows("day", QUERIES)

    def loaded_files(self) -> DataFrame:
        return self._rows("files", FILES)

    def bad_lines(self) -> DataFrame:
        """The lines of loaded files that are no queries, with the reason."""
        return self._rows("bad", BAD_LINES)

    def held_back(self) -> DataFrame:
        """Files not loaded yet: missing, unannounced or with a wrong number of lines."""
        return self._rows("held", HELD_BACK)


def _differ(a: DataFrame, b: DataFrame) -> bool:
    return not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty())


def load_logs(spark: SparkSession, source_dir: str, announcements: DataFrame, table_dir: str) -> LogTable:
    """Add the new complete files under ``source_dir`` to the table in ``table_dir`` and return it.

    ``announcements`` has ``file`` and ``stated_lines``; equal ones count once. Only days that new
    lines fall on are rewritten. They are stored by day; days before 1970 and after 2100, from broken
    clocks, share one place. All changes of a run become visible together, or none.
    """
    table = LogTable(spark, table_dir)
    stored = table.store.parts()
    version = max(table.store.versions(), default=-1) + 1
    lines = read_log_files(spark, source_dir, keep=True)
    problems = check_group_counts(
        announcements.select("file", "stated_lines"), lines.select("file"), key="file", stated="stated_lines", actual="actual_lines"
    )
    loaded = table.loaded_files()
    held = _write(problems.join(loaded, "file", "left_anti"), scratch_path(spark, "held-back"))
    wanted = announcements.select("file").distinct().join(held, "file", "left_anti").join(loaded, "file", "left_anti")
    files = _write(wanted, scratch_path(spark, "new-files"))
    changed = {}
    if _differ(held, table.held_back()):
        changed["held=all"] = _folder_of(held, table)
    if not files.isEmpty():
        fresh = _write(lines.join(files, "file", "left_semi"), scratch_path(spark, "new-lines"))
        changed |= _add_queries(table.store, stored, parse_log(fresh, on_error="drop"))
        changed[f"files={version}"] = _folder_of(files, table)
        changed[f"bad={version}"] = _folder_of(bad_lines(fresh), table)
    if changed:
        table.store.publish(version, changed)
    return table


def _write(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read again, so that it is computed once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _folder_of(df: DataFrame, table: LogTable) -> str:
    folder = table.store.new_folder()
    df.write.parquet(folder)
    return folder


def _add_queries(store: VersionedParts, stored: dict[str, str], good: DataFrame) -> dict[str, str]:
    """New folders for the days of ``good``, with what is stored for them and the new lines together."""
    day = F.col("day_ms")
    place = F.when(day.between(0, LAST_DAY_MS), day).otherwise(-1)
    fresh = good.select("file", "line_no", "sid", "time", "words", F.lit(1).cast("long").alias("copies"), bucket_floor("time", MS_PER_DAY).alias("day_ms"))
    days = [r.part for r in fresh.select(place.alias("part")).distinct().collect()]
    old = store.read([stored[f"day={d}"] for d in days if f"day={d}" in stored], QUERIES)
    first = F.min(F.struct("file", "line_no")).alias("first")
    once = old.unionByName(fresh).groupBy("sid", "time", "words", "day_ms").agg(first, F.sum("copies").alias("copies"))
    rows = once.select("first.*", "sid", "time", "words", "copies", "day_ms", place.alias("part"))
    return {f"day={day}": folder for day, folder in store.write(rows, days, order="time").items()}


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m sessionlens.plans.loads LOGS ANNOUNCEMENTS TABLE``."""
    parser = argparse.ArgumentParser(description="Load complete log files into a table of queries.")
    parser.add_argument("source_dir", help="folder of tab-separated log files")
    parser.add_argument("announcements", help="Parquet table with file and stated_lines")
    parser.add_argument("table_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("log-load").getOrCreate()
    load_logs(spark, args.source_dir, spark.read.parquet(args.announcements), args.table_dir).held_back().show(100, False)


if __name__ == "__main__":
    main()
