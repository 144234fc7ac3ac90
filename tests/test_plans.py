"""The physical plans have the shape the design relies on.

The flagship reads only the columns it needs, evaluates no Python, and
shuffles the events once by key, then the partially aggregated statistics
once by bucket. With hot keys present, their rows take a second branch cut
into time slices.
"""

from __future__ import annotations

from sessionlens.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_prunes_columns_and_stays_in_the_jvm(spark, data_root):
    df = reports.session_stats(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<sid:string,time:bigint>" in text
    assert "words" not in text.split("ReadSchema")[1].split("\n")[0]
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    assert text.count("Exchange hashpartitioning") == 2
    assert "Join" not in text
    assert "Exchange hashpartitioning(sid" in text and "Exchange hashpartitioning(bucket_ms" in text
    assert "partial_percentile" in text


def test_hot_keys_are_sliced_by_time(spark):
    from sessionlens.operators.sessions import sessionize

    rows = [("hot", t * 1000) for t in range(300)] + [("cold", 5)]
    df = spark.createDataFrame(rows, "sid string, time long")
    text = plan_text(sessionize(df, hot_min_rows=100))
    assert "Exchange hashpartitioning(sid#" in text
    assert "_sl_slice" in text
    got = {r.sid: (r.event_count, r.duration_ms) for r in sessionize(df, hot_min_rows=100).collect()}
    assert got == {"hot": (300, 299000), "cold": (1, 0)}


def test_filters_reach_the_scan(spark, data_root):
    df = reports.query_log(spark, f"{data_root}/sf0.001").where("time > 0").select("sid")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(time), GreaterThan(time,0)]" in text


def test_hot_rows_are_shuffled_once_in_numbering(spark):
    from pyspark.sql import functions as F

    from sessionlens.operators.ordering import number_within_group

    rows = [("hot", t, "w") for t in range(200)] + [(None, t, "w") for t in range(150)] + [("cold", 1, "x")]
    df = spark.createDataFrame(rows, "sid string, time long, words string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_within_group(
            df, key="sid", order=[F.col("time")], slice_by=F.floor(F.col("time") / 50), hot_min_rows=100
        )
        text = plan_text(numbered)
        # The hot rows are exchanged once, by (key, null flag, slice), for the
        # window; the join that adds slice offsets sits directly on that
        # window, so only the small offsets table is shuffled for it.
        lines = text.splitlines()
        join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
        first_exchange = next(i for i in range(join + 1, len(lines)) if "Exchange" in lines[i])
        between = lines[join + 1 : first_exchange]
        assert between and all(any(op in line for op in ("Window", "Sort", "Project")) for line in between)
        assert "Exchange hashpartitioning(_sl_k" in lines[first_exchange]
        got = {(r.sid, r.time): r.pos for r in numbered.collect()}
        assert got[("hot", 199)] == 200 and got[(None, 149)] == 150 and got[("cold", 1)] == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
