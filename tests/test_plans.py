"""Plan shape: split once, aggregate before shuffling, prune columns, stay in the JVM."""

from __future__ import annotations

import pytest

from feedtally.operators import counts, events
from feedtally.plans.jobs import session_conf
from feedtally.plans import reports
from feedtally.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture()
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "report",
    [reports.daily_event_counts, reports.typed_events, reports.event_load_summary, reports.raw_daily_event_counts,
     reports.event_counts_by_publication_lag],
)
def test_feed_lines_are_trimmed_once_and_never_split(spark, sf, report):
    plan = _plan(report(spark, sf))
    assert "split(" not in plan
    assert plan.count("rtrim(") == 1


@pytest.mark.parametrize(
    "report", [reports.count_table_totals, reports.donation_records, reports.donation_id_collisions]
)
def test_short_lines_are_split_once(spark, sf, report):
    assert _plan(report(spark, sf)).count("split(") == 1


def test_counts_aggregate_partially_before_the_shuffle(spark, sf):
    text = _formatted(reports.daily_event_counts(spark, sf))
    partial = text.index("partial_count")
    exchange = text.index("Exchange")
    assert partial < exchange or "HashAggregate" in text.split("Exchange")[0]
    assert "Functions [1]: [partial_count(1)]" in text


def test_operators_read_only_the_line(spark, sf):
    lines = read_table(spark, sf, "feed_lines")
    text = _formatted(events.daily_counts(events.parse_events(lines)))
    assert "ReadSchema: struct<value:string>" in text


def test_count_rows_need_no_shuffle(spark, sf):
    lines = read_table(spark, sf, "count_lines")
    assert "Exchange" not in _plan(counts.count_rows(counts.parse_count_lines(lines)))


@pytest.mark.parametrize(
    "report",
    [reports.daily_event_counts, reports.raw_daily_event_counts, reports.typed_events,
     reports.count_table_totals, reports.word_counts, reports.top_words, reports.donation_records,
     reports.event_counts_by_publication_lag, reports.donation_id_collisions, reports.delivery_redeliveries],
)
def test_no_python_evaluation(spark, sf, report):
    plan = _plan(report(spark, sf))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_words_limits_before_ranking(spark, sf):
    text = _plan(reports.top_words(spark, sf))
    assert "TakeOrderedAndProject" in text


def test_redeliveries_shuffle_digests_not_lines(spark, sf):
    text = _formatted(reports.delivery_redeliveries(spark, sf))
    inputs = [
        block.splitlines()[1]
        for block in text.split("\n\n")
        if block.startswith("(") and block.splitlines()[0].endswith(" Exchange")
    ]
    assert len(inputs) >= 3
    assert all(line.startswith("Input") and "value#" not in line for line in inputs)


def test_thin_scan_spreads_a_copied_line_evenly(spark):
    from pyspark.sql import functions as F

    from feedtally.sources.tables import spread_thin_input

    rows = [("f.tsv", None, 1, "the same line")] * 4000
    thin = spark.createDataFrame(rows, "file_name STRING, arrived_at TIMESTAMP, line_no INT, value STRING").coalesce(1)
    spread = spread_thin_input(thin)
    cores = spark.sparkContext.defaultParallelism
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    assert sum(sizes) == 4000 and len(sizes) == cores
    assert max(sizes) < 2 * 4000 / cores


@pytest.mark.parametrize("limit,join", [(200_000, "BroadcastHashJoin"), (0, "SortMergeJoin")])
def test_line_numbering_broadcasts_only_a_small_split_table(spark, scratch, limit, join):
    import os

    from feedtally.sources.landing import read_landed_text_numbered

    folder = f"{scratch}/landing/arrived_us=1/file_name=a.tsv"
    os.makedirs(folder)
    with open(f"{folder}/part-0", "w", encoding="utf-8") as out:
        out.write("a\nb\n")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        numbered = read_landed_text_numbered(spark, f"{scratch}/landing", limit)
        assert join in _plan(numbered)
        assert sorted((r["line_no"], r["value"]) for r in numbered.collect()) == [(1, "a"), (2, "b")]
