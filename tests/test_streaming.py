"""Streaming jobs resume after a stop without losing or double-counting deliveries."""

from __future__ import annotations

import collections
import datetime
import gzip
import os
import time

import pytest
from pyspark.sql import functions as F

from feedtally.plans.merge import merge_deliveries_by_day, merge_delivery_day, merge_donations, read_donations, read_quarantine
from feedtally.sinks.count_table import (
    CountTableWriter,
    is_applied,
    merge_counts,
    pending_batches,
    read_count_table,
)
from feedtally.sources import landing
from feedtally.streaming import jobs as streams
from tests.test_parsing_rows import FEED_CASES, _feed_line


def _land(root: str, arrived_us: int, name: str, lines: list[str], records: bool = False) -> None:
    folder = f"{root}/arrived_us={arrived_us}/file_name={name}"
    os.makedirs(folder, exist_ok=True)
    if records:
        body = "".join(f"{i + 1}\t{v}\n" for i, v in enumerate(lines))
    else:
        body = "".join(v + "\n" for v in lines)
    with gzip.open(f"{folder}/part-0.gz", "wt", encoding="utf-8") as out:
        out.write(body)


def test_word_counts_stream_restarts(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    _land(landing, 1, "a.txt", ["the cat the", "a\x0bb"])
    streams.word_counts_stream(spark, landing, table, ck).awaitTermination()
    _land(landing, 2, "a.txt", ["the cat the"])
    _land(landing, 3, "b.txt", ["cat."])
    streams.word_counts_stream(spark, landing, table, ck, max_files_per_trigger=1).awaitTermination()
    streams.word_counts_stream(spark, landing, table, ck).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_word_counts(spark, table).collect())
    assert got == [("a\x0bb", 1), ("cat", 2), ("cat.", 1), ("the", 4)]


def test_typed_ingest_stream_and_quarantine(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ck"
    _land(landing, 10, "e.tsv", FEED_CASES[:10], records=True)
    streams.typed_event_ingest_stream(spark, landing, out, ck).awaitTermination()
    _land(landing, 20, "e.tsv", FEED_CASES[10:], records=True)
    streams.typed_event_ingest_stream(spark, landing, out, ck).awaitTermination()
    typed = streams.read_outcome(spark, out, "typed", ["line_no", "country", "year"])
    quarantine = streams.read_outcome(spark, out, "quarantine", ["line_no", "reason"])
    assert typed.count() + quarantine.count() == len(FEED_CASES)
    assert sorted(tuple(r) for r in quarantine.collect()) == [
        (2, "day"), (5, "year"), (8, "fields"), (8, "year"), (10, "fields"), (10, "fields")
    ]


def test_typed_ingest_text_stream_counts_line_numbers(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ck"
    _land(landing, 10, "e.tsv", FEED_CASES[:10])
    streams.typed_event_ingest_text_stream(spark, landing, out, ck).awaitTermination()
    _land(landing, 20, "e.tsv", FEED_CASES[10:])
    streams.typed_event_ingest_text_stream(spark, landing, out, ck).awaitTermination()
    streams.typed_event_ingest_text_stream(spark, landing, out, ck).awaitTermination()
    typed = streams.read_outcome(spark, out, "typed", ["line_no", "country", "year"])
    quarantine = streams.read_outcome(spark, out, "quarantine", ["line_no", "reason"])
    assert typed.count() + quarantine.count() == len(FEED_CASES)
    assert sorted(tuple(r) for r in quarantine.collect()) == [
        (2, "day"), (5, "year"), (8, "fields"), (8, "year"), (10, "fields"), (10, "fields")
    ]


def test_typed_ingest_text_stream_replay_replaces_its_output(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/events", f"{scratch}/ck"
    _land(landing, 10, "e.tsv", FEED_CASES)
    streams.typed_event_ingest_text_stream(spark, landing, out, ck).awaitTermination()
    # Forget that micro-batch 0 finished, as if the job had stopped before recording it.
    for name in ("0", ".0.crc"):
        os.remove(f"{ck}/commits/{name}")
    streams.typed_event_ingest_text_stream(spark, landing, out, ck).awaitTermination()
    assert spark.read.parquet(out).count() == len(FEED_CASES)


def test_merge_skips_applied_batches(spark, scratch):
    table = f"{scratch}/table"
    batch = spark.createDataFrame([("US", "2015-01-01", 2)], "country STRING, date STRING, count INT")
    assert merge_counts(spark, table, "b1", batch, ["country", "date"])
    assert not merge_counts(spark, table, "b1", batch, ["country", "date"])
    assert merge_counts(spark, table, "b2", batch, ["country", "date"])
    assert is_applied(spark, table, "b1") and is_applied(spark, table, "b2")
    assert not is_applied(spark, table, "b3")
    candidates = spark.createDataFrame([("b1",), ("b3",)], "batch_id STRING")
    assert [r["batch_id"] for r in pending_batches(spark, table, candidates).collect()] == ["b3"]
    got = read_count_table(spark, table, "country STRING, date STRING, count INT").collect()
    assert [tuple(r) for r in got] == [("US", "2015-01-01", 4)]


def test_count_table_writer_across_restarts(spark, scratch):
    table = f"{scratch}/table"
    schema = "word STRING, count INT"
    first_run = CountTableWriter(table, ["word"])
    assert first_run.merge(spark, "0", spark.createDataFrame([("a", 1), ("b", 2)], schema))
    assert first_run.merge(spark, "1", spark.createDataFrame([("a", 3)], schema))
    assert not first_run.merge(spark, "1", spark.createDataFrame([("a", 3)], schema))
    second_run = CountTableWriter(table, ["word"])
    assert not second_run.merge(spark, "1", spark.createDataFrame([("a", 3)], schema))
    assert second_run.merge(spark, "2", spark.createDataFrame([("c", 5), ("b", 1)], schema))
    got = sorted(tuple(r) for r in read_count_table(spark, table, schema).collect())
    assert got == [("a", 4), ("b", 3), ("c", 5)]
    log = sorted((r["seq"], r["batch_id"]) for r in spark.read.parquet(f"{table}/_commits").collect())
    assert log == [(1, "0"), (2, "1"), (3, "2")]


def test_count_table_deltas_and_compaction(spark, scratch):
    table = f"{scratch}/table"
    schema = "word STRING, count INT"
    expected = collections.Counter()
    writer = CountTableWriter(table, ["word"], compact_every=3)
    for batch in range(8):
        rows = [(w, batch + 1) for w in ("a", "b", f"w{batch % 3}")]
        expected.update({w: c for w, c in rows})
        if batch == 4:
            # A restart between compactions: a new writer picks up the snapshot and its deltas.
            writer = CountTableWriter(table, ["word"], compact_every=3)
        assert writer.merge(spark, str(batch), spark.createDataFrame(rows, schema))
        got = dict(tuple(r) for r in read_count_table(spark, table, schema).collect())
        assert got == dict(expected)
    kinds = [r["kind"] for r in spark.read.parquet(f"{table}/_commits").orderBy("seq").collect()]
    assert kinds == ["delta", "delta", "snapshot", "delta", "delta", "snapshot", "delta", "delta"]
    assert not merge_counts(spark, table, "7", spark.createDataFrame([("a", 1)], schema), ["word"], compact_every=3)


def test_incremental_merge_by_arrival_day(spark, scratch):
    day = 86_400_000_000
    rows = [(f"f{i}.tsv", 1_420_070_400_000_000 + (i % 3) * day + i, 1, _feed_line("20150101", "2015", "US", "x"))
            for i in range(9)]
    lines = spark.createDataFrame(rows, "file_name STRING, arrived_us LONG, line_no INT, value STRING").select(
        "file_name", F.timestamp_micros("arrived_us").alias("arrived_at"), "line_no", "value"
    )
    table = f"{scratch}/table"
    first = datetime.date(2015, 1, 2)
    assert merge_delivery_day(spark, lines, table, first)
    assert merge_deliveries_by_day(spark, lines, table) == ["2015-01-01", "2015-01-03"]
    assert merge_deliveries_by_day(spark, lines, table) == []
    assert not merge_delivery_day(spark, lines, table, first)
    got = read_count_table(spark, table, "country STRING, date STRING, count INT").collect()
    assert [tuple(r) for r in got] == [("US", "2015-01-01", 9)]
    log = sorted((r["seq"], r["batch_id"]) for r in spark.read.parquet(f"{table}/_commits").collect())
    assert log == [(1, "2015-01-02"), (2, "2015-01-01"), (3, "2015-01-03")]


def test_donation_ingest_stream_restarts(spark, scratch):
    landing, root, ck = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ck"
    # Made-up donation export lines, including rejects.
    _land(landing, 1, "d.tsv", ["d1\tp1\tOslo", "d4,p4,Bern", "", "d2\t\tRome\textra"])
    streams.donation_ingest_stream(spark, landing, root, ck).awaitTermination()
    _land(landing, 2, "d.tsv", ["d1\tp1\tOslo", "d3\tp3\t"])
    streams.donation_ingest_stream(spark, landing, root, ck).awaitTermination()
    streams.donation_ingest_stream(spark, landing, root, ck).awaitTermination()
    rows = sorted(tuple(r) for r in streams.read_ingested_donations(spark, root).collect())
    assert rows == [("d1", "d1", "p1", "Oslo"), ("d1", "d1", "p1", "Oslo"), ("d2", "d2", "", "Rome")]
    assert tuple(streams.donation_ingest_totals(spark, root).first()) == (6, 3, 3)


def test_daily_counts_and_count_rows_streams(spark, scratch):
    landing, table, ck = f"{scratch}/feed", f"{scratch}/table", f"{scratch}/ck"
    _land(landing, 1, "e.tsv", FEED_CASES[:7])
    streams.daily_event_counts_stream(spark, landing, table, ck).awaitTermination()
    _land(landing, 2, "e.tsv", FEED_CASES[7:])
    streams.daily_event_counts_stream(spark, landing, table, ck).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_daily_counts(spark, table).collect())
    assert got == [
        ("", "2015-01-01", 2), ("CH", "2016-02-29", 1), ("FR", "2014-05-05", 1),
        ("UK", "2015-01-02", 1), ("US", "2015-01-01", 5), ("US", "2015-13-99", 1),
        ("us", "2015-01-01", 1),
    ]
    counts_landing, out, ck2 = f"{scratch}/counts", f"{scratch}/rows", f"{scratch}/ck2"
    _land(counts_landing, 1, "c.tsv", ["US\t20150101\t3", "country\tdate\tcount"])
    streams.counts_text_to_parquet_stream(spark, counts_landing, out, ck2).awaitTermination()
    _land(counts_landing, 2, "c.tsv", ["US\t20150101\t3"])
    streams.counts_text_to_parquet_stream(spark, counts_landing, out, ck2).awaitTermination()
    rows = streams.read_outcome(spark, out, streams.ROWS, ["country", "date", "count"]).collect()
    assert sorted(tuple(r) for r in rows) == [("US", "20150101", 3), ("US", "20150101", 3)]
    bad = streams.read_outcome(spark, out, "quarantine", ["reason", "value"]).collect()
    assert [tuple(r) for r in bad] == [("count", "country\tdate\tcount")]


def test_streams_read_old_files(spark, scratch):
    """A file landed late with an old modification time counts like any other."""
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    _land(landing, 1, "a.txt", ["new"])
    streams.word_counts_stream(spark, landing, table, ck).awaitTermination()
    _land(landing, 2, "b.txt", ["old"])
    month_ago = time.time() - 30 * 86_400
    os.utime(f"{landing}/arrived_us=2/file_name=b.txt/part-0.gz", (month_ago, month_ago))
    streams.word_counts_stream(spark, landing, table, ck).awaitTermination()
    assert dict(tuple(r) for r in streams.read_word_counts(spark, table).collect()) == {"new": 1, "old": 1}


def test_two_streams_feed_one_output(spark, scratch):
    """Both start at micro-batch 0; neither takes the other's for its own."""
    for stream in ("one", "two"):
        _land(f"{scratch}/{stream}", 1, "f", [*FEED_CASES, "d1\tp1\tOslo"])
        for job, out in (
            (streams.word_counts_stream, "words"),
            (streams.donation_ingest_stream, "donations"),
            (streams.typed_event_ingest_text_stream, "events"),
        ):
            for _ in range(2):
                job(spark, f"{scratch}/{stream}", f"{scratch}/{out}", f"{scratch}/ck-{stream}-{out}").awaitTermination()
    assert spark.read.parquet(f"{scratch}/events").count() == 2 * (len(FEED_CASES) + 1)
    assert streams.donation_ingest_totals(spark, f"{scratch}/donations").first()["processed"] == 2 * (len(FEED_CASES) + 1)
    assert streams.read_word_counts(spark, f"{scratch}/words").filter("word = 'Oslo'").first()["count"] == 2


def test_damaged_records_are_quarantined_with_their_text(spark, scratch):
    """Made-up capture records, two of them cut short; the job restarts in between."""
    landing, out, ck = f"{scratch}/landing", f"{scratch}/rejects", f"{scratch}/ck"
    for arrived, records in ((1, ["7\tshort line", "12"]), (2, ["no number\there", f"3\t{FEED_CASES[0]}"])):
        folder = f"{landing}/arrived_us={arrived}/file_name=e.tsv"
        os.makedirs(folder)
        with open(f"{folder}/part-0", "w", encoding="utf-8") as file:
            file.write("\n".join(records))
        streams.event_rejects_stream(spark, landing, out, ck).awaitTermination()
    rows = spark.read.parquet(out).select("line_no", "value").collect()
    assert sorted(map(tuple, rows), key=str) == [(7, "short line"), (None, "12"), (None, "no number\there")]


def test_merge_waits_for_the_end_of_a_day(spark, scratch):
    """Two deliveries of one day, with a merge attempted between them, both count."""
    table, start = f"{scratch}/table", 1_420_070_400_000_000

    def delivered(*hours: int):
        rows = [(f"f{h}", start + h * 3_600_000_000, 1, _feed_line("20150101", "2015", "US", "x")) for h in hours]
        return spark.createDataFrame(rows, "file_name STRING, us LONG, line_no INT, value STRING").select(
            "file_name", F.timestamp_micros("us").alias("arrived_at"), "line_no", "value"
        )

    assert merge_deliveries_by_day(spark, delivered(1), table, before=datetime.date(2015, 1, 1)) == []
    assert merge_deliveries_by_day(spark, delivered(1, 20), table, before=datetime.date(2015, 1, 2)) == ["2015-01-01"]
    assert streams.read_daily_counts(spark, table).first()["count"] == 2


def test_counts_beyond_32_bits(spark, scratch):
    """Refused as int whether or not casts are checked, kept as bigint."""
    half = (1 << 31) - 1
    for count_type in ("int", "bigint"):
        for checked in ("true", "false"):
            table = f"{scratch}/{count_type}-{checked}"
            batch = spark.createDataFrame([("a", half), ("a", half)], f"word STRING, count {count_type}")
            spark.conf.set("spark.sql.ansi.enabled", checked)
            try:
                if count_type == "int":
                    with pytest.raises(Exception, match="does not fit into int"):
                        merge_counts(spark, table, "b", batch, ["word"])
                else:
                    merge_counts(spark, table, "b", batch, ["word"])
                    assert streams.read_word_counts(spark, table, "bigint").first()["count"] == 2 * half
            finally:
                spark.conf.unset("spark.sql.ansi.enabled")


def test_donation_merge_keeps_newest_versions(spark, scratch):
    """Made-up donation lines; batches may come again, or in another order."""
    rows = [
        ("a", 1, 1, "d1\tp1\tOslo"), ("a", 1, 2, "d2\tp1\tRome"), ("a", 1, 3, "\tp\tc"), ("b", 1, 1, "d1\tp2\tBern"),
        ("a", 2, 1, "d2\t\tLima"), ("a", 2, 2, "d3,p"), ("a", 2, 3, "d3\tp3\tKyiv"), ("a", 2, 4, "d3\tp4\tKyiv"),
    ]
    lines = spark.createDataFrame(rows, "file_name STRING, us LONG, line_no INT, value STRING").withColumn(
        "arrived_at", F.timestamp_micros("us")
    )
    expected = {("d1", "p2", "Bern"), ("d2", "", "Lima"), ("d3", "p4", "Kyiv")}
    for name, batches in (("ordered", (1, 2)), ("mixed", (2, 1, 2))):
        for us in batches:
            merge_donations(spark, lines.filter(F.col("us") == us).drop("us"), f"{scratch}/{name}", f"{scratch}/q-{name}")
        table = read_donations(spark, f"{scratch}/{name}")
        assert {(r["donation_id"], r["project_id"], r["donor_city"]) for r in table.collect()} == expected
        # Merged again or not, a bad line is set aside once.
        assert sorted(r["value"] for r in read_quarantine(spark, f"{scratch}/q-{name}").collect()) == ["\tp\tc", "d3,p"]


def test_donation_archives_are_merged(spark, scratch):
    """Nine micro-batches of made-up lines, over a restart, leave few folders and every entry."""
    landing, root, ck = f"{scratch}/landing", f"{scratch}/archive", f"{scratch}/ck"
    for first, last in ((0, 5), (5, 9)):
        for i in range(first, last):
            _land(landing, i, "d.tsv", [f"d{i}\tp\tOslo", "bad"])
        streams.donation_ingest_stream(
            spark, landing, root, ck, max_files_per_trigger=1, archives_per_level=2
        ).awaitTermination()
    assert sorted(r["key"] for r in streams.read_ingested_donations(spark, root).collect()) == [f"d{i}" for i in range(9)]
    assert tuple(streams.donation_ingest_totals(spark, root).first()) == (18, 9, 9)
    assert len(streams._live_archives(streams._archive_commits(spark, root))) == 2


def test_listing_tasks_do_not_grow_with_the_deliveries(spark, scratch):
    for i in range(90):
        folder = f"{scratch}/arrived_us={i}/file_name=f{i}"
        os.makedirs(folder)
        with open(f"{folder}/part.txt", "w") as file:
            file.write("line\n")
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    landing.stream_landed_text(spark, scratch)
    stages = [stage for job in set(tracker.getJobIdsForGroup()) - before for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= landing.MAX_LISTING_TASKS


def test_deliveries_are_named_by_paths_not_by_partitions(spark, scratch):
    """Working out partitions takes the square of the deliveries; odd made-up names stay as they were."""
    names = ["a b.tsv", "50%.x", "%41", "100%25", "a:b=c/d", "ü+é #?", "%%41"]
    rows = [(i, name, f"{i}") for i, name in enumerate(names)]
    delivered = spark.createDataFrame(rows, "arrived_us LONG, file_name STRING, value STRING")
    delivered.write.partitionBy("arrived_us", "file_name").text(f"{scratch}/landing")
    lines = landing.read_landed_text(spark, f"{scratch}/landing")
    found = lines.select(F.unix_micros("arrived_at"), "file_name", "value").collect()
    assert sorted(map(tuple, found)) == rows
    for landed in (lines, landing.stream_landed_text(spark, f"{scratch}/landing")):
        assert "file_name#" not in landed._jdf.queryExecution().analyzed().collectLeaves().mkString()
