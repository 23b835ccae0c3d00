"""Tables that later and late deliveries correct, against replays in Python, and searches of the free text."""

from __future__ import annotations

import collections
import glob
import random

import pytest
from pyspark.sql import functions as F

from feedtally.operators import events, words
from feedtally.plans import jobs, merge
from feedtally.sinks.version_table import merge_versions, read_version_table
from feedtally.sources.tables import read_line_table
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows
from tests.test_parsing_rows import _feed_line

LINES = "file_name STRING, us LONG, line_no INT, value STRING"


def as_lines(spark, rows):
    return spark.createDataFrame(rows, LINES).withColumn("arrived_at", F.timestamp_micros("us")).drop("us")


@pytest.mark.parametrize("seed", range(2))
def test_corrected_counts_equal_those_of_the_latest_deliveries(spark, scratch, seed):
    """Made-up deliveries in random order and groups; some hold nothing to count, and some batches run again."""
    draw = random.Random(seed)
    deliveries = {
        (f"f{draw.randrange(4)}", us): [
            _feed_line(f"2015010{draw.randrange(1, 4)}", draw.choice(["2015", "2015", "1999"]), draw.choice(["US", "FR"]), "end")
            for _ in range(draw.randrange(4))
        ]
        + ["no event"]
        for us in range(1, 11)
    }
    latest = {name: max(us for other, us in deliveries if other == name) for name, _ in deliveries}
    expected = collections.Counter()
    for (name, us), lines in deliveries.items():
        for line in lines if us == latest[name] else []:
            fields = line.split("\t")
            if len(fields) > 51 and fields[3] == "2015":
                expected[fields[51], f"2015-01-{fields[1][6:]}"] += 1
    order = draw.sample(list(deliveries), len(deliveries))
    batches = [order[:4], order[4:5], order[5:]]
    for number in (0, 1, 0, 2, 1):
        # The last line of each delivery was captured twice.
        rows = [(*key, i + 1, line) for key in batches[number] for i, line in enumerate(deliveries[key])]
        rows += [(*key, len(deliveries[key]), deliveries[key][-1]) for key in batches[number]]
        merge.merge_corrected_deliveries(spark, as_lines(spark, rows), f"{scratch}/table", f"b{number}")
    found = merge.read_corrected_counts(spark, f"{scratch}/table").collect()
    assert {(row["country"], row["date"]): row["count"] for row in found} == dict(expected)


def test_a_batch_that_failed_before_its_commit_counts_once(spark, scratch, monkeypatch):
    lines = as_lines(spark, [("f", 1, 1, _feed_line("20150101", "2015", "US", "end"))])
    with monkeypatch.context() as broken:
        broken.setattr(merge, "merge_counts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge.merge_corrected_deliveries(spark, lines, f"{scratch}/table", "b")
    for _ in range(2):
        merge.merge_corrected_deliveries(spark, lines, f"{scratch}/table", "b")
    newer = as_lines(spark, [("f", 2, 1, _feed_line("20150102", "2015", "US", "end"))])
    merge.merge_corrected_deliveries(spark, newer, f"{scratch}/table", "c")
    assert spark_rows(merge.read_corrected_counts(spark, f"{scratch}/table")) == [("US", "2015-01-02", 1)]


@pytest.mark.parametrize("seed", range(2))
def test_donation_history_equals_a_replay(spark, scratch, seed):
    """Made-up donations whose deliveries are loaded in random order, one of them twice."""
    draw = random.Random(seed)
    rows = [
        (f"f{draw.randrange(2)}", us, line_no, f"d{draw.randrange(3)}\tp{draw.randrange(2)}\tOslo")
        for us in range(1, 13)
        for line_no in (1, 2, 3)
    ]
    states = collections.defaultdict(dict)
    for name, us, line_no, value in sorted(rows, key=lambda row: (row[1], row[0], row[2])):
        donation, *state = value.split("\t")
        states[donation][us] = tuple(state)
    expected = []
    for donation, arrivals in states.items():
        spans = [(us, state) for us, state in arrivals.items()]
        spans = [span for before, span in zip([(0, None), *spans], spans) if before[1] != span[1]]
        ends = [us for us, _ in spans[1:]] + [None]
        expected += [(donation, us, end, *state) for (us, state), end in zip(spans, ends)]
    arrivals = draw.sample(range(1, 13), 12)
    for batch in (arrivals[:5], arrivals[5:6], arrivals[:5], arrivals[6:]):
        merge.merge_donation_history(spark, as_lines(spark, [row for row in rows if row[1] in batch]), f"{scratch}/table")
    assert_same_bag(spark_rows(merge.read_donation_history(spark, f"{scratch}/table")), expected)


def test_small_merges_write_small_changes(spark, scratch):
    table, many = f"{scratch}/table", spark.range(100_000).selectExpr("id", "1 AS version")
    merge_versions(spark, table, many, ["id"], ["version"], compact_every=3)
    for version in (2, 3, 4):
        merge_versions(spark, table, spark.createDataFrame([(7, version)], "id LONG, version INT"), ["id"], ["version"], compact_every=3)
        newest = read_version_table(spark, table, ["id"], ["version"])
        assert newest.count() == 100_000 and newest.filter("id = 7").first()["version"] == version
    sizes = [spark.read.parquet(path).count() for path in sorted(glob.glob(f"{table}/*/0*"), key=lambda p: p.rpartition("/")[2])]
    assert sizes == [100_000, 1, 100_000, 1]


def test_phrases_are_found_through_the_index(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    jobs.place_index_job(read_line_table(spark, data_dir, "text_lines"), f"{scratch}/index")
    names, expected = duckdb_rows(words.PHRASE_SEARCH_SQL, data_dir)
    found = jobs.search_phrases(spark, f"{scratch}/index")
    assert found.columns == names and expected
    assert_same_bag(spark_rows(found), expected)


def test_odd_phrases(spark, scratch):
    """Lines made up for the test, one of them captured twice."""
    rows = [("a", 1, 1, "the the  the\tend"), ("a", 1, 1, "the the  the\tend"), ("a", 1, 2, "The the, the"), ("a", 1, 3, "")]
    jobs.place_index_job(as_lines(spark, rows), f"{scratch}/index")
    found = jobs.search_phrases(spark, f"{scratch}/index", ["the the", " the\tthe", "the the", "", " ", "the end", "gone"])
    counted = collections.Counter((row["phrase"], row["line_no"], row["position"]) for row in found.collect())
    assert counted == {("the the", 1, 1): 2, ("the the", 1, 2): 2, (" the\tthe", 1, 1): 2, (" the\tthe", 1, 2): 2, ("the end", 1, 3): 2}
    assert jobs.search_phrases(spark, f"{scratch}/index", []).count() == 0


def test_tasks_of_a_phrase_search_hold_bounded_places(spark, scratch, monkeypatch):
    """More text is sorted and counted by more tasks, not by larger ones."""
    monkeypatch.setattr(jobs, "PLACES_PER_TASK", 100)
    monkeypatch.setattr(words, "STARTS_PER_TASK", 100)
    lines = as_lines(spark, [("a", 1, i, "the end of the day") for i in range(1000)])
    with jobs.session_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        jobs.place_index_job(lines, f"{scratch}/index")
    assert len(glob.glob(f"{scratch}/index/*.parquet")) > 40
    found = jobs.search_phrases(spark, f"{scratch}/index", ["of the"])
    assert found.rdd.getNumPartitions() == 31
    assert sorted((row["line_no"], row["position"]) for row in found.collect()) == [(i, 3) for i in range(1000)]


def test_spelling_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(2)
    vocabulary = {"".join(draw.choices("ab\u00e9\U00010400", k=draw.randrange(1, 6))) for _ in range(150)} | {"x" * 3000, "x" * 3001}
    rows = [("f", 1, i, f"({word.capitalize()}, {word}! {word}-{word} 7") for i, word in enumerate(vocabulary)]
    lowered = {word.lower() for word in vocabulary}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    found = {frozenset((row["word"], row["variant"])) for row in words.spelling_variants(as_lines(spark, rows)).collect()}
    assert found == {frozenset((a, b)) for a in lowered for b in lowered if near(a, b)}


def test_corrected_counts_sql_reads_latest_deliveries_only(data_root):
    latest = duckdb_rows(events.DAILY_EVENT_COUNTS_CORRECTED_SQL, f"{data_root}/odd")[1]
    everything = duckdb_rows(events.DAILY_EVENT_COUNTS_SQL, f"{data_root}/odd")[1]
    assert 0 < sum(row[2] for row in latest) < sum(row[2] for row in everything)
