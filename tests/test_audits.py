"""Audit reports on small hand-built rows: publication lag, donation id collisions, redeliveries."""

from __future__ import annotations

import collections
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtally.operators import deliveries, donations, events

DAY = 86_400_000_000
START = 1_420_070_400_000_000


def _feed_line(day: str, year: str, country: str, published: str | None) -> str:
    fields = [""] * 58
    fields[0], fields[1], fields[3], fields[51], fields[57] = "1", day, year, country, "url"
    if published is None:
        return "\t".join(fields[:53])
    fields[56] = published
    return "\t".join(fields)


def _lines(spark, rows):
    """Rows of (file_name, arrival offset in days, line_no, value) as a line table."""
    data = [(f, START + d * DAY, n, v) for f, d, n, v in rows]
    df = spark.createDataFrame(data, "file_name STRING, arrived_us LONG, line_no INT, value STRING")
    return df.select("file_name", F.timestamp_micros("arrived_us").alias("arrived_at"), "line_no", "value")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_publication_lag(spark):
    values = [
        _feed_line("20150101", "2015", "US", "20150101"),
        _feed_line("20150101", "2015", "US", " 20150104 "),
        _feed_line("20141231", "2014", "US", "20150104120000"),
        _feed_line("20150105", "2017", "US", "20150101"),
        _feed_line("20151399", "2015", "US", "20150101"),
        _feed_line("20160229", "2016", "CH", "20160301"),
        _feed_line("20150229", "2015", "CH", "20150301"),
        _feed_line("20150101", "2015", "CH", "201501"),
        _feed_line("20150101", "2015", "CH", None),
        _feed_line("00010101", "2015", "CH", "00010102"),
        _feed_line("20150101", "n/a", "US", "20150101"),
        "",
    ]
    parsed = events.parse_events(_lines(spark, [("f", 0, n, v) for n, v in enumerate(values)]), publication=True)
    got = _bag(events.publication_lag_counts(parsed).fillna(-999, ["lag_days"]))
    assert got == [("CH", -999, 4), ("CH", 1, 1), ("US", -999, 1), ("US", -4, 1), ("US", 0, 1), ("US", 3, 1),
                   ("US", 4, 1)]


def test_publication_lag_keeps_the_daily_parse(spark):
    rows = [("f", 0, n, _feed_line("20150101", "2015", c, "20150102")) for n, c in enumerate(["US", "CH", " US "])]
    lines = _lines(spark, rows)
    plain = events.parse_events(lines)
    wide = events.parse_events(lines, publication=True)
    assert _bag(events.daily_counts(plain)) == _bag(events.daily_counts(wide)) == [
        ("CH", "2015-01-01", 1), ("US", "2015-01-01", 2)
    ]


def test_donation_id_collisions(spark):
    values = [
        "d1\tp1\tOslo", "d1\tp1\tOslo", "d1\tp1\tOslo\textra",
        "d2\tp1\tOslo", "d2\tp1\tOSLO",
        "d3\tp1\tOslo", "d3\tp2\tOslo", "d3\tp2\t Oslo",
        "\tp1\tKyiv", "\tp2\tKyiv",
        "d4\tp1\tRome", "d4,p2,Rome", "d4\tp2",
    ]
    parsed = donations.parse_donations(_lines(spark, [("f", 0, n, v) for n, v in enumerate(values)]))
    assert _bag(donations.donation_id_collisions(parsed)) == [("", 2, 2), ("d2", 2, 2), ("d3", 3, 3)]


def test_redeliveries(spark):
    rows = [
        # a.tsv: delivered three times with the same lines; one capture copy in the second delivery.
        ("a.tsv", 0, 1, "x"), ("a.tsv", 0, 2, "y"),
        ("a.tsv", 2, 1, "x"), ("a.tsv", 2, 2, "y"), ("a.tsv", 2, 2, "y"),
        ("a.tsv", 5, 2, "y"), ("a.tsv", 5, 1, "x"),
        # b.tsv: the second delivery changes one line.
        ("b.tsv", 1, 1, "x"), ("b.tsv", 1, 2, "y"),
        ("b.tsv", 3, 1, "x"), ("b.tsv", 3, 2, "z"),
        # c.tsv: the second delivery lacks a line.
        ("c.tsv", 1, 1, "x"), ("c.tsv", 1, 2, "y"), ("c.tsv", 4, 1, "x"),
        # d.tsv: the same text under swapped line numbers.
        ("d.tsv", 1, 1, "x"), ("d.tsv", 1, 2, "y"), ("d.tsv", 4, 1, "y"), ("d.tsv", 4, 2, "x"),
        # e.tsv: delivered once, with a capture copy.
        ("e.tsv", 0, 1, "x"), ("e.tsv", 0, 1, "x"),
        # f.tsv: two empty lines in both deliveries.
        ("f.tsv", 0, 1, ""), ("f.tsv", 0, 2, ""), ("f.tsv", 1, 1, ""), ("f.tsv", 1, 2, ""),
    ]
    lines = _lines(spark, rows).select(F.lit("feed_lines").alias("source"), "*")
    got = [
        (r["file_name"], r["deliveries"], r["distinct_lines"], r["identical"],
         (r["last_arrived_at"] - r["first_arrived_at"]).days)
        for r in deliveries.redeliveries(lines).collect()
    ]
    assert sorted(got) == [
        ("a.tsv", 3, 2, True, 5), ("b.tsv", 2, 3, False, 2), ("c.tsv", 2, 2, False, 3),
        ("d.tsv", 2, 4, False, 3), ("f.tsv", 2, 2, True, 1),
    ]


def test_redeliveries_separate_sources(spark):
    rows = [("a.tsv", 0, 1, "x"), ("a.tsv", 1, 1, "x")]
    one = _lines(spark, rows[:1]).select(F.lit("feed_lines").alias("source"), "*")
    other = _lines(spark, rows[1:]).select(F.lit("count_lines").alias("source"), "*")
    assert deliveries.redeliveries(one.unionByName(other)).count() == 0


# Small deliveries drawn at random: a few files, arrival days and two-letter lines.
_row = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3), st.integers(1, 3), st.sampled_from(["x", "y"]))


@settings(max_examples=12, deadline=None)
@given(st.lists(_row, min_size=1, max_size=30))
def test_redeliveries_match_brute_force(spark, rows):
    lines = _lines(spark, rows).select(F.lit("t").alias("source"), "*")
    got = sorted((r["file_name"], r["deliveries"], r["distinct_lines"], r["identical"])
                 for r in deliveries.redeliveries(lines).collect())
    sets = collections.defaultdict(lambda: collections.defaultdict(set))
    for f, d, n, v in rows:
        sets[f][d].add((n, v))
    expected = []
    for f, by_day in sets.items():
        if len(by_day) > 1:
            union = set(itertools.chain.from_iterable(by_day.values()))
            same = all(s == union for s in by_day.values())
            expected.append((f, len(by_day), len(union), same))
    assert got == sorted(expected)


def test_fields_are_summed_up_before_they_are_sorted(spark):
    """A thousand lines of 20 fields reach the sort as a few rows for each field, whatever the order of deliveries."""
    rows = [(f"f{i % 2}", 0, i, "\t".join([f" {i}\x00", "", "\u00e9" * (i % 7), *["x"] * 17, "\t"])) for i in range(1000)]
    parts = []
    lines = _lines(spark, rows).coalesce(1)
    batches = lines.select("file_name", "arrived_at", "value").toArrow().to_batches()
    for part in deliveries._batch_profiles(iter(batches)):
        parts.append(part.num_rows)
    assert sum(parts) == 2 * 20 * len(batches)
    found = {(r.file_name, r.position): r[3:] for r in deliveries.field_profile(lines).collect()}
    assert len(found) == 40
    assert found["f0", 0] == (500, 500, 500, 1, 3, "0", "998")
    assert found["f1", 1] == (500, 0, 0, None, None, None, None)
    assert found["f1", 2] == (500, 429, 0, 1, 6, "\u00e9", "\u00e9" * 6)
