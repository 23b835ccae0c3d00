"""Reports without a single exact answer, checked by their laws."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtally.operators import counts, donations, events, words
from feedtally.plans import reports
from tests.helpers import assert_same_bag, duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_donations_by_id_positions(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    ordered = [tuple(r) for r in reports.donations_by_id(spark, data_dir).orderBy("pos").collect()]
    assert [r[0] for r in ordered] == list(range(1, len(ordered) + 1))
    ids = [r[1].encode("utf-8") for r in ordered]
    assert ids == sorted(ids)
    _, expected = duckdb_rows(donations.DONATION_RECORDS_SQL, data_dir)
    assert_same_bag([r[1:] for r in ordered], expected)


def test_donations_by_id_with_one_line_copied_many_times(spark):
    # Made-up donation lines: one line captured 3,000 times beside a few others.
    rows = [("f", None, 1, "d5\tp\tOslo")] * 3000 + [("f", None, n, f"e{n}\tp\tRome") for n in range(2, 12)]
    df = spark.createDataFrame(rows, "file_name STRING, arrived_at TIMESTAMP, line_no INT, value STRING")
    ordered = donations.donations_by_id(donations.parse_donations(df.repartition(4))).orderBy("pos").collect()
    assert [r["pos"] for r in ordered] == list(range(1, 3011))
    ids = [r["donation_id"] for r in ordered]
    assert ids == sorted(ids) and ids.count("d5") == 3000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_within_three_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    estimate = reports.approx_distinct_words(spark, data_dir).first()["distinct_words"]
    _, rows = duckdb_rows(f"SELECT count(*) FROM ({words.WORD_COUNTS_SQL})", data_dir)
    exact = rows[0][0]
    assert abs(estimate - exact) <= 0.03 * exact


def test_feed_laws(spark, data_root):
    data_dir = f"{data_root}/odd"
    summary = reports.event_load_summary(spark, data_dir).first()
    assert summary["valid"] + summary["rejected"] == summary["lines"]
    assert summary["in_years"] <= summary["valid"] <= summary["lenient_accepted"]
    per_file = reports.delivery_load_summary(spark, data_dir).agg(
        F.sum("lines"), F.sum("valid"), F.sum("rejected")
    ).first()
    assert tuple(per_file) == (summary["lines"], summary["valid"], summary["rejected"])
    assert reports.event_line_rejects(spark, data_dir).count() == summary["rejected"]
    assert reports.daily_event_counts(spark, data_dir).agg(F.sum("count")).first()[0] == summary["in_years"]
    lenient = reports.lenient_events(spark, data_dir).count()
    assert lenient + reports.lenient_event_rejects(spark, data_dir).count() == summary["lines"]


# Lines assembled from the pieces that decide acceptance.
_field = st.sampled_from(["", " ", "US", " us\x01", "2015", "+2016", "20150101", "201501", "n/a", "x\xa0y", "٢٠١٥"])
_line = st.lists(_field, min_size=0, max_size=60).map("\t".join)


@settings(max_examples=15, deadline=None)
@given(st.lists(_line, min_size=1, max_size=25))
def test_kept_plus_rejected_is_processed(spark, lines):
    df = spark.createDataFrame([("f", None, i, v) for i, v in enumerate(lines)],
                               "file_name STRING, arrived_at TIMESTAMP, line_no INT, value STRING")
    parsed = events.parse_events(df)
    summary = events.load_summary(parsed).first()
    assert summary["valid"] + summary["rejected"] == len(lines)
    kept = events.daily_counts(parsed).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert kept == summary["in_years"]
    counted = counts.parse_count_lines(df)
    assert counts.count_rows(counted).count() + counts.count_rejects(counted).count() == len(lines)
    parsed_donations = donations.parse_donations(df)
    load = donations.donation_load_summary(parsed_donations).first()
    assert load["processed"] - load["errors"] == donations.donation_records(parsed_donations).count()
