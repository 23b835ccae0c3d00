"""Each table report equals its result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from feedtally.operators import counts, deliveries, donations, events, words
from feedtally.plans import reports
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows

CASES = [
    (reports.daily_event_counts, events.DAILY_EVENT_COUNTS_SQL),
    (reports.raw_daily_event_counts, events.RAW_DAILY_EVENT_COUNTS_SQL),
    (reports.daily_event_counts_one_year, events.DAILY_EVENT_COUNTS_ONE_YEAR_SQL),
    (reports.typed_events, events.TYPED_EVENTS_SQL),
    (reports.lenient_events, events.LENIENT_EVENTS_SQL),
    (reports.event_line_rejects, events.EVENT_LINE_REJECTS_SQL),
    (reports.lenient_event_rejects, events.LENIENT_EVENT_REJECTS_SQL),
    (reports.event_fingerprints, events.EVENT_FINGERPRINTS_SQL),
    (reports.event_load_summary, events.EVENT_LOAD_SUMMARY_SQL),
    (reports.delivery_load_summary, events.DELIVERY_LOAD_SUMMARY_SQL),
    (reports.event_reject_summary, events.EVENT_REJECT_SUMMARY_SQL),
    (reports.event_counts_by_publication_lag, events.EVENT_COUNTS_BY_PUBLICATION_LAG_SQL),
    (reports.delivery_redeliveries, deliveries.DELIVERY_REDELIVERIES_SQL),
    (reports.country_event_trend, events.COUNTRY_EVENT_TREND_SQL),
    (reports.count_table_reconciliation, reports.COUNT_TABLE_RECONCILIATION_SQL),
    (reports.count_table_conflicts, counts.COUNT_TABLE_CONFLICTS_SQL),
    (reports.count_rows, counts.COUNTS_TEXT_TO_PARQUET_SQL),
    (reports.count_line_rejects, counts.COUNT_LINE_REJECTS_SQL),
    (reports.count_table_totals, counts.COUNT_TABLE_TOTALS_SQL),
    (reports.word_counts, words.WORD_COUNTS_SQL),
    (reports.word_tokens, words.WORD_TOKENS_SQL),
    (reports.top_words, words.TOP_WORDS_SQL),
    (reports.document_word_counts, words.DOCUMENT_WORD_COUNTS_SQL),
    (reports.donation_records, donations.DONATION_RECORDS_SQL),
    (reports.donation_load_summary, donations.DONATION_LOAD_SUMMARY_SQL),
    (reports.donation_line_rejects, donations.DONATION_LINE_REJECTS_SQL),
    (reports.donation_id_collisions, donations.DONATION_ID_COLLISIONS_SQL),
    (reports.count_load_totals, counts.COUNT_LOAD_TOTALS_SQL),
    (reports.feed_field_profile, deliveries.FIELD_PROFILE_SQL),
    (reports.word_spelling_variants, words.SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_result_sql(spark, data_root, folder, report, sql):
    data_dir = f"{data_root}/{folder}"
    df = report(spark, data_dir)
    names, expected = duckdb_rows(sql, data_dir)
    assert df.columns == names
    assert_same_bag(spark_rows(df), expected)
