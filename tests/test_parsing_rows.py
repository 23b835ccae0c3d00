"""Parsing rules on small hand-built rows, including the awkward ones."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedtally.functions.fields import dash_day, parse_int, trim_field
from feedtally.operators import counts, donations, events, words


def _feed_line(day: str, year: str, country: str, tail: str, cut: int | None = None) -> str:
    fields = [""] * 58
    fields[0], fields[1], fields[3], fields[51], fields[57] = "1", day, year, country, tail
    if cut is not None:
        fields = fields[:cut]
    return "\t".join(fields)


# Made-up feed lines: each varies one of day, year, country or length.
FEED_CASES = [
    _feed_line("20150101", "2015", "US", "end"),
    _feed_line("20150101", "2015", "US", "end"),
    _feed_line(" 20150101 ", " 2015 ", " US\x01", "end"),
    _feed_line("20160229", "2016", "CH", "end"),
    _feed_line("20141231", "2014", "US", "end"),
    _feed_line("20170101", "2017", "US", "end"),
    _feed_line("20150101", "2015", "", "end"),
    _feed_line("20150101", "2015", "", ""),
    _feed_line("20150101", "2015", " ", ""),
    _feed_line("20150101", "2015", "US", "end", cut=51),
    _feed_line("20150102", "2015", "UK", "end", cut=52),
    _feed_line("201501", "2015", "US", "end"),
    _feed_line("20150101120000", "2015", "US", "end"),
    _feed_line("20151399", "2015", "US", "end"),
    _feed_line("20150101", "n/a", "US", "end"),
    _feed_line("20150101", "+2016", "US", "end"),
    _feed_line("20140505", "2015", "FR", "end"),
    _feed_line("20150101", "2015.0", "US", "end"),
    _feed_line("20150101", "2015", "us", "end"),
    "",
]


def _lines(spark, values):
    rows = [("f.tsv", 0, n + 1, v) for n, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name STRING, arrived_us LONG, line_no INT, value STRING")
    return df.select("file_name", F.timestamp_micros("arrived_us").alias("arrived_at"), "line_no", "value")


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_strict_daily_counts(spark):
    parsed = events.parse_events(_lines(spark, FEED_CASES))
    assert _bag(events.daily_counts(parsed)) == [
        ("", "2015-01-01", 2), ("CH", "2016-02-29", 1), ("FR", "2014-05-05", 1),
        ("UK", "2015-01-02", 1), ("US", "2015-01-01", 5), ("US", "2015-13-99", 1),
        ("us", "2015-01-01", 1),
    ]


def test_lenient_daily_counts(spark):
    parsed = events.parse_events(_lines(spark, FEED_CASES))
    assert _bag(events.raw_daily_counts(parsed)) == [
        ("", "20150101", 2), ("CH", "20160229", 1), ("FR", "20140505", 1), ("UK", "20150102", 1),
        ("US", "20141231", 1), ("US", "201501", 1), ("US", "20150101", 6),
        ("US", "20150101120000", 1), ("US", "20151399", 1), ("US", "20170101", 1),
        ("us", "20150101", 1),
    ]


def test_reject_reasons_and_summary(spark):
    parsed = events.parse_events(_lines(spark, FEED_CASES))
    reasons = {r["line_no"]: r["reason"] for r in events.event_rejects(parsed).collect()}
    assert reasons == {8: "fields", 10: "fields", 12: "day", 15: "year", 18: "year", 20: "fields"}
    summary = events.load_summary(parsed).first().asDict()
    assert summary == {"lines": 20, "lenient_accepted": 17, "valid": 14, "rejected": 6, "in_years": 12}
    assert _bag(events.reject_summary(parsed)) == [("day", 1), ("fields", 3), ("year", 2)]


def test_one_year_matches_text_exactly(spark):
    values = [_feed_line("20140101", y, "US", "end") for y in ["2014", " 2014 ", "+2014", "02014", "2014.0"]]
    parsed = events.parse_events(_lines(spark, values))
    assert _bag(events.one_year_daily_counts(parsed)) == [("US", "20140101", 2)]


def test_fingerprint_is_md5_of_the_raw_line(spark):
    import hashlib

    value = _feed_line("20150101", "2015", "Zürich", "end")
    parsed = events.parse_events(_lines(spark, [value, value]))
    prints = [r["fingerprint"] for r in events.event_fingerprints(parsed).collect()]
    assert prints == [hashlib.md5(value.encode("utf-8")).hexdigest()] * 2


def test_integer_parsing(spark):
    cases = {
        "2015": 2015, "+2015": 2015, "-7": -7, "02015": 2015, "2147483647": 2147483647,
        "-2147483648": -2147483648, "2147483648": None, "2015.0": None, "1e3": None,
        "0x10": None, "1_000": None, "": None, "1 2": None, "٢٠١٥": 2015,
        "１２": 12, "2015 ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r["t"]: r["v"] for r in df.select("t", parse_int(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_trim_and_dash(spark):
    df = spark.createDataFrame([("\x00\x1f 2015\x0c ", ), ("\xa0US　",)], "t STRING")
    got = [r[0] for r in df.select(trim_field(F.col("t"))).collect()]
    assert got == ["2015", "\xa0US　"]
    days = spark.createDataFrame([("20151399",), ("20150101120000",)], "d STRING")
    assert [r[0] for r in days.select(dash_day(F.col("d"))).collect()] == ["2015-13-99", "2015-01-01"]


def test_count_lines(spark):
    values = [
        "US\t20150101\t3", "US\t20150101\t3", " CH \t 2016-02-29 \t 7 ", "\t20150101\t2",
        "UK\t20150102\t-1\textra", "US\t20150101\t", "US\t20150101\t3.0",
        "US\t20150101\t2147483648", "country\tdate\tcount", "US,20150101,3", "",
    ]
    parsed = counts.parse_count_lines(_lines(spark, values))
    assert _bag(counts.count_rows(parsed)) == sorted(
        [("US", "20150101", 3), ("US", "20150101", 3), ("CH", "2016-02-29", 7),
         ("", "20150101", 2), ("UK", "20150102", -1)]
    )
    reasons = sorted((r["line_no"], r["reason"]) for r in counts.count_rejects(parsed).collect())
    assert reasons == [(6, "fields"), (7, "count"), (8, "count"), (9, "count"), (10, "fields"), (11, "fields")]
    assert _bag(counts.count_totals(parsed)) == [
        ("", "20150101", 2, 1), ("CH", "2016-02-29", 7, 1), ("UK", "20150102", -1, 1), ("US", "20150101", 6, 2)
    ]


def test_tokens_keep_case_punctuation_and_unicode_spaces(spark):
    values = ["the cat  the", "The\tcat.\fthe", "", "  ", "a\x0bb c\xa0d", "　x\ry"]
    counted = words.word_counts(_lines(spark, values))
    assert _bag(counted) == sorted(
        [("The", 1), ("a\x0bb", 1), ("cat", 1), ("cat.", 1), ("c\xa0d", 1), ("the", 3), ("　x", 1), ("y", 1)]
    )
    positions = _bag(words.word_occurrences(_lines(spark, ["  a b  c "])).select("position", "word"))
    assert positions == [(1, "a"), (2, "b"), (3, "c")]


def test_top_words_ranks_ties_by_bytes(spark):
    values = ["b a c b a d", "é é z z"]
    ranked = words.top_words(words.word_counts(_lines(spark, values)), 3)
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, "a", 2), (2, "b", 2), (3, "z", 2)]


def test_donations(spark):
    values = [
        "d1\tp1\tOslo", "d2\tp1\t New York ", "d10\t\tRome", "d1\tp2\tLima\textra", "\tp3\tKyiv",
        "d3\tp3\t", "d4,p4,Bern", "",
    ]
    parsed = donations.parse_donations(_lines(spark, values))
    assert _bag(donations.donation_records(parsed)) == sorted(
        [("d1", "p1", "Oslo"), ("d2", "p1", " New York "), ("d10", "", "Rome"), ("d1", "p2", "Lima"), ("", "p3", "Kyiv")]
    )
    assert tuple(donations.donation_load_summary(parsed).first()) == (8, 3)
    ordered = donations.donations_by_id(parsed).orderBy("pos").collect()
    assert [r["pos"] for r in ordered] == [1, 2, 3, 4, 5]
    assert [r["donation_id"] for r in ordered] == ["", "d1", "d1", "d10", "d2"]


def test_counts_can_be_64_bit(spark):
    parsed = events.parse_events(_lines(spark, FEED_CASES))
    assert events.daily_counts(parsed, count_type="bigint").schema["count"].dataType.typeName() == "long"
    assert words.word_counts(_lines(spark, ["a a"]), count_type="bigint").first()["count"] == 2


# Field values drawn from the pieces that decide acceptance, with multi-byte text.
_piece = st.sampled_from(["", " ", "US", " us\x01", "2015", "+2016", "20150101", "201501", "n/a", "x\xa0y",
                          "٢٠١٥", "Zürich", "東京", "\x0b", "20160229 "])


def _python_fields(line: str) -> dict:
    """The feed parse spelled out in plain Python: trailing tabs dropped, split, trimmed."""
    parts = line.rstrip("\t").split("\t") if line.rstrip("\t") else []
    if len(parts) < 52:
        return {"lenient": False, "country": None, "day": None, "year_text": None, "published": None}

    def trim(text: str) -> str:
        return text.strip("".join(chr(c) for c in range(0x21)))

    return {
        "lenient": True,
        "country": trim(parts[51]),
        "day": trim(parts[1]),
        "year_text": trim(parts[3]),
        "published": trim(parts[56]) if len(parts) > 56 else None,
    }


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(_piece, min_size=0, max_size=60).map("\t".join), min_size=1, max_size=30))
def test_feed_fields_match_plain_split(spark, lines):
    parsed = events.parse_events(_lines(spark, lines), publication=True)
    got = {
        r["line_no"]: {k: r[k] for k in ("lenient", "country", "day", "year_text", "published")}
        for r in parsed.collect()
    }
    assert got == {n + 1: _python_fields(v) for n, v in enumerate(lines)}
