"""Path-to-path jobs on small folders built by the tests: results, codecs and file layout."""

from __future__ import annotations

import glob
import gzip
import os

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from feedtally.operators import deliveries, events, words
from feedtally.plans import jobs
from feedtally.sources.tables import read_line_table
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows
from tests.test_parsing_rows import FEED_CASES, _feed_line


def _write_files(folder: str, files: dict[str, list[str]], compress: bool = False) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        data = ("\n".join(lines) + "\n").encode("utf-8")
        if compress:
            with gzip.open(os.path.join(folder, name + ".gz"), "wb") as out:
                out.write(data)
        else:
            with open(os.path.join(folder, name), "wb") as out:
                out.write(data)
    return folder


def _many_countries() -> list[str]:
    # Made-up events spread over several countries and days.
    lines = []
    for i in range(300):
        country = ["US", "CH", "FR", "UK", "DE", "JP", ""][i % 7]
        lines.append(_feed_line(f"2015{1 + i % 12:02d}{1 + i % 28:02d}", str(2015 + i % 3), country, "end"))
    return lines + FEED_CASES


def test_daily_counts_parquet_layout(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {"a.tsv": _many_countries()[:150], "b.tsv": _many_countries()[150:]}, True)
    out = f"{scratch}/counts"
    jobs.daily_event_counts_job(spark, feed, out, n_files=3)
    files = sorted(glob.glob(f"{out}/*.parquet"))
    assert files and os.path.exists(f"{out}/_SUCCESS")
    seen_countries = {}
    total = 0
    for path in files:
        meta = pq.ParquetFile(path).metadata
        assert meta.row_group(0).column(0).compression == "GZIP"
        table = pq.read_table(path)
        assert [f.name for f in table.schema] == ["country", "date", "count"]
        rows = list(zip(*[table.column(c).to_pylist() for c in ("country", "date", "count")]))
        assert [r[:2] for r in rows] == sorted(r[:2] for r in rows)
        for country, _, count in rows:
            assert count is not None
            assert seen_countries.setdefault(country, path) == path
            total += count
    expected = spark.read.parquet(out).groupBy().sum("count").first()[0]
    assert total == expected
    with pytest.raises(AnalysisException):
        jobs.daily_event_counts_job(spark, feed, out, n_files=3)


def test_small_files_equal_one_file(spark, scratch):
    lines = _many_countries()
    one = _write_files(f"{scratch}/one", {"all.tsv": lines})
    many = _write_files(f"{scratch}/many", {f"part{i:03d}.tsv": lines[i::40] for i in range(40)})
    jobs.daily_event_counts_job(spark, one, f"{scratch}/out-one")
    jobs.daily_event_counts_small_files_job(spark, many, f"{scratch}/out-many")
    def read(path):
        return sorted(tuple(r) for r in spark.read.parquet(path).collect())

    assert read(f"{scratch}/out-one") == read(f"{scratch}/out-many")
    assert spark.conf.get("spark.sql.files.openCostInBytes") in ("4194304", "4MB", "4194304b")


def test_raw_counts_text_and_chain(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {"a.tsv": FEED_CASES})
    jobs.raw_daily_event_counts_text_job(spark, feed, f"{scratch}/text", f"{scratch}/rejects", n_files=2)
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/text").collect())
    assert "\t20150101\t2" in lines and "US\t20150101\t6" in lines
    for path in glob.glob(f"{scratch}/text/part-*"):
        with open(path, encoding="utf-8") as handle:
            keys = [tuple(line.rstrip("\n").split("\t")[:2]) for line in handle]
        assert keys == sorted(keys)
    logged = sorted(r[0] for r in spark.read.text(f"{scratch}/rejects").collect())
    short = [v for v in FEED_CASES if len(v.rstrip("\t").split("\t")) < 52]
    assert logged == sorted(f"fields\t{v}" for v in short) and len(logged) == 3
    jobs.counts_text_to_parquet_job(spark, f"{scratch}/text", f"{scratch}/parquet")
    parquet = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/parquet").collect())
    assert parquet == sorted(tuple([*line.split("\t")[:2], int(line.split("\t")[2])]) for line in lines)
    for path in glob.glob(f"{scratch}/parquet/*.parquet"):
        assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "UNCOMPRESSED"


def test_counts_text_to_parquet_reports_rejects(spark, scratch):
    folder = _write_files(f"{scratch}/in", {"c.tsv": ["country\tdate\tcount", "US\t20150101\t5", "US\t1e3"]})
    jobs.counts_text_to_parquet_job(spark, folder, f"{scratch}/out", with_rejects=True)
    schema = jobs.read_converted_counts(spark, f"{scratch}/out").schema.simpleString()
    assert schema == "struct<country:string,date:string,count:int>"
    rejects = sorted(tuple(r) for r in jobs.read_count_quarantine(spark, f"{scratch}/out").collect())
    assert rejects == [("count", "country\tdate\tcount"), ("fields", "US\t1e3")]


def test_word_counts_text_sorted_by_bytes(spark, scratch):
    folder = _write_files(f"{scratch}/in", {"t.txt": ["b a é Z", "a\tb", "z"]})
    jobs.word_counts_text_job(spark, folder, f"{scratch}/out", n_files=1)
    (part,) = glob.glob(f"{scratch}/out/part-*")
    with open(part, encoding="utf-8") as handle:
        assert handle.read() == "Z\t1\na\t2\nb\t2\nz\t1\né\t1\n"
    assert sorted(tuple(r) for r in jobs.read_word_counts_text(spark, f"{scratch}/out").collect()) == [
        ("Z", 1), ("a", 2), ("b", 2), ("z", 1), ("é", 1)
    ]


def test_text_source_edge_cases(spark, scratch):
    folder = f"{scratch}/raw"
    os.makedirs(folder)
    with open(f"{folder}/a", "wb") as out:
        out.write(b"\xef\xbb\xbfa\r\nb\rc\n\nd\n")
    with gzip.open(f"{folder}/z.gz", "wb") as out:
        out.write(b"zipped\n")
    for hidden in ("_h", ".h"):
        with open(f"{folder}/{hidden}", "wb") as out:
            out.write(b"hidden\n")
    from feedtally.sources.landing import read_text_lines

    got = sorted(r[0] for r in read_text_lines(spark, folder).collect())
    assert "hidden" not in got and "zipped" in got and {"b", "c", "", "d"} <= set(got)


def test_invalid_utf8_becomes_replacement_characters(spark, scratch):
    folder = f"{scratch}/bytes"
    os.makedirs(folder)
    # Made-up text with damaged bytes: a lone Latin-1 byte and a cut three-byte sequence.
    with open(f"{folder}/t.txt", "wb") as out:
        out.write(b"caf\xe9 ok\nx\xe2\x82 ok\n")
    jobs.word_counts_text_job(spark, folder, f"{scratch}/out", n_files=1)
    got = sorted(tuple(r) for r in jobs.read_word_counts_text(spark, f"{scratch}/out").collect())
    assert got == [("caf\ufffd", 1), ("ok", 2), ("x\ufffd", 1)]


def test_typed_event_source(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {"a.tsv": FEED_CASES}, True)
    typed = jobs.read_typed_events(spark, feed)
    assert typed.columns == ["country", "date", "year"]
    assert typed.count() == 14


def _land_text(root: str, arrived_us: int, name: str, lines: list[str], compress: bool = False) -> None:
    folder = f"{root}/arrived_us={arrived_us}/file_name={name}"
    _write_files(folder, {"part-0": lines}, compress)


@pytest.mark.parametrize("max_broadcast_splits", [200_000, 0])
def test_text_landing_numbers_lines_across_splits(spark, scratch, max_broadcast_splits):
    from feedtally.sources.landing import read_landed_text_numbered

    root = f"{scratch}/landing"
    big = [f"n{i}\t" + "x" * (i % 37) for i in range(1, 3001)]
    _land_text(root, 100, "big.tsv", big)
    _land_text(root, 200, "big.tsv", big[:5], compress=True)
    _land_text(root, 100, "b.tsv", ["b1", "", "b3"])
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}
    with jobs.session_conf(spark, settings):
        numbered = read_landed_text_numbered(spark, root, max_broadcast_splits)
        assert numbered.columns == ["file_name", "arrived_at", "line_no", "value"]
        rows = numbered.select("file_name", F.unix_micros("arrived_at").alias("us"), "line_no", "value").collect()
    by_delivery = {}
    for r in rows:
        by_delivery.setdefault((r["file_name"], r["us"]), []).append((r["line_no"], r["value"]))
    expected = {
        ("big.tsv", 100): list(enumerate(big, 1)),
        ("big.tsv", 200): list(enumerate(big[:5], 1)),
        ("b.tsv", 100): [(1, "b1"), (2, ""), (3, "b3")],
    }
    assert {k: sorted(v) for k, v in by_delivery.items()} == expected


def test_typed_ingest_from_text_landing(spark, scratch):
    root = f"{scratch}/landing"
    _land_text(root, 100, "e.tsv", FEED_CASES)
    jobs.typed_event_ingest_job(spark, root, f"{scratch}/out", landing_format="text")
    typed = sorted((r["line_no"], r["country"], r["date"]) for r in jobs.read_ingested_events(spark, f"{scratch}/out").collect())
    quarantine = {r["line_no"]: r["reason"] for r in jobs.read_ingest_quarantine(spark, f"{scratch}/out").collect()}
    assert quarantine == {8: "fields", 10: "fields", 12: "day", 15: "year", 18: "year", 20: "fields"}
    assert len(typed) + len(quarantine) == len(FEED_CASES)
    assert (1, "US", "2015-01-01") in typed and (4, "CH", "2016-02-29") in typed


def test_text_numbering_refuses_a_changed_split_layout(spark, scratch):
    from feedtally.sources.landing import read_landed_text_numbered

    root = f"{scratch}/landing"
    _land_text(root, 100, "big.tsv", [f"n{i}\tvalue" for i in range(1, 3001)])
    with jobs.session_conf(spark, {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "0"}):
        numbered = read_landed_text_numbered(spark, root)
    with jobs.session_conf(spark, {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "0"}):
        with pytest.raises(Exception, match="split differently"):
            numbered.collect()


# Random deliveries (line counts and line lengths) read with random split sizes.
_deliveries = st.lists(
    st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=200), min_size=1, max_size=4
)


@settings(max_examples=5, deadline=None)
@given(_deliveries, st.sampled_from(["256", "1024", "4096"]))
def test_text_numbering_matches_enumeration(spark, deliveries, split_bytes):
    import tempfile

    from feedtally.sources.landing import pinned_splits, read_landed_text_numbered

    root = tempfile.mkdtemp(prefix="feedtally-test-numbering-")
    expected = {}
    for d, lengths in enumerate(deliveries):
        lines = [f"{d}:{i}:" + "x" * n for i, n in enumerate(lengths)]
        _land_text(root, 100 + d, f"f{d}.tsv", lines, compress=d % 2 == 1)
        expected[f"f{d}.tsv"] = list(enumerate(lines, 1))
    settings_ = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": "0"}
    with jobs.session_conf(spark, settings_), pinned_splits(spark):
        rows = read_landed_text_numbered(spark, root).collect()
    got = {}
    for r in rows:
        got.setdefault(r["file_name"], []).append((r["line_no"], r["value"]))
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_words_with_unusual_line_separators(spark, scratch):
    tokens = ["a\x85b", "c d", "e f"]
    folder = _write_files(f"{scratch}/in", {"t.txt": [" ".join(tokens)]})
    jobs.word_counts_text_job(spark, folder, f"{scratch}/out", count_type="bigint")
    assert sorted(map(tuple, jobs.read_word_counts_text(spark, f"{scratch}/out").collect())) == [(w, 1) for w in tokens]


def test_raw_counts_of_one_year(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {"a.tsv": FEED_CASES})
    for rejects in (None, f"{scratch}/rejects"):
        out = f"{scratch}/one-{bool(rejects)}"
        jobs.raw_daily_event_counts_text_job(spark, feed, out, rejects, year="2014")
        lines = [r[0] for r in spark.read.text(out).collect()]
        assert lines and all("\t2014" in line for line in lines)


def test_table_jobs_equal_sql(spark, data_root, scratch):
    """The word index, the compacted feed and the yearly tables, read back from storage."""
    data_dir = f"{data_root}/odd"
    feed = read_line_table(spark, data_dir, "feed_lines")
    jobs.word_index_job(read_line_table(spark, data_dir, "text_lines"), f"{scratch}/index")
    jobs.feed_compaction_job(feed, f"{scratch}/feed")
    feed.select("value").write.text(f"{scratch}/text")
    jobs.yearly_event_tables_job(spark, f"{scratch}/text", f"{scratch}/years", f"{scratch}/rejects")
    for found, sql in (
        (spark.read.parquet(f"{scratch}/index"), words.WORD_INDEX_SQL),
        (spark.read.parquet(f"{scratch}/feed"), deliveries.LATEST_DELIVERIES_SQL),
        (jobs.read_yearly_event_tables(spark, f"{scratch}/years"), events.YEARLY_EVENT_TABLES_SQL),
    ):
        columns, expected = duckdb_rows(sql, data_dir)
        assert found.columns == columns
        assert_same_bag(spark_rows(found), expected)
    assert len(glob.glob(f"{scratch}/feed/*.parquet")) == 1
    jobs.yearly_event_tables_job(spark, f"{scratch}/text", f"{scratch}/one", year="2014")
    assert {r["year"] for r in jobs.read_yearly_event_tables(spark, f"{scratch}/one").collect()} == {"2014"}


def test_yearly_tables_of_long_year_texts(spark, scratch):
    """Made-up shifted lines have a URL where the year should be."""
    years = ["2015", "", "http://example.org/" + "x/" * 400, "\u6f22" * 90]
    feed = _write_files(f"{scratch}/feed", {"a.tsv": [_feed_line("20150101", year, "US", "end") for year in years]})
    jobs.yearly_event_tables_job(spark, feed, f"{scratch}/years")
    found = jobs.read_yearly_event_tables(spark, f"{scratch}/years").collect()
    assert sorted(map(tuple, found)) == sorted((year, "US\t20150101\t1") for year in years)


def test_raw_counts_spread_one_country_over_files(spark, scratch):
    lines = [_feed_line(f"2015{m:02d}{d:02d}", "2015", "US", "end") for m in range(1, 5) for d in range(1, 11)]
    feed = _write_files(f"{scratch}/feed", {"a.tsv": lines})
    jobs.raw_daily_event_counts_text_job(spark, feed, f"{scratch}/out", n_files=4)
    holding = 0
    for path in glob.glob(f"{scratch}/out/part-*"):
        with open(path, encoding="utf-8") as file:
            holding += "US\t" in file.read()
    assert holding > 1


def test_small_files_share_read_tasks(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {f"f{i}.tsv": FEED_CASES[:1] for i in range(400)})
    tracker, most = spark.sparkContext.statusTracker(), {}
    for job in (jobs.daily_event_counts_job, jobs.daily_event_counts_small_files_job):
        spark.sparkContext.setJobGroup(job.__name__, job.__name__)
        job(spark, feed, f"{scratch}/{job.__name__}", n_files=1)
        stages = {s for j in tracker.getJobIdsForGroup(job.__name__) for s in tracker.getJobInfo(j).stageIds}
        most[job.__name__] = max(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))
    cores = spark.sparkContext.defaultParallelism
    assert most["daily_event_counts_small_files_job"] <= cores < most["daily_event_counts_job"]
