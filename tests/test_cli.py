"""The command-line entry runs jobs path to path."""

from __future__ import annotations

from feedtally.plans import cli, reports
from tests.test_file_jobs import _write_files
from tests.test_parsing_rows import FEED_CASES


def test_daily_counts_command(spark, scratch):
    feed = _write_files(f"{scratch}/feed", {"a.tsv": FEED_CASES})
    args = cli._parser().parse_args(["daily-counts", feed, f"{scratch}/out", "--files", "2", "--years", "2015"])
    cli.run(spark, args)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert ("US", "2015-01-01", 4) in got and ("CH", "2016-02-29", 1) not in got


def test_archive_commands(spark, scratch, capsys):
    # Made-up donation lines.
    folder = _write_files(f"{scratch}/don", {"d.tsv": ["d1\tp1\tOslo", "bad"]})
    cli.run(spark, cli._parser().parse_args(["archive-donations", folder, f"{scratch}/arch"]))
    cli.run(spark, cli._parser().parse_args(["audit-archives", f"{scratch}/arch"]))
    out = capsys.readouterr().out
    assert '"processed": 2' in out and '"compression": "BLOCK"' in out


def test_report_command(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    cli.run(spark, cli._parser().parse_args(["report", "donation-id-collisions", data_dir, f"{scratch}/out"]))
    written = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert written == sorted(tuple(r) for r in reports.donation_id_collisions(spark, data_dir).collect())


def test_typed_ingest_command_reads_text_landings(spark, scratch):
    from feedtally.plans import jobs

    _write_files(f"{scratch}/landing/arrived_us=5/file_name=e.tsv", {"part-0": FEED_CASES})
    args = cli._parser().parse_args(["typed-ingest", f"{scratch}/landing", f"{scratch}/out", "--format", "text"])
    cli.run(spark, args)
    typed = jobs.read_ingested_events(spark, f"{scratch}/out")
    quarantine = jobs.read_ingest_quarantine(spark, f"{scratch}/out")
    assert typed.count() + quarantine.count() == len(FEED_CASES)
    assert sorted(r["line_no"] for r in quarantine.collect()) == [8, 10, 12, 15, 18, 20]


def test_landing_commands(spark, scratch):
    """Two deliveries of one file: the index holds both, the compacted feed only the later."""
    for arrived, lines in ((5, ["a b", "b"]), (6, ["b c"])):
        _write_files(f"{scratch}/landing/arrived_us={arrived}/file_name=t", {"part-0": lines})
    for command in ("word-index", "compact-feed"):
        cli.run(spark, cli._parser().parse_args([command, f"{scratch}/landing", f"{scratch}/{command}"]))
    index = {(r["word"], r["count"], *r["lines"]) for r in spark.read.parquet(f"{scratch}/word-index").collect()}
    assert index == {("a", 1, 1), ("b", 2, 1, 2), ("b", 1, 1), ("c", 1, 1)}
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/compact-feed").collect()] == ["b c"]
