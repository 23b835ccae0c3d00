"""Command-line entry for the batch and streaming jobs, for use with ``spark-submit``.

Example::

    spark-submit -m feedtally.plans.cli daily-counts s3://feed/2016/ s3://out/daily --files 64

(or ``spark-submit feedtally/plans/cli.py ...`` with the package on the Python path).
Every command reads and writes paths; settings such as shuffle partitions and the
checkpoint folder come from ``--conf`` on the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from feedtally.plans import archive_jobs, jobs, merge, reports
from feedtally.sources.archive import archive_compression
from feedtally.sources.landing import pinned_splits, read_landed_text, read_landed_text_numbered, read_text_lines
from feedtally.streaming import jobs as streams


def _years(text: str) -> tuple[int, ...]:
    return tuple(int(part) for part in text.split(","))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedtally")
    commands = parser.add_subparsers(dest="command", required=True)

    cmd = commands.add_parser("daily-counts", help="feed text -> gzip Parquet daily counts")
    cmd.add_argument("input")
    cmd.add_argument("output")
    cmd.add_argument("--years", type=_years, default=(2015, 2016))
    cmd.add_argument("--files", type=int, default=jobs.DEFAULT_OUTPUT_FILES)
    cmd.add_argument("--small-files", action="store_true", help="pack many small input files")

    cmd = commands.add_parser("raw-daily-counts", help="feed text -> lenient daily counts as text")
    cmd.add_argument("input")
    cmd.add_argument("output")
    cmd.add_argument("--rejects")
    cmd.add_argument("--files", type=int, default=jobs.DEFAULT_OUTPUT_FILES)
    cmd.add_argument("--year", help="count only lines whose year field is this text")

    cmd = commands.add_parser("counts-to-parquet", help="count-table text -> uncompressed Parquet")
    cmd.add_argument("input")
    cmd.add_argument("output")
    cmd.add_argument("--with-rejects", action="store_true", help="keep invalid lines under outcome=quarantine")

    cmd = commands.add_parser("raw-counts-chain", help="lenient text counts, then to Parquet")
    cmd.add_argument("input")
    cmd.add_argument("text_output")
    cmd.add_argument("output")

    cmd = commands.add_parser("word-counts", help="text -> word<TAB>count lines")
    cmd.add_argument("input")
    cmd.add_argument("output")
    cmd.add_argument("--files", type=int)

    cmd = commands.add_parser("yearly-counts", help="feed text -> one text table of lenient counts per year")
    cmd.add_argument("input")
    cmd.add_argument("output")
    cmd.add_argument("--rejects")
    cmd.add_argument("--year", help="write only this year text's table")

    cmd = commands.add_parser("word-index", help="text landing folder -> index of words by file and line")
    cmd.add_argument("landing")
    cmd.add_argument("output")
    cmd.add_argument("--files", type=int)

    cmd = commands.add_parser("compact-feed", help="text landing folder -> each file's latest delivery, few large files")
    cmd.add_argument("landing")
    cmd.add_argument("output")

    cmd = commands.add_parser("typed-ingest", help="landing folder -> typed events + quarantine")
    cmd.add_argument("landing")
    cmd.add_argument("output")
    cmd.add_argument("--format", default="records", choices=["records", "text"], help="landing file format")

    cmd = commands.add_parser("index-places", help="text landing folder -> index of every word's places")
    cmd.add_argument("landing")
    cmd.add_argument("output")

    cmd = commands.add_parser("search-phrases", help="print where phrases occur, from an index of places")
    cmd.add_argument("index")
    cmd.add_argument("phrases", nargs="+")

    cmd = commands.add_parser("archive-donations", help="donation text -> SequenceFile archive")
    cmd.add_argument("input")
    cmd.add_argument("archive")
    cmd.add_argument("--compression", default="BLOCK", choices=["BLOCK", "RECORD", "NONE"])

    cmd = commands.add_parser("dump-archive", help="archive -> readable text lines")
    cmd.add_argument("archive")
    cmd.add_argument("output")

    cmd = commands.add_parser("import-archive", help="archive of the older record class -> Parquet")
    cmd.add_argument("archive")
    cmd.add_argument("output")

    cmd = commands.add_parser("audit-archives", help="print each archive's compression type")
    cmd.add_argument("archives", nargs="+")

    cmd = commands.add_parser("merge-daily", help="text landing folder -> daily count table, by arrival day")
    cmd.add_argument("landing")
    cmd.add_argument("table")
    cmd.add_argument("--before", type=dt.date.fromisoformat, help="merge days earlier than this one; default: today (UTC)")

    cmd = commands.add_parser("merge-donations", help="text landing folder -> newest version of each donation")
    cmd.add_argument("landing")
    cmd.add_argument("table")
    cmd.add_argument("--quarantine", help="append lines that name no donation there")

    cmd = commands.add_parser("report", help="table report over a folder of line tables -> Parquet")
    cmd.add_argument("name", choices=sorted(REPORTS))
    cmd.add_argument("data_dir", help="folder holding <table>.parquet line tables")
    cmd.add_argument("output")

    for name, help_text in [
        ("stream-daily-counts", "text landing -> daily count table"),
        ("stream-word-counts", "text landing -> word count table"),
        ("stream-typed-ingest", "record landing -> typed events + quarantine"),
        ("stream-typed-ingest-text", "text landing -> typed events + quarantine, line numbers counted"),
        ("stream-event-rejects", "record landing -> reject quarantine"),
        ("stream-counts-to-parquet", "text landing -> count rows + quarantine"),
        ("stream-donations", "text landing -> donation archives"),
    ]:
        cmd = commands.add_parser(name, help=help_text)
        cmd.add_argument("landing")
        cmd.add_argument("output")
        cmd.add_argument("checkpoint")
        cmd.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        cmd.add_argument("--max-files-per-trigger", type=int)
        cmd.add_argument("--processed-dir", help="move files there once they are processed")
    return parser


# Table reports over a folder of line tables, by command-line name.
REPORTS = {
    "daily-event-counts": reports.daily_event_counts,
    "raw-daily-event-counts": reports.raw_daily_event_counts,
    "daily-event-counts-one-year": reports.daily_event_counts_one_year,
    "typed-events": reports.typed_events,
    "lenient-events": reports.lenient_events,
    "event-line-rejects": reports.event_line_rejects,
    "lenient-event-rejects": reports.lenient_event_rejects,
    "event-fingerprints": reports.event_fingerprints,
    "event-load-summary": reports.event_load_summary,
    "delivery-load-summary": reports.delivery_load_summary,
    "event-reject-summary": reports.event_reject_summary,
    "event-counts-by-publication-lag": reports.event_counts_by_publication_lag,
    "delivery-redeliveries": reports.delivery_redeliveries,
    "country-event-trend": reports.country_event_trend,
    "count-table-reconciliation": reports.count_table_reconciliation,
    "count-table-conflicts": reports.count_table_conflicts,
    "count-line-rejects": reports.count_line_rejects,
    "count-table-totals": reports.count_table_totals,
    "count-rows": reports.count_rows,
    "word-counts": reports.word_counts,
    "word-tokens": reports.word_tokens,
    "top-words": reports.top_words,
    "approx-distinct-words": reports.approx_distinct_words,
    "document-word-counts": reports.document_word_counts,
    "donation-records": reports.donation_records,
    "donation-load-summary": reports.donation_load_summary,
    "donation-line-rejects": reports.donation_line_rejects,
    "donation-id-collisions": reports.donation_id_collisions,
    "donations-by-id": reports.donations_by_id,
}

_STREAMS = {
    "stream-daily-counts": streams.daily_event_counts_stream,
    "stream-word-counts": streams.word_counts_stream,
    "stream-typed-ingest": streams.typed_event_ingest_stream,
    "stream-typed-ingest-text": streams.typed_event_ingest_text_stream,
    "stream-event-rejects": streams.event_rejects_stream,
    "stream-counts-to-parquet": streams.counts_text_to_parquet_stream,
    "stream-donations": streams.donation_ingest_stream,
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    command = args.command
    if command == "daily-counts":
        job = jobs.daily_event_counts_small_files_job if args.small_files else jobs.daily_event_counts_job
        job(spark, args.input, args.output, years=args.years, n_files=args.files)
    elif command == "raw-daily-counts":
        jobs.raw_daily_event_counts_text_job(spark, args.input, args.output, args.rejects, args.files, args.year)
    elif command == "counts-to-parquet":
        jobs.counts_text_to_parquet_job(spark, args.input, args.output, args.with_rejects)
    elif command == "raw-counts-chain":
        jobs.raw_counts_to_parquet_chain(spark, args.input, args.text_output, args.output)
    elif command == "word-counts":
        jobs.word_counts_text_job(spark, args.input, args.output, args.files)
    elif command == "yearly-counts":
        jobs.yearly_event_tables_job(spark, args.input, args.output, args.rejects, args.year)
    elif command == "word-index":
        with pinned_splits(spark):
            jobs.word_index_job(read_landed_text_numbered(spark, args.landing), args.output, args.files)
    elif command == "compact-feed":
        with pinned_splits(spark):
            jobs.feed_compaction_job(read_landed_text_numbered(spark, args.landing), args.output)
    elif command == "typed-ingest":
        jobs.typed_event_ingest_job(spark, args.landing, args.output, args.format)
    elif command == "index-places":
        jobs.place_index_job(read_landed_text_numbered(spark, args.landing), args.output)
    elif command == "search-phrases":
        jobs.search_phrases(spark, args.index, args.phrases).show(1000, truncate=False)
    elif command == "archive-donations":
        summary = archive_jobs.archive_donations_job(
            spark, read_text_lines(spark, args.input), args.archive, args.compression
        )
        print(json.dumps(summary.first().asDict()))
    elif command == "dump-archive":
        block = archive_jobs.export_archive_job(spark, args.archive, args.output)
        print(json.dumps({"block_compressed": block}))
    elif command == "import-archive":
        archive_jobs.import_legacy_archive_job(spark, args.archive, args.output)
    elif command == "audit-archives":
        for row in archive_compression(spark, args.archives).collect():
            print(json.dumps(row.asDict()))
    elif command == "report":
        REPORTS[args.name](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    elif command == "merge-donations":
        with pinned_splits(spark):
            merge.merge_donations(spark, read_landed_text_numbered(spark, args.landing), args.table, args.quarantine)
    elif command == "merge-daily":
        applied = merge.merge_deliveries_by_day(spark, read_landed_text(spark, args.landing), args.table, before=args.before)
        print(json.dumps({"applied": applied}))
    else:
        query = _STREAMS[command](
            spark,
            args.landing,
            args.output,
            args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.continuous,
            processed_dir=args.processed_dir,
        )
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedtally-{args.command}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
