"""Ingest, clean and analyse news archives on Spark."""

import datetime
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsdesk import schema
from newsdesk.analyses.headlines import MIN_HEADLINES
from newsdesk.jobs import analyse, clean, convert, ingest, load, repair
from newsdesk.jobs.archive import Archive, update_archive
from newsdesk.operators import manifests, nulls, periods
from newsdesk.operators.timestamps import DateParseError
from newsdesk.plans.catalog import named_queries
from newsdesk.scratch import scratch_scope
from newsdesk.session import build_session
from newsdesk.sources.conversion_log import conversion_failures
from newsdesk.sources.ledger import import_manifests, read_ledger
from newsdesk.sources.raw_folders import write_raw_folders
from newsdesk.sources.raw_zone import read_raw
from newsdesk.streaming import articles as article_streams
from newsdesk.streaming import ingest as ingest_streams
from newsdesk.streaming.runtime import read_inbox

_MAX_DESKS_SHOWN = 200

# The refresh mode controls which months with an existing payload are re-ingested.
_REFRESH_MODES = {
    "never": ingest.ingest_months,
    "open": ingest.refresh_open_months,
    "changed": ingest.ingest_changes,
}

# Each streaming job's input schema and the function that starts it.
_STREAMS = {
    "deliveries": (schema.DELIVERY, ingest_streams.start_delivery_ingest),
    "raw-files": (schema.RAW_FILE, ingest_streams.start_conversion),
    "manifest-state": (schema.LOG_ENTRY, ingest_streams.start_manifest_state),
    "latest-articles": (
        schema.PARTITIONED_ARTICLE,
        article_streams.start_latest_articles,
    ),
    "desk-months": (schema.PARTITIONED_ARTICLE, article_streams.start_desk_months),
    "desk-terms": (schema.PARTITIONED_ARTICLE, article_streams.start_desk_terms),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsdesk").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, DateParseError) as error:
        raise SystemExit(f"newsdesk {args.command}: {error}") from error


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate pending months, ingest them into the raw zone and update the ledger."""
    archive = Archive.at(spark, args.archive)
    deliveries = _read_deliveries(spark, args)
    months = _build_month_spine(deliveries, args)
    if not args.retry:
        state = manifests.ledger_state(read_ledger(spark, archive.ledger_dir))
        failed_months = state.filter(state.status != schema.SUCCESS)
        months = months.join(failed_months, schema.FEED_PERIOD_KEY, "left_anti")
    _REFRESH_MODES[args.refresh](
        deliveries, months, archive.raw_dir, archive.ledger_dir
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Restore missing and corrupt raw payloads from deliveries, and reconcile the ledger."""
    archive = Archive.at(spark, args.archive)
    actions = repair.repair_raw_zone(
        _read_deliveries(spark, args), archive.raw_dir, archive.ledger_dir
    )
    _save_and_show_report(actions.filter("action != 'kept'"), "repairs", args)


def _ledger(spark: SparkSession, args: Namespace) -> None:
    """Merge manifests and ingest logs into the ledger, and report each feed's counters."""
    ledger_dir = Archive.at(spark, args.archive).ledger_dir
    if args.manifests:
        import_manifests(
            spark.read.schema(schema.MANIFEST).parquet(args.manifests), ledger_dir
        )
    if args.manifest_json:
        manifest_df = spark.read.text(args.manifest_json, wholetext=True).toDF("body")
        import_manifests(
            manifest_df.withColumn("feed_id", lit(args.feed_id)), ledger_dir
        )
    if args.log:
        ingest.merge_ingest_log(
            spark.read.schema(schema.LOG_ENTRY).parquet(args.log), ledger_dir
        )
    _save_and_show_report(
        manifests.ledger_counters(read_ledger(spark, ledger_dir)), "counters", args
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the raw zone as JSON files and the ledger as a table of JSON manifests."""
    archive = Archive.at(spark, args.archive)
    manifests_df = manifests.ledger_manifests(read_ledger(spark, archive.ledger_dir))
    manifests_df.write.parquet(f"{args.output}/manifests.parquet")
    write_raw_folders(read_raw(spark, archive.raw_dir), f"{args.output}/json")


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Flatten new and changed payloads from the raw zone or JSON files into the monthly store."""
    archive = Archive.at(spark, args.archive)
    if args.json_dir:
        convert.convert_archive(
            spark, args.json_dir, archive.monthly_dir, args.feed_id, args.only_new
        )
    else:
        convert.convert_landed(
            spark, archive.raw_dir, archive.monthly_dir, args.only_new
        )
    failures = conversion_failures(spark, archive.monthly_dir)
    if not failures.filter("state = 'open'").isEmpty():
        _save_and_show_report(failures, "conversion-failures", args)


def _list_replaced(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of superseded table versions, which are no longer read."""
    for folder in Archive.at(spark, args.archive).warehouse.replaced_folders():
        print(folder)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the articles table from monthly Parquet and show its statistics."""
    archive = Archive.at(spark, args.archive)
    source_dir = args.parquet_dir or archive.monthly_dir
    allow_schema_drift = bool(args.parquet_dir)
    load.load_articles(
        source_dir, archive.warehouse, args.table, allow_schema_drift
    ).show()


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Save a cleaned copy of the articles table."""
    warehouse = Archive.at(spark, args.archive).warehouse
    clean.clean_articles(
        warehouse, args.source, args.target, _build_cleaning_rules(args)
    )


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Run the four standard analyses on a table and write the results to a new folder."""
    articles = Archive.at(spark, args.archive).warehouse.table(args.table)
    output_dir = args.output or _timestamped_dir(args, "analyses")
    results = analyse.analyse_articles(
        articles, output_dir, min_headlines=args.min_headlines, seed=args.seed
    )
    results["top_word_per_desk"].orderBy("news_desk").show(
        _MAX_DESKS_SHOWN, truncate=False
    )
    print(f"All results are in {output_dir}")


def _update(spark: SparkSession, args: Namespace) -> None:
    """Ingest, convert, load and clean in one run."""
    archive = Archive.at(spark, args.archive)
    deliveries = _read_deliveries(spark, args)
    months = _build_month_spine(deliveries, args)
    rules = _build_cleaning_rules(args)
    update_archive(
        archive, deliveries, months, rules, _REFRESH_MODES[args.refresh]
    ).loaded.show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates its output as Parquet files arrive in an inbox."""
    input_schema, start_stream = _STREAMS[args.job]
    start_stream(
        read_inbox(spark, args.inbox, input_schema), args.output, args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data folder, and show or save its result."""
    query = named_queries()[args.name]
    query_kwargs = (
        {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    result = query(spark, args.data_dir, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _save_and_show_report(report_df: DataFrame, name: str, args: Namespace) -> None:
    """Save a full feed report in the archive and show its first rows."""
    report_dir = _timestamped_dir(args, f"reports/{name}")
    report_df.write.parquet(report_dir)
    report_df.sparkSession.read.parquet(report_dir).orderBy("feed_id").show()
    print(f"The whole report is in {report_dir}")


def _timestamped_dir(args: Namespace, parent: str) -> str:
    now = datetime.datetime.now(datetime.UTC)
    return f"{args.archive.rstrip('/')}/{parent}/{now:%Y-%m-%dT%H%M%S.%fZ}"


def _read_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schema.DELIVERY).parquet(args.deliveries)


def _build_month_spine(deliveries: DataFrame, args: Namespace) -> DataFrame:
    if args.feeds:
        feeds = deliveries.sparkSession.read.schema(schema.FEED).parquet(args.feeds)
    else:
        null_year_exprs = "int(NULL) AS start_year", "int(NULL) AS end_year"
        feeds = deliveries.selectExpr("feed_id", *null_year_exprs).distinct()
    return periods.month_spine(feeds, args.as_of, args.start_year, args.end_year)


def _build_cleaning_rules(args: Namespace) -> clean.CleaningRules:
    max_null_share = None if args.keep_nulls else args.max_null_share
    return clean.CleaningRules(max_null_share, args.dedup, args.strict_dates)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="newsdesk", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, requires_archive: bool = True
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if requires_archive:
            subparser.add_argument("archive", help="the archive's root folder")
        return subparser.add_argument

    add_arg = add_command("ingest", _ingest)
    _add_ingest_options(add_arg, refresh="never")
    add_arg(
        "--no-retry",
        dest="retry",
        action="store_false",
        help="skip months that failed before",
    )

    add_arg = add_command("repair", _repair)
    add_arg("deliveries", help="Parquet table of delivered answers")

    add_arg = add_command("ledger", _ledger)
    add_arg("--manifests", help="Parquet table of manifests to import")
    add_arg("--manifest-json", help="one feed's manifest file to import")
    add_arg("--feed-id", type=int, default=1, help="the feed of --manifest-json")
    add_arg("--log", help="Parquet table of outcome reports to merge")

    add_arg = add_command("export", _export)
    add_arg("output", help="a new folder")

    add_arg = add_command("convert", _convert)
    add_arg(
        "--all",
        dest="only_new",
        action="store_false",
        help="also redo converted months",
    )
    add_arg(
        "--json-dir",
        help="read <feed_id>/YYYY/MM.json files here instead of the raw zone",
    )
    add_arg("--feed-id", type=int, help="take --json-dir as this one feed's folder")

    add_arg = add_command("load", _load)
    add_arg("--table", default=load.ARTICLES_TABLE)
    add_arg(
        "--parquet-dir",
        help="load another tool's monthly files, whose types may have drifted",
    )

    add_arg = add_command("clean", _clean)
    add_arg("--source", default=load.ARTICLES_TABLE)
    add_arg("--target", default=clean.CLEAN_TABLE)
    _add_cleaning_options(add_arg)

    add_arg = add_command("analyse", _analyse)
    add_arg("--table", default=clean.CLEAN_TABLE)
    add_arg("--output", help="a new folder; by default a dated one in the archive")
    add_arg(
        "--min-headlines",
        type=int,
        default=MIN_HEADLINES,
        help="smallest desk for word analyses",
    )
    add_arg("--seed", type=int, default=42, help="for drawing the word-cloud desks")

    add_arg = add_command("update", _update)
    _add_ingest_options(add_arg, refresh="changed")
    _add_cleaning_options(add_arg)

    add_command("replaced", _list_replaced)

    add_arg = add_command("stream", _stream, requires_archive=False)
    add_arg("job", choices=_STREAMS)
    add_arg("inbox")
    add_arg("output")
    add_arg(
        "--interval",
        help="keep polling, e.g. '1 minute'; by default stop when caught up",
    )

    add_arg = add_command("query", _query, requires_archive=False)
    add_arg("name", choices=named_queries(), metavar="name")
    add_arg("data_dir", help="folder with articles.parquet and the other input tables")
    add_arg("--output", help="save the result as Parquet in this new folder")
    add_arg("--rows", type=int, default=20, help="how many rows to show")
    _add_run_date(add_arg)
    return parser


def _add_ingest_options(add_arg: Callable, refresh: str) -> None:
    add_arg("deliveries", help="Parquet table of delivered answers")
    add_arg(
        "--feeds",
        help="Parquet table of feeds; by default every feed that has a delivery",
    )
    add_arg("--start-year", type=int, default=periods.DEFAULT_START_YEAR)
    add_arg("--end-year", type=int, default=periods.DEFAULT_END_YEAR)
    add_arg(
        "--refresh",
        choices=_REFRESH_MODES,
        default=refresh,
        help="replace no payload, those fetched before their month ended, or any that has a later "
        "valid answer (default: %(default)s)",
    )
    _add_run_date(add_arg)


def _add_run_date(add_arg: Callable) -> None:
    today = datetime.datetime.now(datetime.UTC).date()
    add_arg(
        "--as-of",
        type=datetime.date.fromisoformat,
        default=today,
        help="skip later months",
    )


def _add_cleaning_options(add_arg: Callable) -> None:
    add_arg(
        "--max-null-share",
        type=float,
        default=nulls.MAX_NULL_SHARE,
        help="drop sparser columns",
    )
    add_arg(
        "--keep-nulls", action="store_true", help="switch the missing-value policy off"
    )
    add_arg(
        "--dedup",
        choices=("latest", "purge"),
        default="latest",
        help="keep one copy, or none",
    )
    add_arg("--strict-dates", action="store_true", help="fail on an unreadable date")
