"""The archive's directory layout and the end-to-end pipeline that updates it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk import schema
from newsdesk.jobs.clean import (
    CLEAN_TABLE,
    DEFAULT_RULES,
    REJECTED_SUFFIX,
    CleaningReport,
    CleaningRules,
    clean_articles,
)
from newsdesk.jobs.convert import convert_landed
from newsdesk.jobs.ingest import delivered_months, ingest_changes
from newsdesk.jobs.load import ARTICLES_TABLE, load_articles, load_report
from newsdesk.jobs.outcomes import Outcomes
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.conversion_log import last_conversion_run
from newsdesk.sources.versioned import VersionedTable
from newsdesk.sources.warehouse import DEFAULT_DATABASE, Warehouse

BUILT_TABLES = (ARTICLES_TABLE, CLEAN_TABLE, CLEAN_TABLE + REJECTED_SUFFIX)


class Archive(NamedTuple):
    """Storage locations for the pipeline stages."""

    raw_dir: str
    ledger_dir: str
    monthly_dir: str
    builds_dir: str
    warehouse: Warehouse

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, database: str | None = DEFAULT_DATABASE
    ) -> "Archive":
        """Return an archive with the standard directory layout under `root`."""
        root = root.rstrip("/")
        warehouse = Warehouse(spark, f"{root}/tables", database)
        return cls(
            f"{root}/raw",
            f"{root}/ledger",
            f"{root}/monthly",
            f"{root}/builds",
            warehouse,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Archive":
        """Return an empty archive in the shared scratch folder."""
        return cls.at(spark, new_scratch_path(spark, "archive"), database=None)


class ArchiveRun(NamedTuple):
    """Reports from each stage of a pipeline run."""

    ingested: Outcomes
    converted: Outcomes
    loaded: DataFrame
    cleaned: CleaningReport


def update_archive(
    archive: Archive,
    deliveries: DataFrame,
    months: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    ingest: Callable[[DataFrame, DataFrame, str, str], Outcomes] = ingest_changes,
) -> ArchiveRun:
    """Ingest, convert, load and clean to produce the `articles` and `articles_clean` tables.

    `months` defaults to every month with a delivery. `ingest` determines which payloads are
    replaced, and only new and replaced payloads are converted. The rebuild is skipped if an earlier
    update built the tables from the same conversions and rules. After a rebuild, the warehouse
    can list or delete the superseded table versions.
    """
    months = delivered_months(deliveries) if months is None else months
    ingest_outcomes = ingest(deliveries, months, archive.raw_dir, archive.ledger_dir)
    conversion_outcomes = convert_landed(
        deliveries.sparkSession, archive.raw_dir, archive.monthly_dir
    )
    cleaning_report = _build_tables(archive, rules)
    load_stats = load_report(archive.warehouse.table(ARTICLES_TABLE))
    return ArchiveRun(ingest_outcomes, conversion_outcomes, load_stats, cleaning_report)


def _build_tables(archive: Archive, rules: CleaningRules) -> CleaningReport:
    """Load and clean the articles, unless the tables are already up to date.

    The build is recorded last, so an interrupted build is retried on the next run.
    """
    warehouse = archive.warehouse
    spark = archive.warehouse.spark
    builds = VersionedTable(spark, archive.builds_dir, schema=schema.BUILD_ENTRY)
    conversion_run = last_conversion_run(spark, archive.monthly_dir)

    def get_build_key() -> str:
        versions = [warehouse.version(name) for name in BUILT_TABLES]
        return f"conversion {conversion_run}, tables {versions}, {rules}"

    # Changes to the monthly store cannot be detected without a conversion log.
    if conversion_run and (
        previous_build := builds.read().filter(col("state") == get_build_key()).first()
    ):
        for name in BUILT_TABLES:
            warehouse.publish(name)
        return CleaningReport.from_json(previous_build.report)

    load_articles(archive.monthly_dir, warehouse)
    report = clean_articles(warehouse, rules=rules)
    builds.upsert(
        spark.sql("SELECT ? AS state, ? AS report", [get_build_key(), report.to_json()])
    )
    return report
