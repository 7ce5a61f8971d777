"""Conversion and loading jobs."""

from pyspark.sql import DataFrame, SparkSession

from newsdesk.analyses import ingest_health
from newsdesk.jobs import convert, ingest, load
from newsdesk.jobs.archive import Archive, update_archive
from newsdesk.jobs.clean import CLEAN_TABLE
from newsdesk.operators import flatten
from newsdesk.operators.payloads import explode_documents, monthly_payloads
from newsdesk.operators.series import monthly_sums, sums_to_averages
from newsdesk.scratch import new_scratch_path
from newsdesk.sources.monthly import write_monthly_parquet
from newsdesk.sources.raw_folders import write_raw_folders
from newsdesk.sources.tables import read_articles, read_raw_files, read_table


def flatten_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document in the raw files into one typed row."""
    payloads = monthly_payloads(read_raw_files(spark, data_dir))
    return flatten.flatten_articles(explode_documents(payloads))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON types observed for each document field per period."""
    return ingest_health.payload_schema_drift(read_raw_files(spark, data_dir))


def convert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw files to a directory tree, convert them and return a per-file report."""
    json_dir = new_scratch_path(spark, "json")
    write_raw_folders(monthly_payloads(read_raw_files(spark, data_dir)), json_dir)
    return convert.convert_archive(
        spark, json_dir, new_scratch_path(spark, "monthly")
    ).rows


def convert_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw files, rebuild the articles table and return a single-row summary."""
    archive = Archive.scratch(spark)
    payloads = monthly_payloads(read_raw_files(spark, data_dir))
    return load.convert_and_load(payloads, archive.monthly_dir, archive.warehouse)


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly store, rebuild the articles table from it and return table statistics."""
    archive = Archive.scratch(spark)
    write_monthly_parquet(read_articles(spark, data_dir), archive.monthly_dir)
    return load.load_articles(archive.monthly_dir, archive.warehouse)


def archive_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the deliveries and return monthly metrics for the cleaned table."""
    archive = Archive.scratch(spark)
    update_archive(
        archive, read_table(spark, data_dir, "deliveries"), ingest=ingest.ingest_months
    )
    return sums_to_averages(monthly_sums(archive.warehouse.table(CLEAN_TABLE)))
