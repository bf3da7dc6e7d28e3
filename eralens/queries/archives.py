"""Queries that read, extract and audit the fetched dataset archives."""

from pyspark.sql import DataFrame, SparkSession

from eralens.jobs.archive_means import read_archive_means, run_archive_means
from eralens.jobs.unpack import run_unpack, list_unpacked_files
from eralens.operators.fetches import audit_releases
from eralens.plans.workspace import create_scratch_dir
from eralens.queries.inputs import new_output_path
from eralens.sources.archives import read_archive_lines
from eralens.sources.restore import restore_archives
from eralens.sources.tables import read_table


def archive_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the data lines from every valid archive, excluding example files."""
    return read_archive_lines(read_table(spark, tables, "dataset_archives"))


def archive_unpack_job(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the latest valid fetch of each archive and list the resulting files."""
    output = new_output_path(spark)
    return list_unpacked_files(
        run_unpack(read_table(spark, tables, "dataset_archives"), output), output
    )


def archive_era_means_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each release's era means directly from its stored zip files and return the output."""
    archives = read_table(spark, tables, "dataset_archives")
    archive_dir = create_scratch_dir(spark)
    output = new_output_path(spark)
    restore_archives(archives, archive_dir)
    run_archive_means(archives.drop("zip_bytes"), archive_dir, output)
    return read_archive_means(spark, output)


def release_archive_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each release has a valid archive, plus its corrupt and duplicate fetches."""
    archives = read_table(spark, tables, "dataset_archives")
    return audit_releases(archives, read_table(spark, tables, "dataset_releases"))
