"""Validation, deduplication and auditing of archive fetches."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, sha2, when, zeroifnull

from eralens.functions.times import elapsed_units
from eralens.operators.versions import get_latest_per_key
from eralens.sources.archives import NO_CONTENT, archive_damage


def check_archives(archives: DataFrame) -> DataFrame:
    """Validate archives, replacing ``zip_bytes`` with ``damage`` (null for a valid archive)."""
    return archives.withColumn("damage", archive_damage("zip_bytes")).drop("zip_bytes")


def check_logged_fetches(fetch_log: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``damage`` to a fetch log. A fetch with a missing or empty file also counts as damaged."""
    checked_files = check_archives(files).withColumn("has_file", lit(True))
    damage = when(col("has_file"), col("damage")).otherwise(NO_CONTENT)
    joined = fetch_log.join(checked_files, "archive_id", "left")
    return joined.select(*fetch_log.columns, damage.alias("damage"))


def filter_damaged_fetches(checked_fetches: DataFrame) -> DataFrame:
    """Return the fetches that failed validation."""
    return checked_fetches.filter(col("damage").isNotNull())


def get_latest_valid_fetches(checked_fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch per ``archive_path``, ignoring any newer damaged fetches."""
    valid_fetches = checked_fetches.filter(col("damage").isNull()).drop("damage")
    return get_latest_per_key(
        valid_fetches, ["archive_path"], ["fetched_at", "archive_id"]
    )


def audit_releases(archives: DataFrame, releases: DataFrame) -> DataFrame:
    """Report fetch counts and the delay from publication to the first valid fetch, per release.

    Counts all fetches, damaged fetches, distinct valid contents and lost paths (those with no valid
    fetch in the release). Contents are compared by SHA-256 digest to avoid shuffling the archives.
    """
    checked_fetches = check_archives(
        archives.withColumn("digest", sha2("zip_bytes", 256))
    )
    is_valid = col("damage").isNull()
    path = col("archive_path")
    counts = {
        "fetch_count": F.count("*"),
        "damaged_count": F.count("damage"),
        "content_count": count_distinct(when(is_valid, col("digest"))),
        "lost_path_count": count_distinct(path) - count_distinct(when(is_valid, path)),
    }
    fetch_stats = checked_fetches.groupBy("release_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(when(is_valid, col("fetched_at"))).alias("first_sound_at"),
    )
    return fetch_stats.join(releases, "release_id", "full").select(
        "release_id",
        *(zeroifnull(name).alias(name) for name in counts),
        "first_sound_at",
        elapsed_units("published_at", "first_sound_at", timedelta(seconds=1)).alias(
            "wait_seconds"
        ),
    )
