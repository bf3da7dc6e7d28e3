"""Size thresholds at which operators switch to their plan for large inputs.

Each limit only selects between two exact plans. Rows are never dropped or sampled.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class ConfigurableLimit(NamedTuple):
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.eralens.broadcastBytes", 32 << 20)

# Maximum number of values of one feature gathered in a single task (32 MB of doubles).
MAX_COLUMN_VALUES = ConfigurableLimit("spark.eralens.columnValues", 4_000_000)

# Maximum number of mean vectors that one process compares at a time.
MAX_CENTERS = ConfigurableLimit("spark.eralens.centers", 1024)

# Maximum number of input files the application opens directly to check for a byte-order mark.
MAX_OPENED_FILES = ConfigurableLimit("spark.eralens.openedFiles", 1000)

# Approximate maximum size of a byte range in a text file that Spark's built-in reader cannot read.
MAX_RANGE_BYTES = ConfigurableLimit("spark.eralens.rangeBytes", 128 << 20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
