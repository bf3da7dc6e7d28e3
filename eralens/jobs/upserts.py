"""Maintain the latest-records, era-means and record-history tables.

Conflicts are resolved by row version alone, so upserts are idempotent and batches can be applied
in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, inline, lit, log2, struct

from eralens.functions.records import has_id
from eralens.operators.projection import explode_features, filter_era_records
from eralens.operators.versions import (
    get_latest_per_key,
    filter_newer_rows,
    build_record_history,
)
from eralens.plans.workspace import written
from eralens.schema import FEATURE_COUNT
from eralens.storage.store import Commit, TableStore

LATEST_RECORDS_TABLE = "latest_records"
MISSING_ID_TABLE = "rows_without_id"
COUNTED_RECORDS_TABLE = "counted_records"
ERA_MEANS_TABLE = "era_means"
HISTORY_TABLE = "record_history"

_VERSION_COLUMNS = ("release_id", "row_id")

# Width of a magnitude band, in powers of two. Values in the same band share a running sum.
_BAND_BITS = 10


def upsert_latest(
    commit: Commit, table: str, df: DataFrame, version_cols: Sequence[str]
) -> None:
    """Insert new ids and update those with a higher version. Cost depends only on the batch size."""
    commit.add_versions(
        table, get_latest_per_key(df, ["id"], version_cols), ["id"], version_cols
    )


def merge_latest(store: TableStore, batch_df: DataFrame) -> None:
    """Upsert a batch into the latest-records table, routing rows without an id to a separate table."""
    with store.commit() as commit:
        upsert_latest(
            commit, LATEST_RECORDS_TABLE, batch_df.filter(has_id()), _VERSION_COLUMNS
        )
        commit.upsert(MISSING_ID_TABLE, batch_df.filter(~has_id()), ["row_id"])


def refresh_era_means(
    store: TableStore, batch_df: DataFrame, width: int = FEATURE_COUNT
) -> None:
    """Incrementally update the era means: add the upserted rows and retract those they replace.

    Subtracting a huge value from a single running sum would lose the small values to rounding
    error. Each mean therefore keeps one sum per magnitude band, and empty bands are dropped.
    """
    incoming_df = filter_era_records(batch_df, width).filter(has_id())
    incoming_df = incoming_df.select("id", *_VERSION_COLUMNS, "era", "features")
    snapshot = store.snapshot()
    with store.commit() as commit:
        upserts_df = get_latest_per_key(incoming_df, ["id"], _VERSION_COLUMNS)
        if snapshot.has(COUNTED_RECORDS_TABLE):
            # Scan the stored records once, both to compare versions and to retract replaced rows.
            existing_df = written(
                snapshot.read(COUNTED_RECORDS_TABLE, matching=incoming_df.select("id"))
            )
            upserts_df = filter_newer_rows(
                upserts_df, existing_df, "id", _VERSION_COLUMNS
            )
        upserts_df = commit.upsert(COUNTED_RECORDS_TABLE, upserts_df, ["id"])
        deltas_df = _compute_signed_deltas(upserts_df, +1)
        if snapshot.has(COUNTED_RECORDS_TABLE):
            replaced_df = existing_df.join(upserts_df, "id", "left_semi")
            bands_df = snapshot.read(ERA_MEANS_TABLE).select(
                "era", "feature_index", inline("bands")
            )
            deltas_df = deltas_df.unionByName(
                _compute_signed_deltas(replaced_df, -1)
            ).unionByName(bands_df)
        commit.replace(ERA_MEANS_TABLE, _aggregate_banded_means(deltas_df))


def read_stored_era_means(store: TableStore) -> DataFrame:
    """Return ``record_count`` and ``mean`` per era and feature, over the latest row of each id."""
    return store.read(ERA_MEANS_TABLE).drop("bands")


def rebuild_history(
    store: TableStore, records: DataFrame, releases: DataFrame
) -> DataFrame:
    """Rebuild and return the history table: every record version with its validity interval."""
    with store.commit() as commit:
        return commit.replace(HISTORY_TABLE, build_record_history(records, releases))


def _compute_signed_deltas(records: DataFrame, sign: int) -> DataFrame:
    return explode_features(
        records.select("era", "features"), "features", "value"
    ).select(
        "era",
        "feature_index",
        floor(log2(F.abs("value")) / _BAND_BITS).alias("band"),
        lit(sign).cast("long").alias("count"),
        (sign * col("value")).alias("total"),
    )


def _aggregate_banded_means(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy("era", "feature_index", "band")
        .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        .filter(col("count") > 0)
        .groupBy("era", "feature_index")
        .agg(
            F.sum("count").alias("record_count"),
            (F.sum("total") / F.sum("count")).alias("mean"),
            collect_list(struct("band", "count", "total")).alias("bands"),
        )
    )
