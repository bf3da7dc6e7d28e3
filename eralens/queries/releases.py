"""Queries that track changes to records and their feature means across releases."""

from pyspark.sql import DataFrame, SparkSession

from eralens.jobs.upserts import (
    LATEST_RECORDS_TABLE,
    merge_latest,
    rebuild_history,
    refresh_era_means,
    read_stored_era_means,
)
from eralens.operators.projection import filter_finite_records, split_by_range
from eralens.operators.versions import (
    compute_mean_shifts,
    compute_point_in_time_era_means,
    diff_releases,
)
from eralens.queries import sql_parts as sql
from eralens.queries.inputs import (
    load_data_file_records,
    new_output_path,
    load_era_records,
)
from eralens.sources.tables import read_table
from eralens.storage.store import TableStore

_LATEST_PER_RELEASE_SQL = """(
    SELECT * FROM feature_records WHERE id <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id, release_id)
)"""
_IS_LATEST_SQL = (
    "row_number() OVER (PARTITION BY id ORDER BY release_id DESC, row_id DESC) = 1"
)


def _split_by_load_order(
    spark: SparkSession, tables: str, batches: int
) -> list[DataFrame]:
    records = read_table(spark, tables, "feature_records")
    return split_by_range(records, records.row_id, batches)


def latest_records_upsert(
    spark: SparkSession, tables: str, batches: int = 2
) -> DataFrame:
    """Upsert records in batches into a table that holds the latest version of each id."""
    store = TableStore(spark, new_output_path(spark))
    for batch in _split_by_load_order(spark, tables, batches):
        merge_latest(store, batch)
    return store.read(LATEST_RECORDS_TABLE)


LATEST_RECORDS_SQL = f"""
    SELECT id, row_id, release_id, era, data_type, features, target
    FROM feature_records WHERE id <> '' QUALIFY {_IS_LATEST_SQL}
"""


def era_means_refresh(spark: SparkSession, tables: str, batches: int = 2) -> DataFrame:
    """Incrementally refresh the stored era means as batches insert and update records."""
    store = TableStore(spark, new_output_path(spark))
    for batch in _split_by_load_order(spark, tables, batches):
        refresh_era_means(store, batch)
    return read_stored_era_means(store)


CURRENT_ERA_MEANS_SQL = f"""
    WITH newest AS (FROM {sql.ERA_RECORDS} WHERE id <> '' QUALIFY {_IS_LATEST_SQL})
    FROM {sql.mean_rows("newest", "era")}
"""


def record_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store every version of each record with its validity interval (SCD Type 2)."""
    return rebuild_history(
        TableStore(spark, new_output_path(spark)),
        read_table(spark, tables, "feature_records"),
        read_table(spark, tables, "dataset_releases"),
    )


RECORD_HISTORY_SQL = f"""
    WITH dated AS (
        SELECT id, row_id, release_id, published_at,
               struct_pack(era, data_type, features, target) AS content
        FROM {_LATEST_PER_RELEASE_SQL} JOIN dataset_releases USING (release_id)
    ), marked AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER in_time AS starts,
               row_number() OVER in_time AS place, count(*) OVER (PARTITION BY id) AS places
        FROM dated WINDOW in_time AS (PARTITION BY id ORDER BY published_at, release_id)
    )
    SELECT id, CAST(row_number() OVER in_time AS INTEGER) AS version_no, row_id,
           published_at AS valid_from, lead(published_at) OVER in_time AS valid_to,
           coalesce(lead(place) OVER in_time, places + 1) - place AS release_count
    FROM marked WHERE starts WINDOW in_time AS (PARTITION BY id ORDER BY place)
"""


def era_means_as_of_releases(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time era means as of each release, ignoring later revisions."""
    return compute_point_in_time_era_means(load_era_records(spark, tables))


PAST_ERA_MEANS_SQL = f"""
    WITH usable AS (FROM {sql.ERA_RECORDS} WHERE id <> ''), known_then AS (
        SELECT as_of, era, features
        FROM usable JOIN (SELECT DISTINCT release_id AS as_of FROM usable) ON release_id <= as_of
        QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY release_id DESC, row_id DESC) = 1
    )
    SELECT * RENAME (as_of AS release_id) FROM {sql.mean_vectors("known_then", "as_of, era")}
"""


def release_record_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the records added, removed or changed in each release relative to the previous one."""
    return diff_releases(read_table(spark, tables, "feature_records"))


RELEASE_CHANGES_SQL = f"""
    WITH kept AS {_LATEST_PER_RELEASE_SQL}, steps AS (
        SELECT release_id AS later, lag(release_id) OVER (ORDER BY release_id) AS earlier
        FROM (SELECT DISTINCT release_id FROM kept) QUALIFY earlier IS NOT NULL
    ), compared AS (
        SELECT later AS release_id, id, earlier AS previous_release_id,
               CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
                    ELSE 'changed' END AS change_kind,
               if(change_kind = 'changed', concat_ws(',',
                   if(a.era IS DISTINCT FROM b.era, 'era', NULL),
                   if(a.data_type IS DISTINCT FROM b.data_type, 'data_type', NULL),
                   if(a.features IS DISTINCT FROM b.features, 'features', NULL),
                   if(a.target IS DISTINCT FROM b.target, 'target', NULL)), NULL) AS changed_fields
        FROM (FROM kept JOIN steps ON release_id = earlier) a
        FULL JOIN (FROM kept JOIN steps ON release_id = later) b USING (id, earlier, later)
    )
    FROM compared WHERE changed_fields IS DISTINCT FROM ''
"""


def release_mean_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shift in each era's mean vector between consecutive releases' data files."""
    return compute_mean_shifts(
        filter_finite_records(load_data_file_records(spark, tables))
    )


MEAN_SHIFTS_SQL = f"""
    WITH finite AS (FROM {sql.accepted_lines(sql.DATA_FILE_LINES)} WHERE {sql.HAS_FINITE_FEATURES}), steps AS (
        SELECT *, lag(release_id) OVER w AS previous_release_id, mean - lag(mean) OVER w AS shift
        FROM {sql.mean_rows("finite", "release_id, era")}
        WINDOW w AS (PARTITION BY era, feature_index ORDER BY release_id)
    )
    SELECT release_id, era, record_count, previous_release_id,
           sqrt(sum(shift * shift)) AS distance, max(abs(shift)) AS largest_shift
    FROM steps GROUP BY ALL
"""
