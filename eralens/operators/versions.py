"""Record versioning and change detection across releases.

Rows are first deduplicated by id and release within each partition, with a fingerprint replacing
the features. An id's window then holds at most one narrow row per release, regardless of how
many times the id was loaded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from eralens.functions.records import has_id
from eralens.functions.vectors import (
    subtract_vectors,
    euclidean_distance,
    vector_fingerprint,
    running_vector_sum,
)
from eralens.operators.means import (
    compute_feature_means,
    compute_feature_totals,
    merge_totals,
    totals_to_means,
)
from eralens.plans.joins import prepare_lookup
from eralens.schema import FEATURE_COUNT

_CONTENT_FIELDS = ("era", "data_type", "features", "target")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols``. Nulls rank lowest."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("row")
    )
    return latest.select(*keys, "row.*")


def filter_newer_rows(
    incoming: DataFrame, stored: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is missing from ``stored`` or has an older version there."""
    stored_versions = stored.select(key, struct(*version_cols).alias("_stored"))
    is_newer = col("_stored").isNull() | (struct(*version_cols) > col("_stored"))
    return incoming.join(stored_versions, key, "left").filter(is_newer).drop("_stored")


def build_record_history(records: DataFrame, releases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from publication until the next version.

    Absence from a release does not close a version. Releases not in ``releases`` are excluded.
    """
    dated_records = _get_latest_content_per_release(records).join(
        prepare_lookup(releases), "release_id"
    )
    id_window = Window.partitionBy("id").orderBy("published_at", "release_id")
    is_new_version = ~col("content").eqNullSafe(lag("content").over(id_window))
    versions = (
        dated_records.withColumn("starts", is_new_version)
        .withColumn("version_no", count_if("starts").over(id_window).cast("int"))
        .groupBy("id", "version_no")
        .agg(
            F.max(when(col("starts"), col("row_id"))).alias("row_id"),
            F.min("published_at").alias("valid_from"),
            count("*").alias("release_count"),
        )
    )
    valid_to = lead("valid_from").over(Window.partitionBy("id").orderBy("version_no"))
    return versions.select(
        "id",
        "version_no",
        "row_id",
        "valid_from",
        valid_to.alias("valid_to"),
        "release_count",
    )


def diff_releases(records: DataFrame) -> DataFrame:
    """Return the ids added, removed or changed in each release relative to the previous one."""
    release_window = Window.orderBy("release_id")
    release_sequence = (
        records.filter(has_id())
        .select("release_id")
        .distinct()
        .withColumn("before", lag("release_id").over(release_window))
        .withColumn("after", lead("release_id").over(release_window))
    )
    id_window = Window.partitionBy("id").orderBy("release_id")
    snapshots = _get_latest_content_per_release(records).withColumns(
        {
            "seen_before": lag("release_id").over(id_window),
            "seen_after": lead("release_id").over(id_window),
            "earlier": lag("content").over(id_window),
        }
    )

    changed_fields = concat_ws(
        ",",
        *(
            when(~col("content")[name].eqNullSafe(col("earlier")[name]), name)
            for name in _CONTENT_FIELDS
        ),
    )
    present_in_previous = col("seen_before").eqNullSafe(col("before"))
    missing_from_next = ~col("seen_after").eqNullSafe(col("after"))
    # Each row can emit two changes: one in its own release, and a removal in the next.
    current_change = struct(
        col("release_id"),
        col("before").alias("previous_release_id"),
        when(~present_in_previous, "added")
        .when(changed_fields != "", "changed")
        .alias("change_kind"),
        when(present_in_previous, changed_fields).alias("changed_fields"),
    )
    removal = struct(
        col("after").alias("release_id"),
        col("release_id").alias("previous_release_id"),
        when(missing_from_next, "removed").alias("change_kind"),
        lit(None).cast("string").alias("changed_fields"),
    )
    return (
        snapshots.join(prepare_lookup(release_sequence), "release_id")
        .select("id", inline(array(current_change, removal)))
        .filter(col("change_kind").isNotNull() & col("previous_release_id").isNotNull())
        .select(
            "release_id", "id", "previous_release_id", "change_kind", "changed_fields"
        )
    )


def compute_mean_shifts(records: DataFrame, width: int = FEATURE_COUNT) -> DataFrame:
    """Compute the shift in each era's mean vector since the last release containing that era."""
    era_window = Window.partitionBy("era").orderBy("release_id")
    means = compute_feature_means(records, ["release_id", "era"], width).withColumns(
        {
            "previous_release_id": lag("release_id").over(era_window),
            "previous": lag("means").over(era_window),
        }
    )
    return means.select(
        "release_id",
        "era",
        "record_count",
        "previous_release_id",
        euclidean_distance("means", "previous", width).alias("distance"),
        array_max(transform(subtract_vectors("means", "previous"), F.abs)).alias(
            "largest_shift"
        ),
    )


def compute_point_in_time_era_means(
    records: DataFrame, width: int = FEATURE_COUNT
) -> DataFrame:
    """Compute era means as of each release, using the latest row per id at that point.

    A row is valid from its own release until the next one containing its id. Rows are first summed
    per era and validity interval. A running sum over a release's intervals gives the totals still
    valid at each later release, so nothing is subtracted and no record is duplicated per release.
    """
    records = records.filter(has_id()).select(
        "id", "release_id", "row_id", "era", "features"
    )
    release_sequence = prepare_lookup(
        records.select("release_id")
        .distinct()
        .withColumn("since", row_number().over(Window.orderBy("release_id")))
        .withColumn("end", F.max("since").over(Window.partitionBy()) + 1)
    )
    valid_until = coalesce(
        lead("since").over(Window.partitionBy("id").orderBy("since")), "end"
    )
    latest = get_latest_per_key(records, ["id", "release_id"], ["row_id"]).join(
        release_sequence, "release_id"
    )
    interval_totals = compute_feature_totals(
        latest.withColumn("until", valid_until), ["era", "since", "until"], width
    )

    interval_window = Window.partitionBy("era", "since").orderBy(desc("until"))
    first_release_no = coalesce(lead("until").over(interval_window), "since")
    active_totals = interval_totals.select(
        "era",
        F.sum("record_count").over(interval_window).alias("record_count"),
        running_vector_sum("sums", interval_window, width).alias("sums"),
        sequence(first_release_no, col("until") - 1).alias("places"),
    ).withColumn("since", explode("places"))
    release_totals = active_totals.join(release_sequence, "since")
    return totals_to_means(
        merge_totals(release_totals, ["release_id", "era"], width=width)
    )


def _get_latest_content_per_release(records: DataFrame) -> DataFrame:
    content = struct(
        "era",
        "data_type",
        vector_fingerprint(col("features")).alias("features"),
        "target",
    )
    projected = records.filter(has_id()).select(
        "id", "release_id", "row_id", content.alias("content")
    )
    return get_latest_per_key(projected, ["id", "release_id"], ["row_id"])
