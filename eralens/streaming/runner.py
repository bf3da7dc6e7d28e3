"""Helpers for running streaming queries with exactly-once semantics across restarts.

Every job takes a trigger interval, ``every``. With a value such as ``"1 minute"`` it runs until
stopped. With ``None`` it processes the available data and exits; the next run resumes from there.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eralens.operators.parsing import filter_accepted, rejected
from eralens.plans.workspace import cached
from eralens.storage.store import Commit, Snapshot, TableStore

log = logging.getLogger(__name__)

Apply = Callable[[DataFrame, Commit], object]
Publish = Callable[[Snapshot], object]

_PARSE_ERRORS = "parse_errors"


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query that keeps its progress and state in ``checkpoint``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_store_sink(
    stream: DataFrame,
    store: TableStore,
    process_batch: Apply,
    every: str | None,
    publish: Publish | None = None,
) -> StreamingQuery:
    """Commit each micro-batch of new or updated rows, and then ``publish`` it.

    A commit records its batch id. When Spark replays a committed batch after a restart, the commit
    is skipped but ``publish`` runs again, so it must be idempotent.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().stream_batch:
            # Spark saves the state of a batch only if all of its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with store.commit() as commit:
                commit.stream_batch = batch_id
                process_batch(batch, commit)
        if publish:
            publish(store.snapshot())

    checkpoint = store.root / "_stream"
    if store.snapshot().stream_batch >= 0 and not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint.uri} is gone, so batches would be numbered anew"
        )
    return start(
        stream.writeStream.outputMode("update").foreachBatch(commit_batch),
        checkpoint.uri,
        every,
    )


def start_record_sink(
    parsed: DataFrame,
    store: TableStore,
    process_batch: Apply,
    every: str | None,
    publish: Publish | None = None,
) -> StreamingQuery:
    """Run :func:`start_store_sink` on parsed lines, passing cached valid rows to ``process_batch``.

    Rejected lines are counted in the same commit, so :func:`get_malformed_line_count` stays exact.
    """

    def count_errors_and_process(batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            rejected_count = rejected(batch).count()
            log.info(
                "batch %s drops %s malformed lines", commit.stream_batch, rejected_count
            )
            commit.notes[_PARSE_ERRORS] = (
                commit.notes.get(_PARSE_ERRORS, 0) + rejected_count
            )
            process_batch(filter_accepted(batch).drop("cause"), commit)

    return start_store_sink(parsed, store, count_errors_and_process, every, publish)


def get_malformed_line_count(store: TableStore) -> int:
    """Return the number of lines the store's stream has rejected across all batches and restarts."""
    return store.snapshot().notes.get(_PARSE_ERRORS, 0)


def start_upserts(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Materialize a small streaming aggregate as a table, upserting only the groups that changed."""
    if not store.snapshot().has(table):
        with store.commit() as commit:
            commit.declare(table, stream.schema, keys)
    return start_store_sink(
        stream, store, lambda batch, commit: commit.upsert(table, batch, keys), every
    )


def add_totals(
    commit: Commit,
    table: str,
    totals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge a batch's totals into the stored ones using ``agg_exprs``; return the upserted rows."""
    if not commit.has(table):
        return commit.upsert(table, totals, keys)
    with cached(totals):
        combined_totals = totals.unionByName(
            commit.read(table, matching=totals.select(*keys))
        )
        return commit.upsert(
            table, combined_totals.groupBy(*keys).agg(*agg_exprs), keys
        )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
