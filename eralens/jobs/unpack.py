"""Extract each fetched archive into its own directory, excluding example files.

Output layout:

- ``current/<archive path>/`` holds the members of the latest valid fetch and a ``_FETCH`` marker.
- ``replaced/`` retains the directories of superseded fetches. They are never read.
- ``staging/`` holds a directory during extraction, before it is renamed into ``current``, so an
  interrupted run never leaves partial or stale files in ``current``.
- ``damaged/`` holds one report per run listing the skipped fetches.

Source archives are never modified. The file system must support directory renames, as HDFS does.
"""

import contextlib
import hashlib
import io
import json
import posixpath
import shutil
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import from_arrow_schema

from eralens.operators.fetches import (
    check_archives,
    filter_damaged_fetches,
    get_latest_valid_fetches,
)
from eralens.plans.joins import prepare_lookup
from eralens.plans.workspace import settled
from eralens.sources.archives import is_example_file
from eralens.storage.locations import Location
from eralens.storage.task_files import open_file_system, encode_file_name

_FETCH_MARKER = "_FETCH"
_MAX_NAME_BYTES = 200

_INVENTORY_SCHEMA = pa.schema(
    {
        "archive_path": pa.string(),
        "member": pa.string(),
        "archive_id": pa.int64(),
        "byte_count": pa.int64(),
        "sha256": pa.string(),
    }
)


def run_unpack(archives_df: DataFrame, output: str) -> DataFrame:
    """Extract the latest valid fetches and return each ``archive_path`` with a ``changed`` flag.

    Directories that already hold the same or a newer fetch are skipped, so reruns are cheap.
    """
    root = Location(archives_df.sparkSession, output)
    uri = root.uri
    checked_df = settled(check_archives(archives_df))
    filter_damaged_fetches(checked_df).write.parquet(
        (root / "damaged").fresh_child("run=").uri
    )

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_file_system(uri)
        for batch in batches:
            metadata_rows = batch.drop_columns("zip_bytes").to_pylist()
            changed = [
                _install_archive(fs, base_path, metadata, zip_bytes.as_py())
                for metadata, zip_bytes in zip(metadata_rows, batch["zip_bytes"])
            ]
            yield pa.record_batch(
                {"archive_path": batch["archive_path"], "changed": changed}
            )

    latest_ids_df = prepare_lookup(
        get_latest_valid_fetches(checked_df).select("archive_id")
    )
    fetches_df = archives_df.join(latest_ids_df, "archive_id", "left_semi").select(
        "archive_path",
        "archive_id",
        unix_micros("fetched_at").alias("fetched_us"),
        "zip_bytes",
    )
    return settled(
        fetches_df.mapInArrow(unpack_batches, "archive_path string, changed boolean")
    )


def list_unpacked_files(paths_df: DataFrame, output: str) -> DataFrame:
    """List the extracted files of each ``archive_path`` with their sizes and SHA-256 checksums.

    Tasks walk the directories directly because Spark's file sources skip empty files.
    """
    uri = Location(paths_df.sparkSession, output).uri

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_file_system(uri)
        for batch in batches:
            for path in batch["archive_path"].to_pylist():
                rows = list(_build_inventory(fs, _get_archive_folder(base_path, path)))
                yield pa.RecordBatch.from_pylist(rows, _INVENTORY_SCHEMA)

    return paths_df.select("archive_path").mapInArrow(
        list_files, from_arrow_schema(_INVENTORY_SCHEMA)
    )


def _install_archive(
    fs: FileSystem, base_path: str, metadata: dict, zip_bytes: bytes
) -> bool:
    """Install a fetch unless already installed or stale. Safe for retried or speculative tasks."""
    archive_dir = _get_archive_folder(base_path, metadata["archive_path"])

    def needs_update(marker: dict | None) -> bool:
        return not marker or _recency_key(marker) < _recency_key(metadata)

    if not needs_update(_read_fetch_marker(fs, archive_dir)):
        return False
    copy_id = uuid.uuid4().hex
    staging_dir = f"{base_path}/staging/{copy_id}"
    _extract_archive(fs, staging_dir, {**metadata, "copy_id": copy_id}, zip_bytes)
    try:
        if needs_update(marker := _read_fetch_marker(fs, archive_dir)):
            # The old copy's destination is deterministic, so only one concurrent attempt can move
            # it, and a slower attempt cannot move the new copy out by mistake.
            if marker:
                with contextlib.suppress(OSError):
                    _move(
                        fs,
                        archive_dir,
                        f"{base_path}/replaced/{uuid.UUID(marker['copy_id']).hex}",
                    )
            _move(fs, staging_dir, archive_dir)
            return True
    except OSError:
        if needs_update(_read_fetch_marker(fs, archive_dir)):
            raise
    fs.delete_dir(staging_dir)
    return False


def _extract_archive(
    fs: FileSystem, target_dir: str, metadata: dict, zip_bytes: bytes
) -> None:
    fs.create_dir(target_dir)
    with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
        members = [
            m
            for m in archive.namelist()
            if not m.endswith("/") and not is_example_file(m)
        ]
        file_names = _resolve_file_names(members)
        for member, name in file_names.items():
            fs.create_dir(posixpath.dirname(f"{target_dir}/{name}"))
            with (
                archive.open(member) as source,
                fs.open_output_stream(f"{target_dir}/{name}", compression=None) as sink,
            ):
                shutil.copyfileobj(source, sink)
    renamed = {name: member for member, name in file_names.items() if name != member}
    with fs.open_output_stream(f"{target_dir}/{_FETCH_MARKER}") as sink:
        sink.write(json.dumps({**metadata, "renamed": renamed}).encode())


def _resolve_file_names(members: list[str]) -> dict[str, str]:
    """Map members to file names, hashing any name that is too long or collides with a directory."""
    names = {member: encode_file_name(member) for member in members}
    directories = {
        name[:i]
        for name in names.values()
        for i, char in enumerate(name)
        if char == "/"
    }
    return {
        member: (
            _hash_name(member) if name in directories or _is_too_long(name) else name
        )
        for member, name in names.items()
    }


def _build_inventory(fs: FileSystem, archive_dir: str) -> Iterator[dict]:
    metadata = _read_fetch_marker(fs, archive_dir)
    for entry in fs.get_file_info(FileSelector(archive_dir, recursive=True)):
        name = entry.path.removeprefix(f"{archive_dir}/")
        if entry.is_file and name != _FETCH_MARKER:
            with fs.open_input_stream(entry.path, compression=None) as source:
                digest = hashlib.file_digest(source, "sha256").hexdigest()
            member = metadata["renamed"].get(name, name)
            yield {
                **metadata,
                "member": member,
                "byte_count": entry.size,
                "sha256": digest,
            }


def _get_archive_folder(base_path: str, archive_path: str) -> str:
    """Return the archive's directory, escaping slashes so archive directories never nest."""
    name = encode_file_name(archive_path).replace("/", quote("/", safe=""))
    return f"{base_path}/current/{_hash_name(archive_path) if _is_too_long(name) else name}"


def _read_fetch_marker(fs: FileSystem, archive_dir: str) -> dict | None:
    try:
        with fs.open_input_stream(f"{archive_dir}/{_FETCH_MARKER}") as source:
            return json.loads(source.read())
    except FileNotFoundError:
        return None


def _recency_key(metadata: dict) -> tuple[int, int]:
    return metadata["fetched_us"], metadata["archive_id"]


def _move(fs: FileSystem, source: str, target: str) -> None:
    if fs.get_file_info(target).type != FileType.NotFound:
        raise FileExistsError(target)
    fs.create_dir(posixpath.dirname(target))
    fs.move(source, target)


def _is_too_long(name: str) -> bool:
    return any(len(part.encode()) > _MAX_NAME_BYTES for part in name.split("/"))


def _hash_name(name: str) -> str:
    return f"%-{hashlib.sha256(name.encode()).hexdigest()}"
