"""Read byte streams on executors. Python emits line-aligned chunks, which the JVM splits into lines."""

import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, split

CHUNK_CHARACTERS = 1 << 20
CHUNK_SCHEMA = "line_no bigint, line_text string"

_LINE_END = re.compile(rb"\n|\r(?=[^\n])")
_SEARCH_BYTES = 1 << 16


def open_line_range(file: pa.NativeFile, start: int, stop: int) -> BinaryIO:
    """Open a stream of the complete lines that start within a byte range.

    Adjacent ranges neither duplicate nor skip lines.
    """
    start = _find_next_line_start(file, start)
    stop = _find_next_line_start(file, stop)
    return file.get_stream(start, stop - start)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    while 0 < offset < file.size():
        if line_end := _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, offset - 1)):
            return offset - 1 + line_end.end()
        offset += _SEARCH_BYTES
    return min(offset, file.size())


def iter_line_chunks(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield ``(first line number, chunk)`` pairs, where a chunk is complete lines joined by LF.

    Only LF, CRLF and CR terminate a line. A byte-order mark is preserved, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    line_no = 1
    with io.TextIOWrapper(stream, "utf-8", "replace") as reader:
        while chunk := reader.read(CHUNK_CHARACTERS) + reader.readline():
            yield line_no, chunk.removesuffix("\n")
            line_no += chunk.count("\n")


def batch_chunk_rows(
    rows: Iterable[tuple], chunk_col_index: int
) -> Iterator[list[tuple]]:
    """Group rows into batches of about ``CHUNK_CHARACTERS``. A row's chunk may be ``None``."""
    batch, batch_size = [], 0
    for row in rows:
        batch.append(row)
        batch_size += len(row[chunk_col_index] or "") + 100
        if batch_size >= CHUNK_CHARACTERS:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode each chunk into one row per line. Rows with a null chunk are preserved."""
    lines = posexplode_outer(split("line_text", "\n")).alias("_position", "_line")
    return (
        chunks_df.select("*", lines)
        .withColumns(
            {"line_no": col("line_no") + col("_position"), "line_text": col("_line")}
        )
        .select(chunks_df.columns)
    )
