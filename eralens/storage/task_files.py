"""File I/O from within Spark tasks, for output that needs exact file names and contents."""

import posixpath
import re
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substr, url_decode, when

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Spark skips names that start with an underscore or a dot. This prefix keeps them visible.
_ESCAPE_PREFIX = "~"


def open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a ``Location.uri`` to an Arrow file system and a path on it."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}")
    return fs, root.rstrip("/") + path


def tasks_can_open(uri: str) -> bool:
    """Return whether Arrow, not just the Spark session, can access this existing file or folder."""
    try:
        fs, path = open_file_system(uri)
        return fs.get_file_info(path).type != pyarrow.fs.FileType.NotFound
    except (OSError, pyarrow.ArrowException):
        return False


def write_file(fs: pyarrow.fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial output."""
    folder = posixpath.dirname(path)
    fs.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)


def encode_file_name(name: str) -> str:
    """Encode a relative path so that Spark can list and read it. Ordinary names are unchanged.

    Colons and control characters are percent-encoded, and segments that would be hidden, empty or
    special (``..``) get an escape prefix, which also prevents path traversal.
    """
    escaped = re.sub(r"[%:\\\x00-\x1f]", lambda match: quote(match[0], safe=""), name)
    return "/".join(
        _ESCAPE_PREFIX + part if part[:1] in ("", "_", ".", _ESCAPE_PREFIX) else part
        for part in escaped.split("/")
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike ``url_decode`` alone, this preserves plus signs."""
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def decode_file_name(encoded_name: Column) -> Column:
    """Decode a column of names produced by :func:`encode_file_name`."""
    unprefixed = replace(
        concat(lit("/"), encoded_name), lit(f"/{_ESCAPE_PREFIX}"), lit("/")
    )
    return percent_decode(substr(unprefixed, lit(2)))
