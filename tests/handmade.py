"""Small test tables of edge cases. All data, including the corrupt records, is synthetic."""

import io
import math
import random
import warnings
import zipfile
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us", "UTC")
_LONG, _TEXT = pa.int64(), pa.string()
_SCHEMAS = {
    "dataset_releases": {"release_id": _LONG, "published_at": _TIME},
    "data_lines": {
        "line_id": _LONG,
        "release_id": _LONG,
        "file_path": _TEXT,
        "line_no": _LONG,
        "line_text": _TEXT,
    },
    "dataset_archives": {
        "archive_id": _LONG,
        "release_id": _LONG,
        "archive_path": _TEXT,
        "fetched_at": _TIME,
        "zip_bytes": pa.binary(),
    },
    "feature_records": {
        "row_id": _LONG,
        "release_id": _LONG,
        "id": _TEXT,
        "era": _TEXT,
        "data_type": _TEXT,
        "features": pa.list_(pa.float64()),
        "target": pa.int32(),
    },
    "line_feed": {
        "message_id": _LONG,
        "sender_id": _LONG,
        "event_time": _TIME,
        "arrival_time": _TIME,
        "line_text": _TEXT,
    },
    "keyed_scores": {
        "score_key": _TEXT,
        "feature_index": pa.int32(),
        "score": pa.float64(),
    },
    "windowed_scores": {
        "id": _TEXT,
        "era": _TEXT,
        "score": pa.float64(),
        "window_start": _TIME,
        "window_end": _TIME,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
    },
}

HEADER = ",".join(
    ["id,era,data_type", *(f"feature{n}" for n in range(1, 51)), "target"]
)
START = datetime(2024, 11, 2, tzinfo=UTC)


def line(
    record_id="a", era="era1", first="0.5", tail=",1", data_type="train", rest="0.5"
):
    """Build a CSV data line with a configurable first feature and suffix."""
    return ",".join([record_id, era, data_type, first, *[rest] * 49]) + tail


def build_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a zip archive built from (name, content) pairs."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def write_table(path, table_name, rows):
    schema = pa.schema(_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_tables(output_dir):
    for name in _SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, [])
    return str(output_dir)


def write_handmade_tables(output_dir):
    """Write each table as three Parquet part files, so that every query has partitions to merge."""
    rng = random.Random(7)
    tables = {
        "dataset_releases": _make_releases(),
        "data_lines": _make_data_lines(rng),
        "dataset_archives": _make_archives(rng),
        "feature_records": _make_records(rng),
        "line_feed": _make_feed(rng),
        "keyed_scores": _make_scores(rng),
        "windowed_scores": _make_windowed_scores(rng),
        "events": _make_events(rng),
    }
    for name, rows in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(output_dir)


def _make_releases():
    """Build releases where 3 predates 2, 4 ties with 2, 5 is missing and 9 has no data."""
    day_offsets = {1: 0, 2: 14, 3: 7, 4: 14, 6: 21, 9: 30}
    return [
        (release_id, START + timedelta(days=offset))
        for release_id, offset in day_offsets.items()
    ]


def _make_random_line(rng):
    record_id = rng.choice(["", "hot", "hot", '"q"', "Hot", f"r{rng.randrange(25)}"])
    era = rng.choice(
        ["era1", "era1", "era2", "era10", " era2\t", "Era2", "", "期間", "eraX"]
    )
    data_type = rng.choice(["train", "Train", "live", ""])
    value = f"{rng.random():.3f}"
    rest = rng.choice(["0.25", "0.5"])
    if rng.random() < 0.55:
        return line(
            record_id, era, value, rng.choice([",0", ",1", ",", ""]), data_type, rest
        )
    first_values = [
        "NaN",
        "nan",
        "-Infinity",
        "Infinity",
        "inf",
        "0x1.8p-2",
        "1.5f",
        "",
        "1",
        "-0.0",
    ]
    suffixes = [",1.0", ", ", ",-7", ",1,9", ",1,,", ",2147483648", ",+1 "]
    return rng.choice(
        [
            line(record_id, era, rng.choice(first_values), ",1", data_type),
            line(
                record_id, era, rng.choice(["0", "5E-1", " .5", "-3", "4e-9", "1e22"])
            ),
            line(record_id, era, value, rng.choice(suffixes), data_type),
            line(record_id, era, value, "", data_type, rest="1"),
            rng.choice(["", ",,,", HEADER, "a,era1,train,0.5", "x" * 12_000]),
        ]
    )


def _make_data_lines(rng):
    files = {
        (1, "r1/training_data.csv"): [HEADER],
        (1, "r1/scoring (2)_data.csv"): ["", "", HEADER, ""],
        (1, "r1/notes.txt"): ["some words"],
        (2, "r2/a+b 100%41 [x]{y}*?#:=é_data.csv"): ["\N{BOM}" + HEADER],
        (2, "r2/OLD_DATA.CSV"): [],
        (3, "_hidden/.also/_data.csv"): ["\N{BOM}" + line()],
        (3, "r3/example_data.csv"): [line(era="only_nan", first="NaN")],
        (3, "folder_data.csv/inside.bak"): [],
        (5, "unlisted_data.csv"): [],
    }
    files = {
        key: head + [_make_random_line(rng) for _ in range(30)]
        for key, head in files.items()
    }
    files[4, "r4/all_bad_data.csv"] = [HEADER, "", "oops"]
    files[6, "r6/clean.txt"] = [line()]
    rows = [
        (release_id, path, line_no, text)
        for (release_id, path), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return [(line_id, *row) for line_id, row in enumerate(rows)]


def _make_archives(rng):
    def make_csv(newline="\n", trailing_newline=True):
        body = newline.join(
            [HEADER, *(_make_random_line(rng) for _ in range(12)), line()]
        )
        return (body + newline * trailing_newline).encode()

    edge_case_zip = build_zip(
        [
            ("training_data.csv", b"\xef\xbb\xbf" + make_csv("\r\n")),
            ("extra/", b""),
            ("examples/révisé_data.csv", make_csv("\r", trailing_newline=False)),
            ("extra/example_1_data.csv", make_csv()),
            (
                "Example_data.csv",
                b"\xff\xfe" + line("x\x0b\N{LINE SEPARATOR}y").encode() + b"\n\n",
            ),
            ("empty_data.csv", b""),
            ("_FETCH", b"a member named like a note"),
            (".hidden/a:b%20.gz", b"not really compressed"),
            ("both", b"a file"),
            ("both/inside", b"and a folder"),
            ("./dot//slash", b"odd parts"),
            ("n" * 300, b"a long name"),
        ]
    )
    single_member_zip = build_zip([("a_data.csv", make_csv())], zipfile.ZIP_STORED)
    two_member_zip = build_zip(
        [("a_data.csv", make_csv()), ("z.txt", b"sound text")], zipfile.ZIP_STORED
    )
    fetches = [
        (
            1,
            "a.zip",
            0,
            build_zip(
                [("old_data.csv", make_csv()), ("training_data.csv", make_csv())]
            ),
        ),
        (1, "a.zip", 1, edge_case_zip),
        (1, "a.zip", 2, edge_case_zip[:-30]),
        (1, "A.zip", -1, single_member_zip),
        (2, "a.zip/b.zip", 3, single_member_zip),
        (2, "a.zip/b.zip", 3, two_member_zip),
        (2, "../copy.zip", 4, single_member_zip),
        (
            2,
            "p" * 400,
            4,
            build_zip([("example_data.csv", make_csv()), ("notes.txt", b"only notes")]),
        ),
        (3, "bad sum.zip", 5, two_member_zip.replace(b"sound text", b"wrong text")),
        (3, "null.zip", 5, None),
        (3, "empty.zip", 5, b""),
        (3, "page.zip", 5, b"<html>not found</html>"),
        (
            3,
            "twice.zip",
            5,
            build_zip([("a_data.csv", make_csv()), ("a_data.csv", make_csv())]),
        ),
        (3, "escape.zip", 5, build_zip([("../a_data.csv", make_csv())])),
        (3, "absolute.zip", 5, build_zip([("/a_data.csv", make_csv())])),
        (5, "no members.zip", 6, build_zip([])),
    ]
    return [
        (
            100 - i,
            release_id,
            path,
            START + timedelta(hours=hours, milliseconds=400),
            content,
        )
        for i, (release_id, path, hours, content) in enumerate(fetches)
    ]


def _make_records(rng):
    eras = ["era1"] * 8 + [f"era{n}" for n in (2, 3, 5, 9, 10, 11)] * 2
    eras += ["eraX", "eraX", "", None, "Era1", "era01", " era1"]
    eras += ["\N{GRINNING FACE}", "\N{HALFWIDTH WHITE CIRCLE}"]
    splits = ["train"] * 7 + ["validation", "validation", "test", "test", "Train", None]

    def make_features(era):
        """Build a vector where feature 1 is constant, 2 is constant per era and 3 has low cardinality."""
        era_offset = eras.index(era) / 100
        noise = [round(rng.gauss(0.4 + era_offset, 0.1), 3) for _ in range(47)]
        return [
            noise[0],
            0.1,
            era_offset + 0.1,
            rng.choice([0.0, -0.0, 0.5]),
            *noise[1:],
        ]

    rows = []
    for _ in range(420):
        era = rng.choice(eras)
        features = make_features(era)
        features[4] *= rng.choice([1] * 30 + [3, 10, -40])
        target = int(features[0] + rng.gauss(0, 0.1) > 0.5)
        record_id = rng.choice([None, "", "hot", "hot", *(f"r{n}" for n in range(150))])
        fields = [
            era,
            rng.choice(splits),
            features,
            rng.choice([target] * 9 + [None, 7]),
        ]
        rows.append((rng.randint(1, 6), record_id, *fields))

    invalid_vectors = [
        None,
        [],
        [1e-5, 1.25e7, 2e23, 1e7, 0.001, 2.0**-44, 2.82879384806159e17, -0.0],
        make_features("era1") + [0.5, 0.5],
        *(
            [*make_features("era1")[:7], value, *[0.5] * 42]
            for value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows += [
        (2, f"f,{n}", "era2", "train", features, 1)
        for n, features in enumerate(invalid_vectors)
    ]
    rows += [
        (1, "alone", "era77", "train", make_features("era1"), 1),
        (1, "x\ny", "void", "", None, 0),
    ]
    rows += [(1, "same", "era78", "train", make_features("era1"), 0)] * 3

    edge_case_vectors = [
        [0.0, None],
        [-0.0, None],
        [None, 0.0],
        [math.nan],
        [math.nan],
        [0.0],
        [],
        None,
    ]
    for start in range(3):
        for release_id, features in zip(
            (1, 2, 3, 4, 6), edge_case_vectors[start:] + edge_case_vectors
        ):
            rows.append((release_id, f"shape{start}", None, None, features, None))
    rows += [
        (release_id, "gone", "era2", "live", vector, 1)
        for release_id, vector in ((3, []), (4, None))
    ]
    rows += [(release_id + 1, *republished) for release_id, *republished in rows[:40]]
    rng.shuffle(rows)
    return [(3 * row_id - 50, *row) for row_id, row in enumerate(rows)]


def _make_feed(rng):
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    rows = []
    for _ in range(260):
        event_time = (
            START
            + rng.randrange(400) * 15 * minute
            + rng.choice([0, 0, 1, 1500]) * microsecond
        )
        delay = rng.choice([0, 1, -3, 600, 3000]) * minute
        sender_id = rng.choice([1, 1, 1, 2, 3, None])
        text = None if rng.random() < 0.03 else _make_random_line(rng)
        rows.append(
            (
                sender_id,
                None if rng.random() < 0.05 else event_time,
                event_time + delay,
                text,
            )
        )

    deadline = START + timedelta(hours=25)
    max_wait = timedelta(hours=72)
    rows += [
        (4, START, deadline, line("in time", "edge", tail="")),
        (
            4,
            START + 30 * minute,
            deadline + microsecond,
            line("too late", "late only", tail=""),
        ),
        (4, START + 60 * minute - microsecond, START, line("two\nlines", "edge")),
        (5, START + max_wait, START, line("in time", "edge", tail=",5")),
        (
            5,
            START + max_wait + 30 * minute + microsecond,
            START,
            line("too late", "edge"),
        ),
        (6, None, START, line("undated", tail=",1")),
        (6, None, START, line("undated", tail="")),
        *((7, START, START, line("tie", tail=tail)) for tail in (",3", "", ",2")),
    ]
    messages = list(enumerate(rows))
    messages += rng.choices(messages, k=25) + [messages[0]] * 10
    rng.shuffle(messages)
    return [(message_id, *row) for message_id, row in messages]


def _make_scores(rng):
    rows = [
        (key, index, rng.random())
        for key in ("k", "K", "k ", "")
        for index in range(50)
    ]
    special_floats = [math.nan, math.inf, -math.inf, -0.0]
    rows += [("odd values", index, special_floats[index % 4]) for index in range(50)]
    rows += [
        ("K", 3, 0.5),
        ("k ", 50, 0.5),
        ("k ", -1, 0.5),
        ("k", 7, None),
        (None, 0, 0.5),
    ]
    rows += [("sparse", 49, 0.25), ("only null", 0, None), ("out of range", 99, 0.5)]
    rows += [
        ("hot", rng.randrange(6), rng.choice([0.5, 0.75, *special_floats]))
        for _ in range(30)
    ]
    return rows


def _make_windowed_scores(rng):
    half_hour = timedelta(minutes=30)
    window_starts = [
        # The first two share a window label, and the third falls in Europe's spring DST gap.
        datetime(2024, 11, 3, 8, tzinfo=UTC),
        datetime(2024, 11, 3, 9, tzinfo=UTC),
        datetime(2024, 3, 31, 9, 15, tzinfo=UTC),
        datetime(2024, 3, 31, 0, 45, tzinfo=UTC),
        datetime(2024, 3, 10, 9, 45, 0, 123_999, tzinfo=UTC),
        datetime(2024, 3, 10, 9, 45, 0, 123_001, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 45, tzinfo=UTC),
    ]
    windows = [(start, start + half_hour) for start in window_starts]
    windows.append((START, START - timedelta(microseconds=1500)))
    scores = [0.5, 3.0, 2.5e-4, 1.25e7, -0.0, math.nan, -math.inf, None, 1e23]
    ids = ["a", "a", "b, c: d", None, "", "two\r\nlines"]
    return [
        (rng.choice(ids), rng.choice(["era1", None]), rng.choice(scores), *window)
        for window in windows * 8
    ]


def _make_events(rng):
    # Under European DST, the first local time is nonexistent and the second is ambiguous.
    timestamps = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 10, 27, 2, 30),
        datetime(2024, 11, 3, 6),
    ]
    timestamps += [
        datetime(2024, 11, 3, 5, 59, 59, 999_999),
        datetime(1969, 12, 31, 23),
        None,
    ]
    event_types = ["view", "", None, "two\nlines"]
    return [
        (1, ts, rng.choice([7, None]), rng.choice(event_types)) for ts in timestamps * 4
    ]
