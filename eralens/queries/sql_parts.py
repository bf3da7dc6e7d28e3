"""DuckDB fragments shared by the SQL definitions of several queries."""

_NUMBER_PATTERN = (
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)"
)
_HEXADECIMAL_PARTS_PATTERN = (
    r"'^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)'"
)

_NUMBER_VALUE = f"""
    CASE WHEN NOT regexp_full_match(f, '{_NUMBER_PATTERN}') THEN NULL
         WHEN NOT regexp_matches(f, '[xX]') THEN CAST(regexp_replace(f, '[fFdD]$', '') AS DOUBLE)
         ELSE CAST('0x' || regexp_extract(f, {_HEXADECIMAL_PARTS_PATTERN}, 2)
                        || regexp_extract(f, {_HEXADECIMAL_PARTS_PATTERN}, 3) AS UBIGINT)
              * pow(2, CAST(regexp_extract(f, {_HEXADECIMAL_PARTS_PATTERN}, 4) AS INTEGER)
                       - 4 * length(regexp_extract(f, {_HEXADECIMAL_PARTS_PATTERN}, 3)))
              * if(f[1] = '-', -1, 1)
    END"""

FEATURE_INDICES = "(SELECT CAST(range AS INTEGER) AS feature_index FROM range(50))"

HAS_FINITE_FEATURES = (
    "len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50"
)
FINITE_RECORDS = f"(SELECT * FROM feature_records WHERE {HAS_FINITE_FEATURES})"
ERA_RECORDS = (
    f"(SELECT * FROM feature_records WHERE {HAS_FINITE_FEATURES} AND era IS NOT NULL)"
)
ERA_NUMBER = (
    "CAST(nullif(regexp_extract(era, '^era([1-9][0-9]{0,8})$', 1), '') AS INTEGER)"
)

DATA_FILE_LINES = "(SELECT * FROM data_lines WHERE ends_with(file_path, '_data.csv'))"


def parsed_lines(lines: str) -> str:
    """Return SQL that parses ``lines`` into trimmed ``fields``, record columns and a rejection ``cause``."""
    return rf"""(
        SELECT *, CASE WHEN len(fields) < 53 THEN 'too_few_fields'
                       WHEN list_count(features) < 50 THEN 'bad_feature'
                       WHEN len(fields) = 54 AND target IS NULL THEN 'bad_target' END AS cause
        FROM (
            SELECT *, fields[1] AS id, fields[2] AS era, fields[3] AS data_type,
                   [{_NUMBER_VALUE} FOR f IN fields[4:53]] AS features,
                   if(len(fields) = 54 AND regexp_full_match(fields[54], '[+-]?[0-9]+'),
                      TRY_CAST(fields[54] AS INTEGER), NULL) AS target
            FROM (
                SELECT *, [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                           FOR f IN split(rtrim(coalesce(line_text, ''), ','), ',')] AS fields
                FROM {lines}
            )
        )
    )"""


def accepted_lines(lines: str) -> str:
    """Return SQL for the rows of ``lines`` that parse successfully, with their record columns."""
    return f"(WITH parsed AS MATERIALIZED {parsed_lines(lines)} FROM parsed WHERE cause IS NULL)"


def unnest_features(records: str) -> str:
    """Return SQL that explodes ``records`` into one row per ``feature_index``, with its ``value``."""
    return f"(SELECT *, features[feature_index + 1] AS value FROM {records}, {FEATURE_INDICES})"


def mean_rows(records: str, group_keys: str) -> str:
    """Return SQL for ``record_count`` and ``mean`` per group and ``feature_index``."""
    return f"""(
        SELECT {group_keys}, feature_index, count(*) AS record_count, avg(value) AS mean
        FROM {unnest_features(records)} GROUP BY ALL
    )"""


def mean_vectors(records: str, group_keys: str) -> str:
    """Return SQL for ``record_count`` and the ``means`` vector per group."""
    return f"""(
        SELECT {group_keys}, record_count, list(mean ORDER BY feature_index) AS means
        FROM {mean_rows(records, group_keys)} GROUP BY ALL
    )"""


def window_start(timestamp: str, hours: int) -> str:
    """Return SQL for the start of the UTC-aligned, ``hours``-long window containing ``timestamp``."""
    return f"to_timestamp(floor(epoch({timestamp}) / {hours * 3600}) * {hours * 3600})"


def add_hours(timestamp: str, hours: float) -> str:
    return f"({timestamp} + to_seconds({int(hours * 3600)}))"


def format_pacific_time(timestamp: str) -> str:
    return f"strftime(timezone('America/Los_Angeles', {timestamp}), '%Y-%m-%d %H:%M:%S.%g')"


def window_label(start: str, end: str, prefix: str = "out") -> str:
    return f"('{prefix}-' || {format_pacific_time(start)} || '-' || {format_pacific_time(end)})"


def format_double(value: str) -> str:
    """Return SQL that formats a double in Java notation, using DuckDB's shortest round-trip digits."""
    digits = f"trim(regexp_replace(CAST({value} AS VARCHAR), 'e.*|[-.]', '', 'g'), '0')"
    exponent = f"CAST(split_part(printf('%.*e', length({digits}) - 1, {value}), 'e', 2) AS INTEGER)"
    return f"""
        CASE WHEN isnan({value}) THEN 'NaN'
             WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
             WHEN {value} = 0 OR abs({value}) >= 1e-3 AND abs({value}) < 1e7
                 THEN CAST({value} AS VARCHAR)
             ELSE if({value} < 0, '-', '') || {digits}[1] || '.'
                  || coalesce(nullif({digits}[2:], ''), '0') || 'E' || {exponent}
        END"""


def format_labelled_line(**fields: str) -> str:
    """Return SQL that formats ``fields`` as ``label: value`` pairs, rendering NULL as ``null``."""
    pairs = (
        f"'{name}: ' || coalesce(CAST({expr} AS VARCHAR), 'null')"
        for name, expr in fields.items()
    )
    return f"concat_ws(', ', {', '.join(pairs)})"


def split_on_line_breaks(line: str) -> str:
    """Return SQL that splits text into rows on embedded line breaks, matching the written output."""
    return rf"unnest(regexp_split_to_array({line}, '\r\n|\r|\n'))"
