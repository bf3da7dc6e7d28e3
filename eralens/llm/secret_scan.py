"""Incremental secret scanning across all file versions, using only Spark expressions.

Each file version is a blob, content-addressed by the SHA-256 of its text. A ledger records the rule
versions applied to each blob and their findings. A run scans only the missing (blob, rule) pairs,
appends the results, and joins the ledger back to all paths.

The ledger is a Parquet directory that stores offsets, never secrets. Rows are self-contained and
duplicates are harmless, so interrupted, repeated or concurrent runs leave it consistent.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from eralens.llm.corpus import sanitized_text
from eralens.llm.expressions import let, find_regex_matches, sorted_distinct
from eralens.plans.joins import prepare_lookup
from eralens.plans.workspace import written
from eralens.storage.locations import Location

_LEDGER_SCHEMA = "blob binary, scanned array<long>, findings array<struct<start:int,end:int,rule:long>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects secrets as the leftmost non-overlapping matches of ``pattern`` that pass ``check``."""

    kind: str
    pattern: str
    check: str = ""

    @property
    def version(self) -> int:
        """A 64-bit hash that changes whenever the rule does."""
        digest = hashlib.sha256(
            "\0".join((self.kind, self.pattern, self.check)).encode()
        ).digest()
        return int.from_bytes(digest[:8], signed=True)


# Assignments to credential names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        check=r"""^[^:=]*+[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}+"),
    SecretRule("hex", "[0-9a-f]{24,}+"),
)

# Credentials with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\r\n]*+",
    ),
    SecretRule(
        "web_token", r"eyJ[\w-](?<![\w-].{4})[\w-]{7,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}+=*+", check="[0-9]"),
    SecretRule(
        "service_token",
        r"[gx](?<!\w.)(?:h[oprsu]_[A-Za-z0-9]{36,}+|ox[abprs]-[\w-]{20,}+)",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    key_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan ``text``, update the ledger, and return the key columns, ``blob`` and ``findings``.

    ``key_cols`` identify a file version, for example by path and commit. Each finding has ``kind``,
    ``start`` and ``end`` (code points, end exclusive). Findings are sorted by start, then by
    position in ``rules``. Findings from rules that have since changed or been removed are excluded.

    Returns one row per input row, including null keys and duplicates. Null text is treated as
    empty, long texts are scanned in full, other columns are ignored, and an empty table returns no
    rows.
    """
    spark = file_versions.sparkSession
    rows = file_versions.select(
        struct(*key_cols).alias("keys"), sanitized_text().alias("text")
    )
    # Fetch each blob's text from just one row so heavily duplicated blobs do not become hot keys.
    rows = rows.withColumn("carrier", xxhash64("keys", "text"))
    paths = written(rows.select("keys", "carrier", _content_hash().alias("blob")))
    rule_versions = array(*(lit(rule.version).cast("long") for rule in rules))

    pending_blobs = (
        paths.groupBy("blob")
        .agg(F.min("carrier").alias("carrier"))
        .join(
            _union_by_blob(read_ledger(spark, ledger_path), "scanned"), "blob", "left"
        )
        .select("carrier", coalesce("scanned", array()).alias("before"))
        .filter(size(array_except(rule_versions, "before")) > 0)
    )
    new_entries = rows.join(prepare_lookup(pending_blobs), "carrier").select(
        _content_hash().alias("blob"),
        array_except(rule_versions, "before").alias("scanned"),
        let(col("text"), lambda text: _apply_rules(text, col("before"), rules)).alias(
            "findings"
        ),
    )
    new_entries.distinct().write.mode("append").parquet(ledger_path)

    with_findings = read_ledger(spark, ledger_path).filter(size("findings") > 0)
    findings_by_blob = written(_union_by_blob(with_findings, "findings"))
    findings = _label_findings(
        coalesce("findings", array()), rule_versions, [rule.kind for rule in rules]
    )
    return paths.join(findings_by_blob, "blob", "left").select(
        "keys.*", lower(F.hex("blob")).alias("blob"), findings.alias("findings")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read one row per blob and run: ``blob``, the ``scanned`` rule versions and ``findings``."""
    folder = Location(spark, ledger_path)
    folder.make_folder()
    return spark.read.schema(_LEDGER_SCHEMA).parquet(folder.pattern)


def _content_hash() -> Column:
    return unhex(sha2("text", 256))


def _union_by_blob(entries: DataFrame, column: str) -> DataFrame:
    """Return the union of an array column across all runs for each blob."""
    merged = sorted_distinct(flatten(collect_set(column)))
    return entries.groupBy("blob").agg(merged.alias(column))


def _apply_rules(
    text: Column, skipped_versions: Column, rules: Sequence[SecretRule]
) -> Column:
    def apply_rule(rule: SecretRule) -> Column:
        version = lit(rule.version).cast("long")
        valid_matches = F.filter(
            find_regex_matches(text, rule.pattern),
            lambda match: match["value"].rlike(rule.check),
        )
        spans = transform(
            valid_matches,
            lambda match: struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                version.alias("rule"),
            ),
        )
        return when(~array_contains(skipped_versions, version), spans)

    return flatten(array_compact(array(*map(apply_rule, rules))))


def _label_findings(
    findings: Column, rule_versions: Column, kinds: list[str]
) -> Column:
    """Filter findings to the given rule versions, sort them, and label each with its kind."""

    def add_rank(finding: Column) -> Column:
        rank = array_position(rule_versions, finding["rule"]).cast("int")
        return struct(
            finding["start"].alias("start"),
            rank.alias("rank"),
            finding["end"].alias("end"),
        )

    def add_kind(finding: Column) -> Column:
        kind = element_at(lit(kinds), finding["rank"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    active_findings = F.filter(
        transform(findings, add_rank), lambda finding: finding["rank"] > 0
    )
    return transform(sort_array(active_findings), add_kind)
