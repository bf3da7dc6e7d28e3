"""Detect and mask personal data (PII) with weak supervision, using only Spark expressions.

Regex patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The
first pass counts vote patterns across the corpus. Expectation-maximization estimates labeler
reliabilities from these counts, and the inferred labels train a classifier that the second pass
applies to every span.
"""

from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    format_string,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)

from eralens.llm.corpus import sanitized_text
from eralens.llm.expressions import (
    let,
    find_regex_matches,
    merge_spans,
    prefix_scan,
    replace_spans,
)
from eralens.llm.personal_data_rules import (
    COUNTER_CUES,
    IMPERSONAL_WORDS,
    KINDS,
    PLACEHOLDER_PATTERN,
    PersonalDataKind,
)
from eralens.llm.weak_supervision import fit_classifier, fit_label_model, logit

LABELERS = ("format", "placeholder", "gazetteer", "impersonal", "cue", "counter_cue")

# Classifier features in addition to the votes, as (span field, regex) pairs.
_SHAPE_PATTERNS = (
    ("before", r"[:=] ?\z"),
    ("before", r"(?:\A|\n)\z"),
    ("before", r"[\p{L}\p{N}]\z"),
    ("value", r"\A.{16}"),
)

_CONTEXT_BYTES = 32


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model over a span's kind, votes and shape features, plus labeler reliabilities."""

    kind_weights: list[float]
    evidence_weights: list[float]
    reliabilities: dict[str, float]

    def accepts(self, span: Column) -> Column:
        """Return whether a candidate is more likely than not to be personal data."""
        terms = [
            weight * value
            for weight, value in zip(
                self.evidence_weights, _extract_span_features(span)
            )
        ]
        return sum(terms, lit(self.kind_weights)[span["kind"]]) > 0


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier from the labeler votes on all candidate spans; no labeled data is needed.

    At most 10 * 3**6 * 2**4 counts are collected to the driver. If there are no candidates, all
    labelers are weighted equally.
    """
    pattern_counts = (
        docs.select(explode(_candidates()).alias("span"))
        .groupBy(
            "span.kind", array(*_extract_span_features(col("span"))).alias("evidence")
        )
        .count()
        .collect()
    )
    rows = sorted((kind, count, *features) for kind, features, count in pattern_counts)
    table = np.array(rows, np.int64).reshape(
        -1, 2 + len(LABELERS) + len(_SHAPE_PATTERNS)
    )
    kinds = table[:, 0]
    counts = table[:, 1]
    features = table[:, 2:]
    votes = features[:, : len(LABELERS)]
    model = fit_label_model(kinds, votes, counts, len(KINDS))
    # Weight patterns by log count so that a heavily duplicated text does not dominate the fit.
    weights = fit_classifier(
        np.hstack((np.eye(len(KINDS))[kinds], features)),
        model.probabilities(kinds, votes).round(),
        np.log1p(counts),
        np.concatenate(
            (
                logit(model.priors),
                logit(model.accuracies),
                np.zeros(len(_SHAPE_PATTERNS)),
            )
        ),
    ).tolist()
    reliabilities = dict(zip(LABELERS, model.accuracies.tolist()))
    return SpanClassifier(weights[: len(KINDS)], weights[len(KINDS) :], reliabilities)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return ``doc_id`` and personal data ``spans`` for every row, without a shuffle.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``certain``. Spans are
    sorted in ``KINDS`` order, then by start. Well-formed emails, IP addresses, card numbers and
    international phone numbers are flagged ``certain`` and always reported. Other candidates are
    reported if the classifier accepts them and no reported span already contains them.

    Null text is treated as empty, and long texts are not truncated. Rows are processed
    independently, so null ids, duplicate rows and empty inputs pass through.
    """

    def to_output_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("start", "end", "certain")]
        return struct(_kind_name(span).alias("kind"), *fields)

    spans = transform(sort_array(_select_accepted_spans(classifier)), to_output_span)
    return docs.select("doc_id", spans.alias("spans"))


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each personal data span in ``text`` with a tag such as ``[EMAIL]``.

    Overlapping or adjacent spans are merged and use the first span's tag. All rows and columns are
    preserved, and null text stays null.
    """

    def to_byte_span(span: Column) -> Column:
        bounds = span["byte_start"].alias("start"), span["byte_end"].alias("end")
        return struct(*bounds, span["kind"].alias("kind"))

    def format_tag(span: Column) -> Column:
        return format_string("[%s]", upper(_kind_name(span)))

    merged_spans = merge_spans(
        transform(_select_accepted_spans(classifier), to_byte_span)
    )
    masked_text = replace_spans(sanitized_text(), merged_spans, format_tag).cast(
        "string"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), masked_text))


def _kind_name(span: Column) -> Column:
    return lit([kind.name for kind in KINDS])[span["kind"]]


@cache
def _candidates() -> Column:
    """Return all regex matches in ``text``, with their format check result and preceding context."""

    def match_kind(kind: PersonalDataKind, text: Column, text_bytes: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            validator = kind.is_well_formed
            start = match["byte_start"]
            well_formed = (
                validator(match["value"]) if validator else lit(None).cast("boolean")
            )
            width = least(start, lit(_CONTEXT_BYTES))
            context = make_valid_utf8(
                substring(text_bytes, start - width + 1, width).cast("string")
            )
            match_fields = ("start", "end", "byte_start", "byte_end", "value")
            return struct(
                lit(KINDS.index(kind)).alias("kind"),
                *(match[name].alias(name) for name in match_fields),
                context.alias("before"),
                well_formed.alias("well_formed"),
            )

        return transform(find_regex_matches(text, kind.pattern), build_candidate)

    def match_all_kinds(text: Column, text_bytes: Column) -> Column:
        matches = [
            when(
                text.rlike(hint),
                concat(*(match_kind(kind, text, text_bytes) for kind in kinds)),
            )
            for hint, kinds in groupby(KINDS, lambda kind: kind.hint)
        ]
        return flatten(array_compact(array(*matches)))

    return let(
        sanitized_text(),
        lambda text: let(
            text.cast("binary"), lambda text_bytes: match_all_kinds(text, text_bytes)
        ),
    )


def _contains_word(text: Column, words: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})")


def _extract_span_features(span: Column) -> list[Column]:
    """Return the ``LABELERS`` votes (1 positive, -1 negative, 0 abstain), then 0/1 shape features."""

    def contains_kind_keyword(field: str, keywords_attr: str) -> Column:
        cases = [
            when(
                span["kind"] == kind_index,
                _contains_word(span[field], getattr(kind, keywords_attr)),
            )
            for kind_index, kind in enumerate(KINDS)
            if getattr(kind, keywords_attr)
        ]
        return coalesce(*cases, lit(False)).cast("int")

    return [
        coalesce(2 * span["well_formed"].cast("int") - 1, lit(0)),
        -span["value"].rlike(PLACEHOLDER_PATTERN).cast("int"),
        contains_kind_keyword("value", "gazetteer"),
        -_contains_word(span["value"], IMPERSONAL_WORDS).cast("int"),
        contains_kind_keyword("before", "cues"),
        -_contains_word(span["before"], COUNTER_CUES).cast("int"),
        *(span[field].rlike(pattern).cast("int") for field, pattern in _SHAPE_PATTERNS),
    ]


def _select_accepted_spans(classifier: SpanClassifier) -> Column:
    """Return all ``certain`` spans, plus classifier-accepted spans not contained in another span."""

    def add_certain_flag(span: Column) -> Column:
        certain = (
            lit([kind.certain for kind in KINDS])[span["kind"]] & span["well_formed"]
        )
        return span.withField("certain", certain)

    def add_sort_key(span: Column) -> Column:
        return struct(span["start"], -span["end"], ~span["certain"], span.alias("span"))

    def drop_nested_spans(spans: Column, running_max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > get(running_max_ends, i - 1)),
        )

    accepted = F.filter(
        transform(_candidates(), add_certain_flag),
        lambda span: span["certain"] | classifier.accepts(span),
    )
    return let(
        sort_array(transform(accepted, add_sort_key))["span"],
        lambda spans: let(
            prefix_scan(spans["end"], greatest),
            lambda ends: drop_nested_spans(spans, ends),
        ),
    )
