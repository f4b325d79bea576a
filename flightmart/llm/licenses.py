"""Detect license notices by labelling sentences and matching rules against the label sequence."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    flatten,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from flightmart.llm.columns import (
    stash_input_columns,
    text_or_empty,
    restore_input_columns,
)
from flightmart.llm.license_rules import (
    LICENSE_KEYWORDS,
    NO_LICENSE,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)

# Notices are often wrapped in comments, so a line break ends a sentence only before a blank line.
_SENTENCE_BREAK = r"[.!?](?<!\b[vV]\.)\s+|\n[ \t\r#*/;-]*\n"

_NORMALISATION_RULES = (
    ("licence", "license"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
    (r"gplv?(?=\d)", "gpl "),
    (r"\b(?:version|v) ?(?=\d)|\.0\b", ""),
)

_PLAIN_TEXT_LABEL = "Text"
_UNKNOWN_LABEL = "Unknown"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses that each document declares, in one pass without a shuffle.

    The text is split into sentences. Each sentence is normalised and labelled with the patterns it
    matches, and the license rules are applied to the label sequence in order, so earlier rules take
    precedence. Plain text breaks a sequence, and "not licensed under" negates the following grant.

    Adds ``licenses`` (distinct, sorted), ``license_sentences`` (the labels, in order) and
    ``n_unknown_sentences``, the number of sentences that mention a license but match no pattern.
    These are worth reviewing if no license was detected.

    Null or empty text gives empty arrays and a zero count. Rows are scanned independently and in
    full, so IDs may be null or duplicated. Empty input gives empty output. Output columns overwrite
    input columns of the same name.
    """
    text = text_or_empty()
    labels = flatten(transform(split(text, _SENTENCE_BREAK), _classify_sentence))
    scanned = stash_input_columns(
        docs, sentences=when(_has_license_keyword(text), labels).otherwise(array())
    )
    known_labels = F.filter(
        "sentences", lambda label: ~label.isin(_PLAIN_TEXT_LABEL, _UNKNOWN_LABEL)
    )
    unknown_labels = F.filter("sentences", lambda label: label == _UNKNOWN_LABEL)
    licenses = when(size(known_labels) > 0, _match_rules(col("sentences"))).otherwise(
        array()
    )
    output_columns = [
        licenses.alias("licenses"),
        known_labels.alias("license_sentences"),
        size(unknown_labels).cast("bigint").alias("n_unknown_sentences"),
    ]
    return restore_input_columns(docs, scanned, output_columns)


def _has_license_keyword(text: Column) -> Column:
    return exists(
        array(F.lower(text)),
        lambda lower: reduce(or_, map(lower.contains, LICENSE_KEYWORDS)),
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return a sentence's labels. List numbering and separator lines between clauses get none."""
    pattern_labels = flatten(
        transform(array(_normalise(sentence)), _match_sentence_patterns)
    )
    return (
        when(_has_license_keyword(sentence), pattern_labels)
        .when(sentence.rlike(r"\p{L}{2}"), array(lit(_PLAIN_TEXT_LABEL)))
        .otherwise(array())
    )


def _normalise(sentence: Column) -> Column:
    normalised = F.lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        normalised = regexp_replace(normalised, pattern, replacement)
    return trim(normalised)


def _match_sentence_patterns(normal: Column) -> Column:
    def locate_pattern(label: str, pattern: str) -> Column:
        position = regexp_instr(normal, lit(rf"\b(?:{pattern})\b"), lit(0))
        return struct(position.alias("at"), lit(label).alias("id"))

    locations = array(
        *[
            locate_pattern(label, pattern)
            for label, pattern in SENTENCE_PATTERNS.items()
        ]
    )
    matched_labels = sort_array(
        F.filter(locations, lambda location: location["at"] > 0)
    )["id"]
    fallback = array(
        when(normal.contains("licens"), _UNKNOWN_LABEL).otherwise(_PLAIN_TEXT_LABEL)
    )
    return F.filter(array(matched_labels, fallback), lambda labels: size(labels) > 0)[0]


def _match_rules(labels: Column) -> Column:
    """Return the matched licenses by rewriting each rule's ``<A><B>...`` labels to ``[license]``."""
    sequence = concat(lit("<"), array_join(labels, "><"), lit(">"))
    sequence = regexp_replace(sequence, r"<Denial><\w+>", f"<{_PLAIN_TEXT_LABEL}>")
    for license_id, rule in LICENSE_RULES:
        rule_sequence = "".join(f"<{label}>" for label in rule.split())
        sequence = replace(sequence, lit(rule_sequence), lit(f"[{license_id}]"))
    sequence = regexp_replace(sequence, r"<RightsReserved>(?!\[)", f"[{NO_LICENSE}]")
    return sort_array(array_distinct(regexp_extract_all(sequence, lit(r"\[(.+?)\]"))))
