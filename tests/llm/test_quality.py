"""Tests for line-level quality filters, document-level thresholds and their metrics."""

from random import Random

from pyspark.sql.functions import avg, col

from flightmart.llm.quality import QualityRules, apply_quality_rules
from flightmart.sources.datasets import load_table
from tests.llm.corpus import collect_by_doc_id, create_df, generate_prose

# Synthetic low-quality lines, each mapped to the rule that removes it.
BOILERPLATE_LINES = {
    "Home | News | Sport | Contact us": "navigation",
    "Shop > Garden > Tools.": "navigation",
    "  « Back to top": "navigation",
    "This site uses cookies. See our Privacy Policy.": "boilerplate",
    "A heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! PILLS.": "punctuation",
    "win$$$ big### money*** today.": "punctuation",
}
CLEAN_LINES = [
    "",
    "He asked: “Is it 5% or $3?”",
    "Wow!",
    "A paragraph may end. Its last sentence can be cut off in the",
    "Either this long clause about things | or that long clause about others | or none of them.",
    "这是一个句子。",
    "All rights reserved.",
]


def test_line_rules_remove_boilerplate_and_keep_clean_lines(spark):
    body = "\n".join([generate_prose(Random(0), 8), *CLEAN_LINES])
    docs = create_df(
        spark, [(n, f"{line}\n{body}") for n, line in enumerate(BOILERPLATE_LINES)]
    )
    result = collect_by_doc_id(apply_quality_rules(docs))
    for n, (line, rule) in enumerate(BOILERPLATE_LINES.items()):
        assert (result[n].clean_text, result[n][f"n_{rule}_lines"]) == (body, 1), line
        assert result[n].kept and result[n].lost_chars == len(line.replace(" ", ""))


def test_lines_are_deduplicated_per_document(spark):
    docs = create_df(spark, [(1, "Same.\n\nOther.\n\nSame."), (2, "Same.")]).coalesce(1)
    result = collect_by_doc_id(apply_quality_rules(docs))
    assert (result[1].clean_text, result[1].n_dup_lines) == ("Same.\n\nOther.\n", 1)
    assert (result[2].clean_text, result[2].n_dup_lines) == ("Same.", 0)


def test_values_at_threshold_pass_and_values_beyond_fail(spark):
    cases = {
        "a b c d e f g h i j k.": "too_short",
        "a b c d e f g h i j k l.": None,
        "a b c d a b c e f g h i.": None,
        "a b c d a b c d f g h i.": "repetitive",
        "a b c d e f g h i j k.\n12345678": None,
        "a b c d e f g h i j k.\n123456789": "lost_too_much",
        None: "too_short",
    }
    result = collect_by_doc_id(
        apply_quality_rules(
            create_df(spark, enumerate(cases)), QualityRules(min_words=12)
        )
    )
    assert [result[n].rejected_as for n in range(len(cases))] == list(cases.values())
    assert [row.kept for row in result.values()] == [
        not r.rejected_as for r in result.values()
    ]
    assert result[6].clean_text == ""


def test_ngrams_do_not_cross_document_boundaries(spark):
    texts = ["a b", "c", "a b", "c", "a b c", "a b c", "z z z z"]
    docs = create_df(spark, enumerate(texts)).coalesce(1)
    assert [row.n_repeat_words for row in apply_quality_rules(docs).collect()] == [
        0
    ] * 6 + [4]


def test_filter_decisions_match_sample_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = apply_quality_rules(load_table(spark, data_dir, "documents")).filter(
        "n_words >= 50"
    )
    is_correct = (col("kept") == (col("quality") == 1)).cast("int")
    assert (
        predictions.join(load_table(spark, data_dir, "labels"), "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        > 0.99
    )
