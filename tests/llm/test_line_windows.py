"""Tests that line deduplication removes only repeat occurrences of three-line windows."""

from collections import Counter
from random import Random

from flightmart.llm.line_windows import remove_repeated_lines
from tests.llm.corpus import collect_by_doc_id, create_df


def _count_cleaned_docs(spark, rows, **options):
    docs = create_df(
        spark, [(doc_id, text.replace("/", "\n")) for doc_id, text in rows]
    )
    result = remove_repeated_lines(docs, **options).collect()
    return Counter((row.doc_id, row.clean_text.replace("\n", "/")) for row in result)


def test_removes_repeated_line_windows(spark):
    cases = {
        (1, "a/b/c/d"): "a/b/c/d",
        (2, "x/a/b/c/d/y"): "x/y",
        (3, "a/b/z/c/d"): "a/b/z/c/d",
        (4, "b//c/ /d"): "/ ",
        (5, "p/q/r/s/p/q/r"): "p/q/r/s",
        (6, "a/b/c "): "a/b/c ",
        (7, "c/d/y"): "",
        (8, "k/k/k/k"): "k",
        (9, "////"): "////",
        (None, "p/q/r/end"): "end",
    }
    assert _count_cleaned_docs(spark, cases) == Counter(
        (key[0], text) for key, text in cases.items()
    )


def test_duplicate_rows_are_treated_as_one_document(spark):
    rows = [(1, "a/b/c"), (1, "a/b/c"), (2, "a/b/c/d"), (2, "a/b/c/d")]
    assert _count_cleaned_docs(spark, rows) == {(1, "a/b/c"): 2, (2, "d"): 2}


def test_custom_window_size_matches_sequential_reference_on_random_texts(spark):
    rng = Random(3)
    texts = [rng.choices("abcde", k=rng.randint(1, 30)) for _ in range(60)]
    docs = create_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)][::-1]
    )
    result = collect_by_doc_id(remove_repeated_lines(docs, window_lines=4))
    seen = set()
    for doc_id, lines in enumerate(texts):
        expected_removed = set()
        for start in range(len(lines) - 3):
            if (window := tuple(lines[start : start + 4])) in seen:
                expected_removed.update(range(start, start + 4))
            seen.add(window)
        assert result[doc_id].removed_lines == sorted(expected_removed)
