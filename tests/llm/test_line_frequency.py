"""Test text statistics against a reference, and boilerplate removal on hand-computed cases."""

from collections import Counter
from random import Random

from matchlake.llm.line_frequency import QualityRules, judge_quality, strip_boilerplate
from tests.llm import brute_force
from tests.llm.building import to_multiset, build_edge_case_rows, generate_text

RULES = QualityRules(max_host_documents=2, max_documents=5, min_words=5)


def test_text_counts_match_brute_force(docs_of):
    rows = [
        *build_edge_case_rows(),
        (20, "a #b\na #b\r\na #b\n\n \n\n<c> a #b a"),
        (21, "a"),
        (22, "a\na"),
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    counts = [(doc_id, *brute_force.text_counts(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts]
    assert to_multiset(judge_quality(docs_of(rows)), "doc_id", *columns) == Counter(
        expected
    )


def test_removes_frequent_lines_and_drops_documents_with_too_little_left(docs_of):
    rng = Random(1)
    unique_lines = [generate_text(rng, 6) for _ in range(6)]
    rows = [
        (0, f"Page 1 of 9\n{unique_lines[0]}\n\nall rights", None, "shop"),
        (1, f"{unique_lines[1]}\n  PAGE 2  OF 9\r\nall rights", None, "shop"),
        (2, "page 3 of 9\nthree more words\nall rights", None, "shop"),
        (3, f"Page 1 of 9\n{unique_lines[3]}\nAll Rights", None, "blog"),
        (4, f"{unique_lines[4]}\nall rights", None, None),
        (5, f"page 4 of 9\npage 5 of 8\n{unique_lines[5]}\nall rights", None, "shop"),
    ]
    docs = docs_of(rows)
    quality_results = judge_quality(docs, RULES).select(
        "doc_id", "base_failed", "kept", "removed_lines"
    )
    assert sorted(quality_results.collect()) == [
        (0, False, True, [0, 3]),
        (1, False, True, [1, 2]),
        (2, False, False, [0, 2]),
        (3, False, True, [2]),
        (4, False, True, [1]),
        (5, False, False, [0, 1, 3]),
    ]
    cleaned = strip_boilerplate(docs, RULES)
    expected_texts = [
        f"{unique_lines[0]}\n",
        unique_lines[1],
        f"Page 1 of 9\n{unique_lines[3]}",
        unique_lines[4],
    ]
    assert cleaned.columns == docs.columns
    assert to_multiset(cleaned, "text", "n_chars", "kept") == Counter(
        (t, len(t), "mine") for t in expected_texts
    )


def test_duplicate_documents_are_not_treated_as_boilerplate(docs_of):
    rows = [(i // 2, "the very same six word article", None, "news") for i in range(12)]
    assert to_multiset(strip_boilerplate(docs_of(rows), RULES)) == to_multiset(
        docs_of(rows)
    )
