"""Counts of the quality rules on odd texts, all made up."""

from __future__ import annotations

from grapheval.llm.quality_rules import measured


def test_only_equal_windows_count_as_repeated(spark):
    # The hashes of "a b 28972" and "a b 4343901" agree in their upper 40 bits.
    text = "a b 28972 a b 4343901 c c c c"
    assert measured(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().n_repeat_words == 4


def test_lines_of_one_letter_count_and_lines_of_form_feeds_do_not(spark):
    row = measured(spark.createDataFrame([(1, "f\nf\n\f\n\f\nend")], "doc_id long, text string")).first()
    assert (row.n_lines, row.n_dup_lines) == (3, 1)
