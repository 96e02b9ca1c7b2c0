"""Tokens per source and language, on rows made up for the test."""

from meterwise.llm.queries import document_token_budget


def test_token_budget(spark):
    rows = [("a", "en", "one two three four\n"), ("a", "en", "one two three four\n"), ("a", "en", None),
            ("a", "EN", " \t"), (None, "en", "zero​width is no space"), (None, None, "")]
    got = document_token_budget(spark, "", spark.createDataFrame(rows, "source string, lang string, text string"))
    assert {tuple(r) for r in got.collect()} == {
        ("a", "en", 3, 8), ("a", "EN", 1, 0), (None, "en", 1, 4), (None, None, 1, 0)}
