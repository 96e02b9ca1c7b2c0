"""Column expressions for document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
#: A word: a maximal run of other characters.
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words (bigint); 0 for NULL."""
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def without_whitespace(text: Column) -> Column:
    """The text with every white-space character deleted; NULL becomes the empty text."""
    return F.translate(whole_text(text), WHITESPACE, "")


#: Documents handed to Python at once; texts are long, and a batch is held twice while it is passed on.
BATCH_ROWS = 1_000


def in_text_batches(docs: DataFrame) -> DataFrame:
    """The same frame; from now on the session passes rows to Python in batches that suit whole texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs
