"""Detect periodic runs of words, common in generated and scraped text, and collapse each to a single period."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, struct, when

from mailsieve.errors import InputError
from mailsieve.llm.joins import unwrap_rows
from mailsieve.llm.maximal_pairs import find_periodic_runs

_RUN_TYPE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
)
_RESULT_TYPE = pa.struct(
    [("runs", pa.list_(_RUN_TYPE)), ("collapsed_text", pa.string())]
)


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` columns to each document.

    Text is split into words on ASCII whitespace. A run is a maximal span in which words ``period`` positions apart
    are equal, where ``period`` is the smallest such distance. Its ``length`` is at least ``min_words`` words and
    ``min_repeats`` periods. Runs may overlap or nest, and are sorted by ``start``, then period. The collapsed text
    drops every word that lies in a run after its first period, and joins the remaining words with spaces.

    Null or empty text has no runs and collapses to ''. Text is never truncated, and memory use is linear in its
    length. Rows are processed independently, including duplicates, so there is no shuffle and empty input returns an
    empty result. Existing columns with the two output names are overwritten; all others are preserved.
    """
    if min_words < 1 or min_repeats < 2:
        raise InputError("min_words must be at least 1, and min_repeats at least 2")

    def collapse_text(text: bytes | None) -> tuple[list, bytes]:
        words = (text or b"").split()
        runs = find_periodic_runs(words, min_words, min_repeats)
        kept_words = []
        cursor = 0
        for drop_start, drop_end in sorted(
            (start + period, start + length) for start, length, period in runs
        ):
            kept_words += words[cursor:drop_start]
            cursor = max(cursor, drop_end)
        return runs, b" ".join(kept_words + words[cursor:])

    @arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    )
    def collapse_udf(texts: pa.Array) -> pa.Array:
        return pa.array([collapse_text(text.as_py()) for text in texts], _RESULT_TYPE)

    collapsed = docs.select(
        struct("*").alias("row"),
        collapse_udf(col(text_col).cast("binary")).alias("outcome"),
    )
    return unwrap_rows(
        collapsed, {field.name: col("outcome")[field.name] for field in _RESULT_TYPE}
    )


def most_repetitive_run(runs: Column) -> Column:
    """Return the run with the highest length-to-period ratio, or null if there are no runs.

    Ratios are compared exactly, and ties go to the first run in the array.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repetitive)
