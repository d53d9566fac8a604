"""Remove boilerplate lines repeated across documents, such as menus and footers, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.text import fingerprint, lower_ascii
from logrove.llm.frames import (
    join_result_column,
    unique_column_name,
    text_version_hash,
    with_group_totals,
)
from logrove.sources.workspace import materialize

WHITESPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    keep_in_last: bool = True,
    column: str = "line_counts",
) -> DataFrame:
    """Remove repeated lines from ``text`` and add a struct of line counts: the original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A to Z. A line of at least ``min_chars`` code points
    that occurs in at least ``min_documents`` distinct documents is removed from all of them, except from the largest
    ``doc_id`` if ``keep_in_last`` is set. The remaining lines keep their order and original content.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same ``doc_id`` count as one
    document, but each is cleaned based on its own lines. A row with a null ``doc_id`` is cleaned but not counted.

    Lines are shuffled as 128-bit hashes. A text is shuffled at most once, to join it with the positions to drop.
    """
    aggregations = {
        "documents": (F.count_distinct("doc_id"), F.sum),
        "last_id": (F.max("doc_id"), F.max),
    }
    line_hashes = materialize(_hash_lines(docs, min_chars), "lines")
    line_stats = with_group_totals(
        line_hashes, ["hash_a", "hash_b"], "doc_id", **aggregations
    )
    repeated_lines = line_stats.filter(F.col("documents") >= min_documents)
    if keep_in_last:
        repeated_lines = repeated_lines.filter("doc_id IS DISTINCT FROM last_id")
    drop_positions = repeated_lines.groupBy(F.struct("doc_id", "version")).agg(
        F.collect_set("position")
    )

    lines_col = unique_column_name(docs, "lines")
    dropped_col = unique_column_name(docs, "dropped")
    joined = join_result_column(
        docs,
        F.struct("doc_id", text_version_hash()),
        materialize(drop_positions, "line-losses"),
        dropped_col,
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(keep_positions, lambda position: F.get(lines_col, position)), "\n"
    )
    n_lines = F.size(lines_col).cast("long")
    n_dropped = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
    output_columns = {
        "text": F.when(F.isnull(dropped_col), F.col("text")).otherwise(cleaned_text),
        column: F.struct(n_lines.alias("n_lines"), n_dropped.alias("n_dropped")),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(lines_col, dropped_col)
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.select("doc_id", text_version_hash(), "text")
    lines = texts.select(
        "doc_id", "version", F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.length("line") >= min_chars
    )
    normalized = trimmed.withColumn("line", lower_ascii("line"))
    hash_a, hash_b = fingerprint("line")
    return normalized.withColumns({"hash_a": hash_a, "hash_b": hash_b}).drop("line")
