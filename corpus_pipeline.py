"""Build a training mix from raw documents: filter toxic text, deduplicate, decontaminate, then mix sources.

Each stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns.

Rows with null or empty text pass every filter but contribute nothing to the mix. The same applies to rows with a
null ``doc_id``, unless their text is toxic or contaminated. Duplicate rows are kept or dropped together and enter
the mix once.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logrove import build_session, configure
from logrove.llm import mixing
from logrove.llm.decontamination import drop_contaminated
from logrove.llm.frames import load, unique_column_name
from logrove.llm.jaccard_join import JaccardJoin
from logrove.llm.line_dedup import drop_repeated_lines
from logrove.llm.plans import assign_cyclic_weights
from logrove.llm.toxicity import drop_toxic, fit_toxicity_model
from logrove.sources.workspace import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop every document it flags."""
    return drop_toxic(docs, fit_toxicity_model(docs, load(spark, sf_dir, "labels")))


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines from the text and drop documents that become blank as a result."""
    configure(spark)
    counts_col = unique_column_name(docs, "line_counts")
    changed = F.col(f"{counts_col}.n_dropped") > 0
    deduped_df = drop_repeated_lines(docs, column=counts_col).filter(
        ~changed | F.col("text").rlike(r"\S")
    )
    return _update_char_counts(deduped_df, changed).drop(counts_col)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each group of exact and near duplicates."""
    configure(spark)
    return JaccardJoin(docs).representatives()


def reject_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards in the target mixture, with one row per use and its ``shard`` and ``epoch``."""
    configure(spark)
    token_counts = mixing.count_document_tokens(docs)
    targets = materialize(
        mixing.compute_source_targets(
            token_counts, assign_cyclic_weights(token_counts)
        ),
        "targets",
    )
    mixed_df = mixing.build_mixed_documents(
        docs, mixing.select_spans(token_counts, mixing.compute_shard_quotas(targets))
    )
    return _update_char_counts(mixed_df, changed=F.lit(True))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", reject_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _update_char_counts(docs: DataFrame, changed: Column) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text changed, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.when(changed, length).otherwise(F.col("n_chars"))
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a training mix with one folder per shard."
    )
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder")
    options = parser.parse_args()
    run(build_session(), options.corpus).repartition("shard").write.partitionBy(
        "shard"
    ).parquet(options.output)
