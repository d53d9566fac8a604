"""Predefined reports over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logrove.llm import mixing
from logrove.llm.decontamination import find_overlaps
from logrove.llm.frames import load
from logrove.llm.jaccard_join import JaccardJoin
from logrove.llm.language_id import fit_language_model
from logrove.llm.licenses import scan_licenses
from logrove.llm.line_dedup import drop_repeated_lines
from logrove.llm.toxicity import fit_toxicity_model
from logrove.llm.vector_search import VectorApproximationFile
from logrove.sources.workspace import materialize

WEIGHT_CYCLE = (5, 2, 1)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles and a 0.8 threshold."""
    return JaccardJoin(load(spark, data_dir, "documents")).classes()


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantizing components to 1/64."""

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(64 * component.cast("double"))
        )

    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    queries = vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    neighbours = VectorApproximationFile(vectors).search(
        queries, k=20, skip_own_id=True
    )
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` weights round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(WEIGHT_CYCLE))[position % len(WEIGHT_CYCLE)])
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens sampled from each document for a corpus-sized mix, with its source's size and target."""
    sizes = mixing.count_document_tokens(load(spark, data_dir, "documents"))
    targets = materialize(
        mixing.compute_source_targets(sizes, assign_cyclic_weights(sizes)), "targets"
    )
    spans = mixing.select_spans(sizes, mixing.compute_shard_quotas(targets))
    sampled_tokens = spans.groupBy("doc_id").agg(F.expr("sum(end - start) AS taken"))
    sizes_with_targets = sizes.join(
        targets.withColumnRenamed("source", "named"), F.expr("source <=> named")
    )
    return sizes_with_targets.join(sampled_tokens, "doc_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(3) == 1
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.withColumn("found", model.predict("text")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.runner_up",
        "found.ambiguous",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license notice with its coverage and span. Documents with no match get one row of nulls."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate lines removed from each document and a digest of the remaining text."""
    return drop_repeated_lines(load(spark, data_dir, "documents")).selectExpr(
        "doc_id", "line_counts.*", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One fifth of the documents are ``held_out`` from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _fold_index(5) == 0
    model = fit_toxicity_model(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark and a digest of the matched item ids."""
    return find_overlaps(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "cast(size(overlap.items) AS long) AS n_items",
        "sha2(array_join(overlap.items, ','), 256) AS items_sha256",
        "overlap.n_hit > 0 AS contaminated",
    )


def _fold_index(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
