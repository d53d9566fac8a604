"""Mix sources to target weights by Sainte-Laguë apportionment, with built-in functions only.

Each source is a stream of tokens: its documents in seeded order, repeated as often as allowed and cut into equal
blocks. The blocks of the mix go to the sources one by one, by highest quotient, and fill one shard after the other.
That gives every shard an integer quota of each source, which it draws from the source's stream. So every shard,
and every run of shards from the first, has the target mixture as nearly as whole blocks allow.

Tokens are words between ASCII whitespace, and a null text has none. A null ``source`` is a source of its own.
Rows with a null ``doc_id`` take no part. Rows with the same ``doc_id`` are one document: the largest of them.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrove.llm.frames import join_result_column, unique_column_name, text_version_hash
from logrove.operators.ranking import first_per_group
from logrove.sources.workspace import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
_DOC_KEY_TYPE = "struct<doc_id: long, version: long, source: string>"

# Blocks shrink until the smallest target is worth this many, which bounds every source's rounding error.
_BLOCKS_PER_TARGET = 64
# A source is put in order in this many pieces, so no task sorts a large share of it.
_ORDER_BUCKETS = 4096
# Documents meet quotas in an equi-join on stretches of this many tokens of a stream.
_CELL_TOKENS = 4096
_SHARDS_PER_ROW = 1024


@dataclass(frozen=True)
class MixConfig:
    """The mix holds ``volume`` times the corpus's tokens and uses no document more than ``max_epochs`` times."""

    volume: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shard_tokens: int = 1 << 20
    seed: int = 0


def count_document_tokens(docs: DataFrame) -> DataFrame:
    """One stored row per document with its ``source`` and its ``size`` in tokens. Only this step reads texts."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    sizes = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text_version_hash(), "source", size.alias("size")
    )
    return materialize(
        first_per_group(sizes, ["doc_id"], [F.desc("size"), "version", "source"]),
        "sizes",
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Each ``source`` with its ``source_size`` and its ``target`` in tokens.

    Sources share the volume by their ``weight``. One whose weight is missing, null or not positive gets nothing,
    and repeated weights add up. What a source cannot supply is shared among the others, again by weight. The
    outcome has a closed form: try each number of exhausted sources, and the highest level is the right one.
    That last step sees one row per source, all in one task.
    """
    stated = weights.groupBy(F.col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(stated, F.expr("source <=> named"), "left")
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    supply = F.when(weight > 0, F.col("source_size") * recipe.max_epochs).otherwise(0)
    everyone = Window.partitionBy()
    by_exhaustion = Window.orderBy(F.try_divide(supply, weight), "source")
    exhausted = F.sum(supply).over(by_exhaustion) - supply
    weight_left = F.sum(weight).over(
        Window.orderBy(F.try_divide(supply, weight).desc(), F.desc("source"))
    )
    level = F.try_divide(
        F.sum("source_size").over(everyone) * recipe.volume - exhausted, weight_left
    )
    target = F.least(supply, weight * F.max("level").over(everyone))
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )


def compute_shard_quotas(
    targets: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """For each ``shard`` and ``source``: its ``quota`` of blocks, from ``first_block`` on, of ``block_tokens`` each.

    The quotient of a source's next block is its target over 1, 3, 5 and so on; ties go to the first source by name.
    Blocks need not be dealt one at a time. By the end of any shard a source has surely won those that its share
    earns somewhat earlier, so only the few quotients around that point are ranked, for all shards in parallel.
    """
    sources = targets.filter("target > 0")
    total, smallest, count = sources.agg(
        F.sum("target"), F.min("target"), F.count("*")
    ).first()
    block_tokens = recipe.block_tokens
    while block_tokens > 1 and block_tokens * _BLOCKS_PER_TARGET > (smallest or 0):
        block_tokens //= 2
    blocks = (round(total or 0) + block_tokens // 2) // block_tokens
    shard_blocks = max(recipe.shard_tokens // block_tokens, 1)

    def earned_by(dealt: Column) -> Column:
        supply = F.ceil(F.col("source_size") * recipe.max_epochs / block_tokens)
        return F.greatest(
            F.lit(0),
            F.least(supply, F.floor(F.col("target") / (total or 1) * dealt + 0.5)),
        )

    dealt = F.least((F.col("shard") + 1) * shard_blocks, F.lit(blocks))
    shard = Window.partitionBy("shard")
    standings = _explode_shards(sources, ceil(blocks / shard_blocks)).withColumns(
        {"sure": earned_by(dealt - count), "possible": earned_by(dealt + count)}
    )
    claims = standings.withColumn("open", dealt - F.sum("sure").over(shard)).withColumn(
        "held",
        F.expr(
            "explode_outer(if(possible > sure, sequence(sure, possible - 1), NULL))"
        ),
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    place = F.row_number().over(
        shard.orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    won = F.max("sure") + F.count_if(F.expr("held IS NOT NULL AND place <= open"))
    after = (
        claims.withColumn("place", place)
        .groupBy("shard", "source")
        .agg(won.alias("won"))
    )
    ends = after.selectExpr(
        "source",
        "stack(2, shard, 0L, won, shard + 1, won, 0L) AS (shard, before, after)",
    )
    quotas = ends.groupBy("shard", "source").agg(
        F.max("before").alias("first_block"),
        (F.max("after") - F.max("before")).alias("quota"),
    )
    return quotas.filter("quota > 0").withColumn("block_tokens", F.lit(block_tokens))


def select_spans(
    sizes: DataFrame, quotas: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """What the quotas take: for each ``shard``, a document's tokens from ``start`` up to ``end`` in some ``epoch``."""
    draws = quotas.selectExpr(
        "shard",
        "source AS drawn",
        "first_block * block_tokens AS low",
        "(first_block + quota) * block_tokens AS high",
    )
    uses = _with_shuffled_offsets(sizes.filter("size > 0"), recipe.seed).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(recipe.max_epochs - 1))).alias("epoch"),
    )
    uses = uses.withColumn("offset", F.expr("offset + epoch * source_size"))
    meeting = F.expr(
        "source <=> drawn AND cell = draw_cell AND offset < high AND low < offset + size"
        f" AND greatest(offset, low) DIV {_CELL_TOKENS} = cell"
    )
    uses = uses.withColumn("cell", _cells("offset", "offset + size"))
    # The planner takes the draws for as small as the table of sources that they come from, and would broadcast them.
    draws = draws.withColumn("draw_cell", _cells("low", "high")).hint("merge")
    span = ("greatest(low - offset, 0) AS start", "least(high - offset, size) AS end")
    return uses.join(draws, meeting).selectExpr(
        "doc_id", "version", "source", "size", "shard", "epoch", *span
    )


def build_mixed_documents(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The mix itself: a document's row for each of its spans, with ``shard``, ``epoch`` and the span's ``text``."""
    key = unique_column_name(docs, "key")
    span = unique_column_name(docs, "span")
    # With one type on both sides, the join reuses the shuffle that removes repeated rows.
    identity = F.struct("doc_id", "version", "source").cast(_DOC_KEY_TYPE)
    wanted = spans.select(identity, F.struct("shard", "epoch", "start", "end", "size"))
    distinct = docs.withColumn(
        key, F.struct("doc_id", text_version_hash(), "source").cast(_DOC_KEY_TYPE)
    ).dropDuplicates([key])
    start, end, size = (F.col(span)[name] for name in ("start", "end", "size"))
    words = F.slice(
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN + _WHITESPACE_PATTERN), 0),
        start + 1,
        end - start,
    )
    text = F.when(end - start == size, F.col("text")).otherwise(F.array_join(words, ""))
    results = {
        "text": text,
        "shard": F.col(span)["shard"],
        "epoch": F.col(span)["epoch"],
    }
    return (
        join_result_column(distinct, F.col(key), wanted, span, "inner")
        .withColumns(results)
        .drop(key, span)
    )


def _explode_shards(sources: DataFrame, shards: int) -> DataFrame:
    """Count the shards out in two steps, with a shuffle between them, so that no task makes them all."""
    last = max(shards - 1, 0)
    stretches = sources.withColumn(
        "first", F.expr(f"explode(sequence(0L, {last}, {_SHARDS_PER_ROW}))")
    )
    numbers = F.expr(
        f"explode(sequence(first, least(first + {_SHARDS_PER_ROW - 1}, {last})))"
    )
    return stretches.repartition("first", "source").withColumn("shard", numbers)


def _with_shuffled_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset`` in its source's stream: a running sum within buckets plus one over buckets."""
    drawn = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    drawn = drawn.withColumn(
        "bucket", F.struct("source", F.pmod("draw", _ORDER_BUCKETS).alias("number"))
    )
    source = Window.partitionBy("bucket.source")
    buckets = drawn.groupBy("bucket").agg(F.sum("size").alias("tokens"))
    buckets = buckets.select(
        "bucket",
        (F.sum("tokens").over(source.orderBy("bucket.number")) - F.col("tokens")).alias(
            "bucket_offset"
        ),
        F.sum("tokens").over(source).alias("source_size"),
    )
    within = F.sum("size").over(
        Window.partitionBy("bucket").orderBy("draw", "doc_id")
    ) - F.col("size")
    return drawn.join(buckets, "bucket").withColumn(
        "offset", F.col("bucket_offset") + within
    )


def _cells(start: str, end: str) -> Column:
    return F.expr(
        f"explode(sequence(({start}) DIV {_CELL_TOKENS}, ({end} - 1) DIV {_CELL_TOKENS}))"
    )
