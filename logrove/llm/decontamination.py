"""Find and remove benchmark text in a training corpus, using a broadcast hash set of the benchmark's n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A *window* is an n-gram of
``window_words`` words from a benchmark item, or the entire item if it is shorter. A null text has no words. Items
with a null ``item_id`` are ignored, and duplicate items have no effect. Each document row is checked independently.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logrove.functions.text import fingerprint
from logrove.llm.batches import BroadcastObject, batch_by_size, make_chunked_text_udf
from logrove.llm.frames import join_result_column, unique_column_name
from logrove.llm.hashing import HashIndex
from logrove.llm.words import TokenizedTexts
from logrove.sources.workspace import materialize

# An index is about four times the size of the benchmark text it is built from.
INDEX_TEXT_BYTES = 16 << 20

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": _SPANS_TYPE,
    }
)


class WindowIndex:
    """A hash index of benchmark n-grams, with the normalised text needed to rule out hash collisions."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = TokenizedTexts(items["text"].combine_chunks())
        starts, lengths = words.shingles(window_words)
        self._hashes = HashIndex(words.hash_runs(starts, lengths))
        self._lengths = np.unique(lengths).tolist()
        self._item_ids = items["item_id"].to_pylist()
        self._data = words.data
        locations = [
            words.text_of(starts),
            words.starts[starts],
            words.ends[starts + lengths - 1],
        ]
        self._windows = np.stack(locations, axis=1).astype(np.int32)

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, frozenset[str]]]:
        """Yield the text index, first word index, length and benchmark item ids of every verified n-gram match."""
        item_ids_by_ngram = {}
        for length in self._lengths:
            starts = words.windows(length)
            hashes = words.hash_runs(starts, length)
            hits, _ = self._hashes.find(hashes)
            for text_idx, word_idx, ngram_hash in zip(
                words.text_of(starts[hits]).tolist(),
                starts[hits].tolist(),
                hashes[hits],
            ):
                ngram = words.spelling(word_idx, length)
                if ngram not in item_ids_by_ngram:
                    item_ids_by_ngram[ngram] = self._items_with(
                        ngram_hash, ngram.split()
                    )
                if item_ids_by_ngram[ngram]:
                    yield text_idx, word_idx, length, item_ids_by_ngram[ngram]

    def _items_with(
        self, ngram_hash: np.uint64, ngram_words: list[bytes]
    ) -> frozenset[str]:
        locations = self._windows[self._hashes.places(ngram_hash)].tolist()
        return frozenset(
            self._item_ids[item_idx]
            for item_idx, start, end in locations
            if self._data[start:end].split() == ngram_words
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    output_col: str = "overlap",
    index_text_bytes: int = INDEX_TEXT_BYTES,
) -> DataFrame:
    """Add a struct of ``n_words``, the matched word count ``n_hit``, matched ``spans`` and sorted ``items`` ids.

    Spans are zero-based, end-exclusive code point offsets. The corpus is scanned map-side. A benchmark larger than
    ``index_text_bytes`` is split into shards by measured size, and the corpus is scanned once per broadcast shard.
    """
    *other_shards, last_shard = _parts(benchmark, index_text_bytes)

    def build_overlap_column(items: DataFrame, *known: str) -> Column:
        index = BroadcastObject(
            docs.sparkSession, WindowIndex(items.toArrow(), window_words)
        )
        return make_chunked_text_udf(partial(_compute_overlaps, index), _OVERLAP_TYPE)(
            "text", *known
        )

    if not other_shards:
        return docs.withColumn(output_col, build_overlap_column(last_shard))
    join_key = F.struct(*fingerprint("text"))
    shard_matches = (
        docs.select(
            join_key.alias("key"), build_overlap_column(items).alias("found")
        ).filter("found.n_hit > 0")
        for items in other_shards
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.distinct(), "overlaps") for df in shard_matches),
    )
    prior_overlaps = materialize(
        matches.groupBy("key").agg(F.collect_list("found").alias("found")), "overlaps"
    )
    return join_result_column(docs, join_key, prior_overlaps, output_col).withColumn(
        output_col, build_overlap_column(last_shard, output_col)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows that contain no benchmark n-gram, with their columns unchanged."""
    overlap_col = unique_column_name(docs, "overlap")
    return (
        find_overlaps(docs, benchmark, window_words, overlap_col)
        .filter(f"{overlap_col}.n_hit = 0")
        .drop(overlap_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Remove each matched span from ``text``, keeping all rows and leaving the surrounding text unchanged."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [_remove_spans(*row) for row in zip(texts.to_pylist(), spans.to_pylist())],
            pa.string(),
        )

    overlap_col = unique_column_name(docs, "overlap")
    df = find_overlaps(docs, benchmark, window_words, overlap_col)
    return df.withColumn(
        "text",
        make_chunked_text_udf(strip_spans, pa.string())("text", f"{overlap_col}.spans"),
    ).drop(overlap_col)


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash items into more buckets until each fits ``max_bytes`` or holds one item, then pack buckets into shards."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text").dropna().distinct()
    )
    item_bytes = F.octet_length("text") + F.octet_length("item_id")
    for bits in count(step=4):
        bucket = F.pmod(F.xxhash64("item_id", "text"), 1 << bits)
        bucket_stats = (
            items.groupBy(bucket).agg(F.sum(item_bytes), F.count("*")).collect()
        )
        if all(
            total_bytes <= max_bytes or num_items == 1
            for _, total_bytes, num_items in bucket_stats
        ):
            break
    shards = list(batch_by_size(sorted(bucket_stats), itemgetter(1), max_bytes))
    return (
        [items.filter(bucket.isin([row[0] for row in shard])) for shard in shards]
        if len(shards) > 1
        else [items]
    )


def _compute_overlaps(
    index: BroadcastObject[WindowIndex], texts: pa.Array, known: pa.Array | None = None
) -> pa.Array:
    words = TokenizedTexts(texts)
    hit_mask = np.zeros(len(words.hashes), bool)
    item_id_sets = [set() for _ in texts]
    for text_idx, word_idx, length, item_ids in index.value.occurrences(words):
        hit_mask[word_idx : word_idx + length] = True
        item_id_sets[text_idx].add(item_ids)
    results = []
    for text_idx, prior_overlaps in enumerate(
        [None] * len(texts) if known is None else known.to_pylist()
    ):
        text_mask = hit_mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        spans = []
        if item_id_sets[text_idx] or prior_overlaps:
            starts, ends = words.code_points(text_idx)
            for overlap in prior_overlaps or []:
                item_id_sets[text_idx].add(frozenset(overlap["items"]))
                for span in overlap["spans"]:
                    text_mask[
                        starts.searchsorted(span["start"]) : starts.searchsorted(
                            span["end"]
                        )
                    ] = True
            runs = np.flatnonzero(
                np.diff(text_mask, prepend=False, append=False)
            ).reshape(-1, 2)
            spans = list(
                zip(starts[runs[:, 0]].tolist(), ends[runs[:, 1] - 1].tolist())
            )
        results.append(
            (
                len(text_mask),
                np.count_nonzero(text_mask),
                sorted(frozenset().union(*item_id_sets[text_idx])),
                spans,
            )
        )
    return pa.array(results, _OVERLAP_TYPE)


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        None,
    ]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        if spans
        else text
    )
