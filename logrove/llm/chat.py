"""Convert a table of chat turns into token ids with a loss mask, and decode the result for auditing."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logrove.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    batch_by_size,
    make_chunked_text_udf,
)
from logrove.llm.chat_encoder import ChatEncoder
from logrove.session import get_cpu_bound_partitions
from logrove.sources.workspace import materialize

_FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("whole", pa.bool_()),
        ("text", pa.string()),
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)
_DECODED_CHAT_TYPE = pa.struct(
    [("n_turns", pa.int64()), ("turns", pa.string()), ("loss", pa.string())]
)
_AUDIT_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_tokens", pa.int64()),
    ]
)


def format_chats(
    turns: DataFrame, encoder: ChatEncoder, part_chars: int = 1 << 19
) -> DataFrame:
    """Encode ``conv_id``, ``turn``, ``role`` and ``text`` rows as rendered ``text``, ``input_ids`` and ``loss_mask``.

    Each conversation becomes one row flagged ``whole``, unless it is longer than ``part_chars``. Longer ones are
    split at turn boundaries and distributed across tasks. Concatenating their rows in ``part`` order gives the
    same text and tokens as the unsplit conversation.

    Turns are ordered by ``turn`` (nulls last), then role, then text. Duplicate rows are kept as repeated turns. A
    null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    df = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text
    )
    df = df.withColumn(
        "chars",
        F.length("role") + F.length("text") + len("".join(encoder.template.markers)),
    )

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _parts(encoder, _iter_records(batches, "text"), part_chars),
            _FORMATTED_SCHEMA,
        )

    partitioned_df = _with_section_ids(df, part_chars).repartition(
        get_cpu_bound_partitions(df.sparkSession), "conv_id", "section"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
    )
    return sorted_df.mapInArrow(format_parts, from_arrow_schema(_FORMATTED_SCHEMA))


def audit_chats(formatted_df: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Decode formatted rows and return per-conversation counts and SHA-256 digests to reconcile with the source.

    ``turns_sha256`` covers the role, a newline, the text and a newline for each parsed turn. ``loss_sha256`` and
    ``loss_chars`` cover the decoded, unescaped text of the tokens in the loss mask. Unsplit conversations are hashed
    before the shuffle. SHA-256 is sequential, so each split conversation streams through one task in constant memory.
    """
    decoded = make_chunked_text_udf(
        partial(_decode_chats, encoder), _DECODED_CHAT_TYPE
    )("text", "input_ids", "loss_mask")
    parts_df = formatted_df.select("*", F.inline(F.array(decoded))).selectExpr(
        "conv_id",
        "part",
        "whole",
        "n_turns",
        "length(loss) AS loss_chars",
        "length(text) AS formatted_chars",
        "size(input_ids) AS n_tokens",
        *(
            f"if(whole, sha2({name}, 256), {name}) AS {name}"
            for name in ("turns", "loss")
        ),
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(
            _compute_digests(_iter_records(batches, "turns")), _AUDIT_SCHEMA
        ),
        from_arrow_schema(_AUDIT_SCHEMA),
    )


def _parts(
    encoder: ChatEncoder, rows: Iterable[dict], part_chars: int
) -> Iterator[tuple]:
    for (conv_id, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        for part_index, part_turns in enumerate(
            batch_by_size(turns, itemgetter("chars"), part_chars)
        ):
            encoded = encoder.encode(
                [(turn["role"], turn["text"]) for turn in part_turns]
            )
            yield conv_id, (
                (section or 0) << 32
            ) + part_index, section is None, *encoded


def _decode_chats(
    encoder: ChatEncoder,
    texts: pa.Array,
    input_ids: pa.ListArray,
    loss_mask: pa.ListArray,
) -> pa.Array:
    ids = input_ids.flatten().to_numpy()
    mask = loss_mask.flatten().to_numpy(zero_copy_only=False)
    offsets = np.append(0, np.cumsum(input_ids.value_lengths()))
    decoded_rows = []
    for text, (start, end) in zip(texts.to_pylist(), pairwise(offsets)):
        turns = encoder.template.parse(text)
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        decoded_rows.append(
            (
                len(turns),
                transcript,
                encoder.learned_text(ids[start:end], mask[start:end]),
            )
        )
    return pa.array(decoded_rows, _DECODED_CHAT_TYPE)


def _with_section_ids(df: DataFrame, part_chars: int) -> DataFrame:
    """Add a ``section`` id that buckets oversized conversations into equal-width turn ranges. It is null for others."""
    turn = F.col("turn").cast("double")
    conv_stats = df.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.ceil(F.sum("chars") / part_chars).alias("sections"),
        F.min(turn).alias("low"),
        F.max(turn).alias("high"),
    )
    df = df.join(
        materialize(conv_stats.where("sections > 1"), "long-conversations"),
        F.expr("conv_id <=> long_id"),
        "left",
    )
    section = F.floor(
        (turn - F.col("low")) / F.expr("high - low + 1") * F.col("sections")
    )
    return df.select(
        "conv_id",
        F.coalesce(section, "sections").alias("section"),
        "turn",
        "role",
        "text",
        "chars",
    )


def _compute_digests(parts: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts = np.zeros(4, np.int64)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in conv_parts:
            counts += itemgetter(
                "n_turns", "loss_chars", "formatted_chars", "n_tokens"
            )(part)
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["loss"].encode())
        digests = (
            (part["turns"], part["loss"])
            if part["whole"]
            else (turns_hash.hexdigest(), loss_hash.hexdigest())
        )
        yield conv_id, counts[0], digests[0], counts[1], digests[1], *counts[2:]


def _iter_records(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[dict]:
    for batch in batches:
        for chunk in chunk_slices(batch[text_column]):
            yield from batch[chunk].to_pylist()


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batch_by_size(
        rows,
        lambda row: sum(len(value) for value in row if isinstance(value, str)),
        CHUNK_BYTES,
    ):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )
