"""Format conversations as token ids and loss masks, assembled at the token level.

A turn is formatted as ``<s>role[INST]text[/INST]``, or ``<s>role[REPLY]text</s>`` if it is a
training target. Role and text are encoded separately and special tokens are inserted as reserved
ids, so content cannot inject a special token and no token crosses a mask boundary. Special token
strings in the content are also backslash-escaped to keep the rendered text unambiguous.
"""

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.bpe import BytePairCodec
from tallywell.llm.rows import null_to_empty
from tallywell.llm.workers import lengths_to_offsets, ship_package, slices
from tallywell.operators.joins import join_dimension, get_shuffle_partitions
from tallywell.operators.ordering import with_running_stats
from tallywell.workspace import materialize

# Special token ids are assigned in this order, starting after the last vocabulary id.
SPECIAL_TOKENS = ("<s>", "[INST]", "[/INST]", "[REPLY]", "</s>")
PART_BYTES = 1 << 20

_TURN, _PROMPT, _PROMPT_END, _REPLY, _REPLY_END = range(len(SPECIAL_TOKENS))
_SPECIAL_TOKEN_PATTERN = re.compile("|".join(map(re.escape, SPECIAL_TOKENS)))
_ESCAPE_PATTERN = re.compile(
    "|".join(
        f"{re.escape(text[0])}(?={re.escape(text[1:])})"
        for text in ("\\", *SPECIAL_TOKENS)
    )
)
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_SLICE_BYTES = 1 << 22
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


def escape(text: str) -> str:
    """Double each backslash and insert one after the first character of each special token."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
    contents = _SPECIAL_TOKEN_PATTERN.split(rendered)[1:]
    return [(unescape(role), unescape(text)) for role, text, _ in batched(contents, 3)]


@dataclass(frozen=True)
class ChatTemplate:
    """Convert turns to token ids. With ``learn_end``, the loss mask includes a reply's ``</s>``."""

    codec: BytePairCodec
    learnt_role: str = "assistant"
    learn_end: bool = False

    def assemble(self, conversations: pa.ListArray) -> pa.StructArray:
        """Build ``ids`` and ``loss_mask`` for each list of turns with role and text fields."""
        turns = conversations.flatten()
        roles = turns.field("role").to_pylist()
        texts = turns.field("text").to_pylist()
        segments = pa.array(
            [escape(s) for turn in zip(roles, texts) for s in turn], "large_string"
        )
        encoded = pa.concat_arrays(
            map(self.codec.encode_texts, slices(segments, _SLICE_BYTES))
        )

        offsets = encoded.offsets.to_numpy()
        insert_positions = np.column_stack(
            (offsets[:-1:2], offsets[1::2], offsets[2::2])
        )
        is_target = np.array([[role == self.learnt_role] for role in roles])
        markers = np.where(
            is_target, (_TURN, _REPLY, _REPLY_END), (_TURN, _PROMPT, _PROMPT_END)
        )
        special_ids = self.codec.size + markers.ravel()
        ids = np.insert(
            encoded.values.to_numpy(), insert_positions.ravel(), special_ids
        )

        is_start, is_end = (
            ids == self.codec.size + marker for marker in (_REPLY, _REPLY_END)
        )
        in_reply = (
            np.cumsum(is_start, dtype=np.int32) - np.cumsum(is_end, dtype=np.int32) > 0
        )
        loss_mask = in_reply & ~is_start | is_end & self.learn_end

        turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
        starts = (offsets[2 * turn_offsets] + markers.shape[1] * turn_offsets).astype(
            np.int32
        )
        columns = [
            pa.ListArray.from_arrays(starts, values) for values in (ids, loss_mask)
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "loss_mask"])

    @cached_property
    def _codec_with_markers(self) -> BytePairCodec:
        return BytePairCodec(self.codec.ranks, SPECIAL_TOKENS)

    def render(self, ids: np.ndarray) -> str:
        """Decode assembled ids to text, including special tokens."""
        return self._codec_with_markers.decode_ids(ids)

    def read_learnt(self, ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the text selected by the loss mask."""
        return unescape(self.codec.decode_ids(ids[loss_mask & (ids < self.codec.size)]))


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add a ``part`` column. Only long conversations are sorted, using range partitioning."""
    conv_sizes = turns.groupBy("conv_id").agg(F.sum("bytes").alias("bytes"))
    long_conv_ids = materialize(
        conv_sizes.filter(F.col("bytes") > part_bytes).select("conv_id")
    )
    if long_conv_ids.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    short_df, long_df = (
        join_dimension(turns, long_conv_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    # Identical turns can be in any order, so salt with the partition id to spread them over ranges.
    salted_df = long_df.withColumn("source", F.spark_partition_id())
    running_df = with_running_stats(
        salted_df, ["conv_id"], [*_TURN_ORDER, "source"], ["bytes"]
    )
    part = F.floor(F.col("bytes_before") / part_bytes).alias("part")
    return short_df.withColumn("part", F.lit(0)).unionByName(
        running_df.select(*turns.columns, part)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows to (conv_id, part, ids, loss_mask) rows.

    Each conversation produces one row unless it exceeds ``part_bytes``. Longer conversations are
    split at turn boundaries into rows that are distributed across tasks and can be concatenated in
    ``part`` order. A turn is never split: an oversized turn ends its part and uses memory
    proportional to its length.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as
    repeated turns. Other columns are ignored, and empty input returns an empty result.
    """
    spark = turns.sparkSession
    ship_package(spark)
    content_cols = [
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    ]
    cleaned_df = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *content_cols
    )
    cleaned_df = cleaned_df.withColumn(
        "bytes", F.octet_length("role") + F.octet_length("text") + 1
    )
    # Encoding is expensive relative to the data size, so Spark must not coalesce these partitions.
    partitioned_df = _assign_parts(cleaned_df, part_bytes).repartition(
        get_shuffle_partitions(spark), "conv_id", "part"
    )
    parts = partitioned_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    )
    broadcast_template = spark.sparkContext.broadcast(template)

    def assemble(conversations: pa.Array) -> pa.Array:
        return broadcast_template.value.assemble(conversations)

    assembled = F.arrow_udf(
        assemble, "struct<ids: array<int>, loss_mask: array<boolean>>"
    )("turns")
    return parts.withColumn("assembled", assembled).select(
        "conv_id", "part", "assembled.*"
    )
