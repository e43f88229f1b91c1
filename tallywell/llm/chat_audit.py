"""Decode formatted conversations to verify that no turn was lost and the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallywell.llm.chat import ChatTemplate, parse_turns
from tallywell.llm.workers import ship_package

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[pa.StructScalar]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for part in parts:
        ids, mask = (part[name].values.to_numpy(False) for name in ("ids", "loss_mask"))
        rendered = template.render(ids)
        loss_text = template.read_learnt(ids, mask)
        turns = parse_turns(rendered)
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, values in zip(counts, (turns, loss_text, rendered, ids), strict=True):
            counts[name] += len(values)
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def audit_conversations(formatted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute counts and digests of each conversation's turns and the text its loss mask selects.

    SHA-256 is sequential, so all parts of a conversation are streamed in order through one task.
    Rows with a null ``conv_id`` form one conversation, other columns are ignored, and empty input
    returns an empty result.
    """
    ship_package(formatted_df.sparkSession)
    broadcast_template = formatted_df.sparkSession.sparkContext.broadcast(template)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_struct_array())
        conversations = groupby(parts, lambda part: part["conv_id"].as_py())
        for rows in batched(
            (
                _digest_conversation(broadcast_template.value, *group)
                for group in conversations
            ),
            1024,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), _DIGEST_SCHEMA)

    parts_df = formatted_df.select("conv_id", "part", "ids", "loss_mask")
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(compute_digests, from_arrow_schema(_DIGEST_SCHEMA))
