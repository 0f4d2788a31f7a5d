"""Format conversations as training text with loss masks, and audit the result."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from fleetlake.llm.chat_template import ChatTemplate, Turn
from fleetlake.llm.frames import materialize_join_keys, with_struct_fields
from fleetlake.llm.texts import sanitize_text
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, row_number

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERING_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE), "n_escaped": pa.int64()}
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDITS_PER_BATCH = 4096
_CUT_POINT_CHARS = 64


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, the rendered ``text``, ``n_escaped`` (the number of
    turns that conflicted with the template) and ``loss_spans``: the ``[start, end)`` code point
    offsets of each turn's text for ``loss_roles``. All output is validated by a round-trip parse.

    Turns are sorted by ``turn`` (nulls last), then by role and text; duplicates are kept. A null
    role or text becomes an empty string, and rows with a null ``conv_id`` form one conversation.
    Conversations with more than ``turns_per_part`` turns are split into parts, numbered from 0,
    that are rendered in parallel and concatenate to the full text.
    """

    def render(conversations: pa.Array) -> pa.Array:
        renderings = []
        for rows in conversations:
            turns = [Turn(row["role"], row["text"]) for row in rows.as_py()]
            text, parsed_turns, n_escaped = template.format(turns)
            spans = [
                (start, end)
                for turn, start, end in parsed_turns
                if turn.role in loss_roles
            ]
            renderings.append((text, spans, n_escaped))
        return pa.array(renderings, _RENDERING_TYPE)

    order_by = ["unnumbered", "turn", "role"]
    sanitized_df = turns_df.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    parts_df = (
        _assign_parts(sanitized_df, order_by, turns_per_part)
        .groupBy("conv_id", "part", "n_parts")
        .agg(sort_array(collect_list(struct(*order_by, "text"))).alias("turns"))
    )
    rendering = arrow_udf(render, from_arrow_type(_RENDERING_TYPE))("turns")
    return with_struct_fields(parts_df, rendering).drop("turns")


def _assign_parts(
    df: DataFrame, order_by: Sequence[str], turns_per_part: int
) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns, sorting turns by ``order_by`` and then the full text.

    Row numbers are only computed for conversations that span multiple parts.
    """
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    multi_part_keys_df = materialize_join_keys(
        df.groupBy("conv_id").agg(n_parts).where("n_parts > 1")
    )
    single_part_columns = {
        "part": lit(0).cast("bigint"),
        "n_parts": lit(1).cast("bigint"),
    }
    if multi_part_keys_df.isEmpty():
        return df.withColumns(single_part_columns)
    joined_df = lookup_join(df, multi_part_keys_df, ["conv_id"], match_nulls=True)
    # Prefix order is consistent with full-text order, so range boundaries only need a prefix.
    text_prefix = substring("text", 1, _CUT_POINT_CHARS)
    multi_part_df = joined_df.where("n_parts > 1").withColumn("opening", text_prefix)
    ordered_groups = OrderedGroups.of(
        multi_part_df, ["conv_id"], [*order_by, "opening"], then_by=["text"]
    )
    split_df = ordered_groups.scan(part=row_number()).rows.drop("opening")
    split_df = split_df.withColumn("part", expr(f"(part - 1) DIV {turns_per_part}"))
    return (
        joined_df.where("n_parts IS NULL")
        .withColumns(single_part_columns)
        .unionByName(split_df)
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums for reconciliation with the source.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256``, over each parsed turn's
    newline-terminated role and text; ``loss_chars`` and ``loss_sha256``, over the unescaped text in
    the loss spans; and ``formatted_chars``. Text that does not match the template fails the job.

    SHA-256 is sequential, so the parts of a multi-part conversation are streamed in order through
    a single task. Single-part conversations are hashed without a shuffle.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        conversations = groupby(parts, key=lambda part: part["conv_id"])
        audits = (
            _audit_conversation(conv_id, conv_parts, template)
            for conv_id, conv_parts in conversations
        )
        while audit_rows := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(audit_rows, _AUDIT_SCHEMA)

    conv_id = col("conv_id").cast("bigint")
    parts_df = formatted_df.select(conv_id, "part", "n_parts", "text", "loss_spans")
    single_part_df = parts_df.where("n_parts = 1")
    multi_part_df = (
        parts_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = from_arrow_schema(_AUDIT_SCHEMA)
    return single_part_df.mapInArrow(audit_partition, schema).unionByName(
        multi_part_df.mapInArrow(audit_partition, schema)
    )


def _audit_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        parsed_turns = template.parse(part["text"])
        if parsed_turns is None:
            raise ValueError(f"conversation {conv_id} does not follow the template")
        for turn, _, _ in parsed_turns:
            turns_digest.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_digest.update(loss_text.encode())
            loss_chars += len(loss_text)
        n_turns += len(parsed_turns)
        formatted_chars += len(part["text"])
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
    }
