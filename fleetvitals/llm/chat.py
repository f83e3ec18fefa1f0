"""Format conversations as training text with a loss mask, and parse that text for validation."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead
from pyspark.sql.pandas.types import from_arrow_schema

from fleetvitals.llm.batches import SLICE_BYTES, Batches, map_batches, slice_batches
from fleetvitals.llm.columns import to_valid_utf8
from fleetvitals.llm.templates import Piece, Renderer, compile_template
from fleetvitals.operators.joins import join_skewed
from fleetvitals.storage.workspace import materialize_lookup

BLOCK_TURNS = 10_000
PART_CHARS = 1_000_000


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its constants, and the control strings that must be escaped in messages."""

    template: str
    control_strings: Sequence[str]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        self.compile()

    def compile(self) -> Renderer:
        """Compile a renderer that escapes message values. ``unescape`` reverses the escaping.

        A backslash is inserted after each backslash and after the first character of each control
        string. A partial control string at the end of a value is also escaped, since subsequent
        output could complete it.
        """
        escape_patterns = [r"\\"]
        for control in self.control_strings:
            truncated_patterns = [
                rf"{re.escape(control[1:end])}\Z" for end in range(1, len(control))
            ]
            lookahead = "|".join([re.escape(control[1:]), *truncated_patterns])
            escape_patterns.append(f"{re.escape(control[0])}(?={lookahead})")
        escape = partial(re.compile("|".join(escape_patterns)).sub, r"\g<0>\\")
        return compile_template(self.template, self.constants, escape)


def unescape(text: str) -> str:
    """Reverse the escaping applied by a renderer."""
    return re.sub(r"\\(\\?)", r"\1", text)


_ROLE_BY_OPENING_TAG = {"[INST]": "user", "[REPLY]": "assistant", "[SYS]": "system"}
_CLOSING_TAGS = ("[/INST]", "</s>", "[/SYS]", "[/TURN]")

INSTRUCT = ChatFormat(
    """
    {{- bos -}}
    {%- for message in messages -%}
        {%- if message.role == "user" -%}
            [INST]{{ message.content }}[/INST]
        {%- elif message.role == "assistant" -%}
            [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos }}
        {%- elif message.role == "system" -%}
            [SYS]{{ message.content }}[/SYS]
        {%- else -%}
            [ROLE]{{ message.role }}[/ROLE]{{ message.content }}[/TURN]
        {%- endif -%}
    {%- endfor -%}
    {%- if add_generation_prompt -%} [REPLY] {%- endif -%}
    """,
    control_strings=("<s>", "[ROLE]", "[/ROLE]", *_ROLE_BY_OPENING_TAG, *_CLOSING_TAGS),
    constants={"bos": "<s>", "eos": "</s>", "add_generation_prompt": False},
)
_INSTRUCT_CONTROL = re.compile(
    f"({'|'.join(map(re.escape, INSTRUCT.control_strings))})"
)

_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``text`` and ``loss_spans`` (code point offsets). Each conversation is one
    row with ``is_whole`` set, unless it is very long. In that case, each ``block`` of
    ``block_turns`` turn numbers is rendered independently, and a new ``part`` starts after
    ``part_chars`` characters. Concatenating the rows by block and part gives the full text.
    Messages are never split.

    Null texts and roles are treated as empty strings. Null turns sort last, ties are broken by role
    and then text, and duplicate rows are all rendered. Rows with a null id form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long"),
        expr(f"coalesce(turn div {block_turns}, {2**63 - 1}) AS block"),
        "turn",
        to_valid_utf8("role").alias("role"),
        to_valid_utf8().alias("text"),
    )
    sorted_df = (
        join_skewed(
            normalized_df,
            materialize_lookup(_get_block_context(normalized_df)),
            ["conv_id", "block"],
            "left",
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )

    def render_partition(batches: Batches) -> Iterator[tuple]:
        render = chat_format.compile()
        for key, block_rows in _group_consecutive_rows(
            batches, "conv_id", "block", "before", "more"
        ):
            conv_id, block, turn_offset, has_more = key
            pieces = render(
                map(itemgetter("role", "text"), block_rows),
                turn_offset or 0,
                bool(has_more),
            )
            for part, (text, spans, is_last) in enumerate(
                _split_into_parts(pieces, part_chars)
            ):
                yield conv_id, block, part, turn_offset is None and part == 0 and is_last, text, spans

    return _map_and_batch_rows(sorted_df, render_partition, _PARTS_SCHEMA)


def summarize_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse ``INSTRUCT`` output from ``format_conversations`` to verify that turns are preserved.

    For each ``conv_id``, returns ``n_turns``, ``turns_sha256`` (over role, newline, text, newline
    for each turn), the length and digest of the unescaped text in the loss spans, and
    ``formatted_chars``. Digests must be computed sequentially, so the parts of a long conversation
    are streamed in order through a single task.
    """

    def summarize_partition(batches: Batches) -> Iterator[tuple]:
        return (
            (conv_id, *_summarize_parts(parts))
            for conv_id, parts in _group_consecutive_rows(batches, "conv_id")
        )

    multipart_df = formatted_df.where("NOT is_whole").repartition("conv_id")
    parts_df = formatted_df.where("is_whole").union(
        multipart_df.sortWithinPartitions("conv_id", "block", "part")
    )
    return _map_and_batch_rows(parts_df, summarize_partition, _SUMMARY_SCHEMA)


def _get_block_context(turns_df: DataFrame) -> DataFrame:
    """Return the rendering context for each block of a multi-block conversation.

    ``before`` is the number of preceding turns, and ``more`` is whether another block follows.
    """
    block_window = Window.partitionBy("conv_id").orderBy("block")
    turn_offset = F.sum("count").over(block_window) - col("count")
    has_more = lead("block").over(block_window).isNotNull()
    blocks_df = (
        turns_df.groupBy("conv_id", "block")
        .count()
        .withColumns({"before": turn_offset, "more": has_more})
    )
    return blocks_df.where("before > 0 OR more").drop("count")


def _group_consecutive_rows(
    batches: Batches, *key_columns: str
) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (
        row for batch in slice_batches(batches, "text") for row in batch.to_pylist()
    )
    return groupby(rows, itemgetter(*key_columns))


def _split_into_parts(
    pieces: Iterable[Piece], part_chars: int
) -> Iterator[tuple[str, list, bool]]:
    texts, spans, length = [], [], 0
    for text, in_loss_mask in pieces:
        if text and length >= part_chars:
            yield "".join(texts), spans, False
            texts, spans, length = [], [], 0
        if in_loss_mask:
            spans.append((length, length + len(text)))
        texts.append(text)
        length += len(text)
    yield "".join(texts), spans, True


def _summarize_parts(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for index, segment in enumerate(_INSTRUCT_CONTROL.split(part["text"])):
            if index % 2 == 0:
                turns_hash.update(unescape(segment).encode())
            elif segment in _ROLE_BY_OPENING_TAG:
                turns_hash.update(f"{_ROLE_BY_OPENING_TAG[segment]}\n".encode())
            elif segment in _CLOSING_TAGS or segment == "[/ROLE]":
                turns_hash.update(b"\n")
                n_turns += segment in _CLOSING_TAGS
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _map_and_batch_rows(
    df: DataFrame, func: Callable[[Batches], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Apply a function that yields rows, buffering its output into size-bounded Arrow batches."""

    def generate_batches(batches: Batches) -> Batches:
        rows, batch_size = [], 0
        for row in func(batches):
            rows.append(dict(zip(schema.names, row)))
            batch_size += sum(
                len(value) if isinstance(value, str) else 8 for value in row
            )
            if batch_size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return map_batches(df, generate_batches, from_arrow_schema(schema).toDDL())
