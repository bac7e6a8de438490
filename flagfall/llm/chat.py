"""Format conversations as training text, assembled byte-wise in one Arrow buffer per batch."""

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm import columnar
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.workers import ship_package

_PARTS_SCHEMA = (
    "conv_id bigint, part struct<block:bigint, piece:bigint>, n_turns bigint, text string, "
    "loss_spans array<struct<start:bigint, end:bigint>>"
)
_LAST_BLOCK = (1 << 63) - 1
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `role_start`, role, `role_end`, text and `turn_end`.

    Roles and texts are escaped so they cannot inject this template's markers or those of other
    templates (`reserved`). Escaping inserts a backslash after the first character of each marker
    and doubles every existing backslash.
    """

    role_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for marker in (self.role_end, self.turn_end):
            if any(
                marker.endswith(marker[:length]) for length in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} ends as it begins, so a text could lengthen it"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped."""
        return (self.role_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in `text`."""
        control_pattern = "|".join(rf"\Q{control}\E" for control in self.controls)
        return F.regexp_replace(text, rf"(?s)(?=\\|{control_pattern}).", r"$0\\")

    def unescape(self, text: str) -> str:
        """Reverse `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted part into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.role_start)
            for turn in formatted.split(self.turn_end)[:-1]
        )
        pairs = (turn.split(self.role_end, 1) for turn in turns)
        return [(self.unescape(role), self.unescape(text)) for role, text in pairs]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 1024,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as training text, keeping duplicate turns.

    Each conversation produces one row, unless its turn numbers cross a multiple of `part_turns` or
    its byte offsets cross a multiple of `part_bytes`. It is then split into several rows, to be
    read in `part` order, so that no row or task holds an entire oversized conversation.
    `loss_spans` holds the end-exclusive code point ranges of `text` that cover the messages from
    `loss_roles`.

    Null roles and texts are treated as empty, and a turn's text is never split or truncated. Ties
    on turn number are broken by role, then text; null turn numbers sort last. Rows with a null
    `conv_id` form a single conversation. Other columns are ignored, and empty input returns no rows.
    """
    ship_package(turns.sparkSession)
    escaped_roles = [template.escape(F.lit(role)) for role in loss_roles]
    turn_number = F.col("turn").cast("bigint")
    normalized_df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(
            turn_number - F.pmod(turn_number, part_turns), F.lit(_LAST_BLOCK)
        ).alias("block"),
        turn_number,
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    markers = template.role_start + template.role_end + template.turn_end
    size = F.octet_length("role") + F.octet_length("text") + len(markers.encode())
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    start = (
        F.sum(size).over(block_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    escaped_df = normalized_df.withColumns({"start": start, "size": size}).withColumns(
        {name: template.escape(F.col(name)) for name in ("role", "text")}
    )
    turn = F.struct(
        "start", "role", "text", F.col("role").isin(escaped_roles).alias("has_loss")
    )
    parts_df = (
        escaped_df.groupBy(
            "conv_id", "block", F.expr(f"start div {part_bytes}").alias("piece")
        )
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum("size").alias("size"),
        )
        .select("conv_id", F.struct("block", "piece").alias("part"), "turns", "size")
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in columnar.slice_by_size(
                batch["size"].to_numpy(), _SLICE_BYTES
            ):
                keys = {name: batch[name][row_slice] for name in ("conv_id", "part")}
                yield pa.record_batch(
                    keys | _render_parts(batch["turns"][row_slice], template)
                )

    return parts_df.mapInArrow(render_batches, _PARTS_SCHEMA)


def _render_parts(parts: pa.Array, template: ChatTemplate) -> dict[str, pa.Array]:
    turns, turn_offsets = columnar.flatten_lists(parts)
    segments = [
        columnar.flatten_bytes(
            pa.repeat(segment, len(turns)) if isinstance(segment, str) else segment
        )
        for segment in (
            template.role_start,
            turns.field("role"),
            template.role_end,
            turns.field("text"),
            template.turn_end,
        )
    ]
    # One row per turn, and one column per segment of a turn.
    lengths = np.stack([np.diff(offsets) for _, offsets in segments], axis=1)
    bounds = columnar.lengths_to_offsets(lengths.ravel())
    starts = bounds[:-1].reshape(lengths.shape)
    output = np.frombuffer(pa.allocate_buffer(bounds[-1]), np.uint8)
    for column, (data, _) in enumerate(segments):
        output[columnar.concat_ranges(starts[:, column], lengths[:, column])] = data

    char_starts = columnar.code_point_offsets(output, starts)
    relative_starts = char_starts - char_starts[turn_offsets[:-1], :1].repeat(
        np.diff(turn_offsets), axis=0
    )
    has_loss = turns.field("has_loss").to_numpy(zero_copy_only=False)
    spans = columnar.records(
        start=relative_starts[has_loss, -2], end=relative_starts[has_loss, -1]
    )
    return {
        "n_turns": np.diff(turn_offsets),
        "text": pc.cast(
            columnar.to_binary_array(output, bounds[turn_offsets * len(segments)]),
            pa.string(),
        ),
        "loss_spans": columnar.to_list_array(
            spans, columnar.lengths_to_offsets(has_loss)[turn_offsets]
        ),
    }
