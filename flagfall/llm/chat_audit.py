"""Parse and checksum formatted conversations to verify that formatting round-trips exactly."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.llm.chat import DEFAULT_TEMPLATE, ChatTemplate
from flagfall.llm.workers import ship_package

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


def digest_conversations(
    parts: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Return one digest row per conversation in the output of `format_conversations`.

    Digests use only the formatted text and loss spans. `turns_sha256` hashes each parsed role and
    text, each followed by a newline. `loss_sha256` and `loss_chars` are the hash and length of the
    unescaped text under the loss mask. Hashing is order-dependent, so all parts of a conversation
    are streamed through a single task, one part at a time.
    """
    ship_package(parts.sparkSession)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = (
            _digest_conversation(*group, template)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for digest_batch in batched(digests, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(digest_batch), _DIGEST_SCHEMA)

    sorted_df = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values, strict=True))
