"""Exact, incremental token counting that re-encodes only the edited regions of a text."""

import base64
import os
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from fleetvitals.llm.batches import map_slices
from fleetvitals.llm.columns import to_valid_utf8
from fleetvitals.llm.token_tree import PRE_TOKEN_PATTERN, TokenTree

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

# tiktoken's pre-tokenizer overflows its stack on very long whitespace runs, so leaves above this
# length are pre-tokenized in Python.
_MAX_TIKTOKEN_LENGTH = 100_000

_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        "n_tokens_before": pa.int64(),
        "n_tokens": pa.int64(),
        "n_edits": pa.int64(),
        "reencoded_chars": pa.int64(),
        "tree_reused": pa.bool_(),
    }
)


def count_tokens(
    docs: DataFrame,
    edits: str | None = None,
    tree: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Count the tokens in each row's ``text`` before and after applying the ``edits`` column.

    Edits apply in array order, each replacing the code points from ``start`` to ``end`` in the
    result of the previous edit. Returns ``doc_id``, the edited ``text``, its ``tree``,
    ``n_tokens_before``, ``n_tokens``, ``n_edits``, ``reencoded_chars`` (characters re-encoded for
    the edits) and ``tree_reused``. Persist the tree and pass its column name as ``tree`` on the
    next run to encode only the edited regions. A tree is rebuilt if it is null or was built for a
    different text or vocabulary.

    ``vocabulary_path`` points to a byte-level rank file, by default one in ``$TOKENIZER_DIR``.
    Special tokens are treated as ordinary text. Texts are never truncated, and null is treated as
    empty. Edit positions are clamped to the text bounds. An edit that is null or has no start is
    skipped, one with no end is an insertion, and one with no replacement is a deletion. Rows are
    counted independently, regardless of id. Other columns are ignored, and empty input produces
    empty output.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    input_df = docs.select(
        col("doc_id").cast("long"),
        to_valid_utf8().alias("text"),
        (col(edits) if edits else lit(None)).cast(EDITS_TYPE).alias("edits"),
        (col(tree) if tree else lit(None)).cast("binary").alias("tree"),
    )

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _get_token_counter(broadcast_ranks.value)
        return pa.RecordBatch.from_pylist(
            [counter.apply(**row) for row in batch.to_pylist()], _RESULT_SCHEMA
        )

    return map_slices(
        input_df, count_batch_tokens, from_arrow_schema(_RESULT_SCHEMA).toDDL()
    )


class _TokenCounter:
    def __init__(self, rank_file: bytes) -> None:
        entries = map(bytes.split, rank_file.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting, self._merging = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (PRE_TOKEN_PATTERN, r"(?s).+")
        )
        self._vocabulary_hash = xxhash.xxh3_64_intdigest(rank_file)

    def apply(
        self, doc_id: int | None, text: str, edits: list | None, tree: bytes | None
    ) -> dict:
        fingerprint = self._seal(text)
        reused = tree is not None and tree.startswith(fingerprint)
        if reused:
            token_tree = TokenTree.from_bytes(tree.removeprefix(fingerprint))
        else:
            token_tree = TokenTree.of_text(text, self._count)
        tokens_before = token_tree.total
        reencoded_chars = 0
        edits = [edit for edit in edits or () if edit and edit["start"] is not None]
        for edit in edits:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["end"] or 0, start), len(text))
            replacement = edit["replacement"] or ""
            reencoded_chars += token_tree.edit(
                text, start, end, replacement, self._count
            )
            text = text[:start] + replacement + text[end:]
        tree_bytes = self._seal(text) + token_tree.to_bytes()
        values = (
            doc_id,
            text,
            tree_bytes,
            tokens_before,
            token_tree.total,
            len(edits),
            reencoded_chars,
            reused,
        )
        return dict(zip(_RESULT_SCHEMA.names, values))

    def _count(self, text: str) -> int:
        if len(text) <= _MAX_TIKTOKEN_LENGTH:
            return len(self._splitting.encode_ordinary(text))
        pre_tokens = regex.findall(PRE_TOKEN_PATTERN, text)
        return sum(
            len(self._merging.encode_ordinary(pre_token)) for pre_token in pre_tokens
        )

    def _seal(self, text: str) -> bytes:
        """Return the fingerprint used to validate a stored tree against its text and vocabulary."""
        return xxhash.xxh3_64_digest(text.encode(), self._vocabulary_hash)


@lru_cache(maxsize=2)
def _get_token_counter(rank_file: bytes) -> _TokenCounter:
    return _TokenCounter(rank_file)
