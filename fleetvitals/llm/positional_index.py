"""A positional inverted index for phrase search, stored as Parquet.

The corpus is indexed in *segments* of a few megabytes within each input partition, without a
shuffle. The table has one row per segment and term, holding the term's word positions in that
segment. Postings for even the most frequent term are thus distributed as evenly as the corpus. Each
segment also has a metadata row, with a null term, that lists its documents and their lengths.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from fleetvitals.llm.batches import (
    Batches,
    expand_indices,
    map_batches,
    compute_offsets,
    prepare_session,
    split_ranges_by_size,
    slice_batches,
)
from fleetvitals.llm.columns import ROW_KEY_TYPE, to_valid_utf8, row_key
from fleetvitals.llm.words import ASCII_PUNCTUATION_AND_SPACE, split_words
from fleetvitals.operators.joins import join_skewed
from fleetvitals.storage.workspace import Scratch, materialize, scratch_space

SEGMENT_BYTES = 4 * 1024 * 1024

# Approximate limit on phrases per segment search task. Larger sets are split across more tasks.
PHRASES_PER_BLOCK = 100_000

# Number of candidate positions (occurrences of each phrase's rarest term) checked per batch.
_CANDIDATE_BATCH_SIZE = 1_000_000

_INDEX_SCHEMA = (
    "segment long, term string, occurrences long, positions binary, "
    f"row_keys array<{ROW_KEY_TYPE}>, word_counts array<long>"
)
_POSITION_DTYPE = np.dtype("<u4")


def extract_terms(text: Column) -> Column:
    """Tokenize text into index terms, lowercasing A to Z and dropping ASCII punctuation."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """An index backed by the ``rows`` table. Build it once and reuse it for any phrase search."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> "PositionalIndex":
        """Index every word in ``docs`` into a new table at ``path``. Null texts have no words."""
        texts = docs.select(row_key().alias("row_key"), to_valid_utf8().alias("text"))
        index_df = map_batches(
            texts,
            lambda batches: _build_index_segments(batches, segment_bytes),
            _INDEX_SCHEMA,
        )
        index_df.write.option("parquet.enable.dictionary#positions", "false").parquet(
            path
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's ``row_key`` and ``n_words`` by ``segment`` and ``document``."""
        entries = posexplode(arrays_zip("row_keys", "word_counts")).alias(
            "document", "entry"
        )
        exploded_df = self.rows.filter("row_keys IS NOT NULL").select(
            "segment", entries
        )
        return exploded_df.selectExpr(
            "segment",
            "document",
            "entry.row_keys AS row_key",
            "entry.word_counts AS n_words",
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for ``phrases``, each with a ``phrase_id`` and a non-empty ``terms`` array.

        A match has the terms in order within one document, with at most ``slop`` intervening words.
        Returns ``segment``, ``document``, ``phrase_id``, the word range ``start`` to ``end``
        (exclusive) and ``gaps``, the number of intervening words. Every exact match is returned,
        with ``gaps`` 0. For proximity matches, only the shortest span around each occurrence of the
        rarest term is returned.
        """
        prepare_session(phrases.sparkSession)
        id_type = phrases.schema["phrase_id"].dataType.simpleString()
        schema = f"segment long, document int, phrase_id {id_type}, start long, end long, gaps long"
        with scratch_space(phrases.sparkSession) as scratch:
            phrases = scratch.table(phrases.select("phrase_id", "terms"))
            query_terms = scratch.lookup(
                phrases.select(explode("terms").alias("term")).distinct()
            )
            postings = self.rows.join(query_terms, "term", "left_semi")
            routed_df = _route_phrases_to_segments(phrases, postings, scratch)
            index_df = (
                postings.unionByName(self.rows.filter("term IS NULL"))
                .join(
                    scratch.lookup(routed_df.select("segment", "block").distinct()),
                    "segment",
                )
                .select("segment", "block", "term", "positions", "word_counts")
            )
            query_df = routed_df.toDF("in_segment", "in_block", "phrase_id", "terms")
            cogrouped = index_df.groupBy("segment", "block").cogroup(
                query_df.groupBy(*query_df.columns[:2])
            )
            return materialize(
                cogrouped.applyInArrow(
                    lambda index_rows, queries: _search_segment(
                        index_rows, queries, slop
                    ),
                    schema,
                )
            )


def _build_index_segments(batches: Batches, segment_bytes: int) -> Batches:
    first_segment = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(
        slice_batches(batches, "text", segment_bytes), first_segment
    ):
        words = split_words(batch["text"], ASCII_PUNCTUATION_AND_SPACE)
        occurrences = np.bincount(words.ids)
        positions = np.sort(_keys(words.ids, np.arange(len(words.ids)))).astype(
            _POSITION_DTYPE
        )
        buffers = [
            (compute_offsets(occurrences) * _POSITION_DTYPE.itemsize).astype(np.int32),
            positions,
        ]
        postings = {
            "term": words.vocabulary.cast(pa.string()),
            "occurrences": occurrences,
            "positions": pa.Array.from_buffers(
                pa.binary(), len(occurrences), [None, *map(pa.py_buffer, buffers)]
            ),
        }
        metadata = {
            "row_keys": pa.ListArray.from_arrays([0, len(batch)], batch["row_key"]),
            "word_counts": pa.array([words.counts]),
        }
        rows = pa.concat_tables(
            map(pa.table, (postings, metadata)), promote_options="default"
        )
        yield from rows.add_column(
            0, "segment", [np.full(len(rows), segment)]
        ).to_batches()


def _route_phrases_to_segments(
    phrases: DataFrame, postings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Route each phrase only to the segments containing its rarest term by corpus frequency."""
    term_segments = scratch.table(postings.select("term", "segment", "occurrences"))
    term_counts = term_segments.groupBy("term").agg(F.sum("occurrences").alias("total"))
    phrase_terms = join_skewed(
        phrases.withColumn("term", explode("terms")), term_counts, ["term"], "left"
    )
    rarest_term = F.min(struct(coalesce("total", lit(0)), "term"))["term"].alias("term")
    phrase_anchors = phrase_terms.groupBy("phrase_id", "terms").agg(rarest_term)
    num_blocks = max(1, math.ceil(phrases.count() / PHRASES_PER_BLOCK))
    block = pmod(xxhash64("phrase_id", "terms"), lit(num_blocks)).alias("block")
    return scratch.table(
        join_skewed(phrase_anchors, term_segments, ["term"]).select(
            "segment", block, "phrase_id", "terms"
        )
    )


def _keys(term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack postings into integer keys that sort by term, then position."""
    return (term_ids.astype(np.int64) << 33) + positions


class _Postings:
    """A subset of a segment's posting lists, packed into one sorted array for vectorized search."""

    def __init__(self, posting_lists: list[bytes]) -> None:
        self.sizes = np.array(
            [len(packed) // _POSITION_DTYPE.itemsize for packed in posting_lists]
        )
        self.starts = compute_offsets(self.sizes)
        self.positions = np.frombuffer(b"".join(posting_lists), _POSITION_DTYPE).astype(
            np.int64
        )
        keys = _keys(expand_indices(self.sizes)[0], self.positions)
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def distance(
        self, term_ids: np.ndarray, positions: np.ndarray, direction: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each position to the nearest occurrence of its term.

        ``direction`` is 1 (forward) or -1 (backward). Returns a large sentinel if there is none.
        """
        keys = _keys(term_ids, positions)
        is_backward = direction < 0
        return np.minimum(
            abs(
                self._keys[self._keys.searchsorted(keys + is_backward) - is_backward]
                - keys
            ),
            2**31,
        )


def _search_segment(index_rows: pa.Table, queries: pa.Table, slop: int) -> pa.Table:
    posting_lists = index_rows.filter(pc.is_valid(index_rows["term"]))
    postings = _Postings(posting_lists["positions"].to_pylist())
    term_ids = pc.index_in(
        pc.list_flatten(queries["terms"]), posting_lists["term"].combine_chunks()
    )
    term_ids = term_ids.fill_null(-1).to_numpy()
    lengths = pc.list_value_length(queries["terms"]).to_numpy()

    results = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        query_indices = np.flatnonzero(lengths == length)
        term_matrix = term_ids[
            compute_offsets(lengths)[query_indices, None] + np.arange(length)
        ]
        has_all_terms = (term_matrix >= 0).all(axis=1)
        for phrase_idx, first, last in _find_phrase_matches(
            postings, term_matrix[has_all_terms], slop
        ):
            results.append(
                np.stack([query_indices[has_all_terms][phrase_idx], first, last])
            )
    phrase_idx, first, last = np.hstack(results)

    doc_offsets = compute_offsets(pc.list_flatten(index_rows["word_counts"]).to_numpy())
    doc_idx = doc_offsets.searchsorted(first, "right") - 1
    matches = {
        "segment": np.full(len(phrase_idx), index_rows["segment"][0].as_py()),
        "document": doc_idx.astype(np.int32),
        "phrase_id": queries["phrase_id"].take(phrase_idx),
        "start": first - doc_offsets[doc_idx],
        "end": last + 1 - doc_offsets[doc_idx],
        "gaps": last + 1 - first - lengths[phrase_idx],
    }
    return pa.table(matches).filter(last < doc_offsets[doc_idx + 1])


def _find_phrase_matches(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Intersect the offset-adjusted posting lists for each row of ``phrases``, shortest first."""
    by_rarity = np.argsort(postings.sizes[phrases], axis=1, kind="stable")
    rarest_terms = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
    for start, stop in split_ranges_by_size(
        postings.sizes[rarest_terms], _CANDIDATE_BATCH_SIZE
    ):
        phrase_idx, occurrence_idx = expand_indices(
            postings.sizes[rarest_terms[start:stop]]
        )
        phrase_idx += start
        positions = postings.positions[
            postings.starts[rarest_terms[phrase_idx]] + occurrence_idx
        ]
        for rank in range(1, phrases.shape[1]):
            offset = by_rarity[phrase_idx, rank]
            shift = offset - by_rarity[phrase_idx, 0]
            within_slop = (
                postings.distance(
                    phrases[phrase_idx, offset], positions + shift, np.sign(shift)
                )
                <= slop
            )
            phrase_idx, positions = phrase_idx[within_slop], positions[within_slop]
        first, last = (
            _find_match_boundary(
                postings,
                phrases,
                phrase_idx,
                by_rarity[phrase_idx, 0],
                positions,
                direction,
                slop,
            )
            for direction in (-1, 1)
        )
        is_match = last + 1 - first <= phrases.shape[1] + slop
        yield phrase_idx[is_match], first[is_match], last[is_match]


def _find_match_boundary(
    postings: _Postings,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    anchor_offset: np.ndarray,
    positions: np.ndarray,
    direction: int,
    slop: int,
) -> np.ndarray:
    """Find each candidate's boundary in ``direction`` by greedily matching successive terms."""
    positions = positions.copy()
    for step in range(1, phrases.shape[1]):
        offset = anchor_offset + direction * step
        in_bounds = (offset >= 0) & (offset < phrases.shape[1])
        gap = postings.distance(
            phrases[phrase_idx[in_bounds], offset[in_bounds]],
            positions[in_bounds] + direction,
            np.int8(direction),
        )
        positions[in_bounds] += direction * (1 + np.minimum(gap, slop + 1))
    return positions
