"""Split batches of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.llm.batches import expand_indices, compute_offsets

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_PUNCTUATION_AND_SPACE = bytes(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Words from a batch of texts, flattened in text order as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, independent of the other texts in the batch."""
        if not len(self.ids):
            return np.empty(0, np.uint64)
        lengths = pc.binary_length(self.vocabulary).to_numpy()
        _, positions = expand_indices(lengths)
        word_bytes = np.frombuffer(
            self.vocabulary.buffers()[2], np.uint8, len(positions)
        )
        byte_hashes = mix64(((positions + 1) * 256 + word_bytes).view(np.uint64))
        return mix64(np.add.reduceat(byte_hashes, compute_offsets(lengths)[:-1]))[
            self.ids
        ]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """ASCII-lowercase non-null texts and split on ``separators``, which must include a space."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b""]).lower()
    in_word = np.frombuffer(
        joined.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [compute_offsets(ends - starts), joined.translate(None, separators)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    text_starts = compute_offsets([len(text) + 1 for text in encoded])
    counts = np.diff(np.searchsorted(starts, text_starts))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
