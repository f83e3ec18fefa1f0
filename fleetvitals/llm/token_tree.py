"""A segment tree of token counts that supports edits without re-encoding the whole text.

A byte-pair tokenizer first splits text into *pre-tokens* and never merges across them. Each leaf
covers a short run of whole pre-tokens, so the leaf counts sum to the text's exact token count.
"""

import math
import re
from array import array
from collections.abc import Callable

# Pre-tokenization pattern of the public byte-level vocabularies distributed as rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that always ends a pre-token, based only on it and the next character.
_PRE_TOKEN_END_PATTERN = re.compile(r"\S(?=[ \t\r\n])|[^\W_](?=[-,./:;、。，])")

LEAF_CHARS = 192

# Edits may grow leaves to this multiple of LEAF_CHARS before the tree is rebuilt with more leaves.
_STRETCH = 4

TokenCountFn = Callable[[str], int]


class TokenTree:
    """Character and token counts per subtree, in heap order: node n has children 2n and 2n + 1."""

    def __init__(self, char_counts: array, token_counts: array) -> None:
        self._chars = char_counts
        self._tokens = token_counts

    @classmethod
    def of_text(cls, text: str, count: TokenCountFn) -> "TokenTree":
        """Build a tree by encoding the whole text, one leaf at a time."""
        return cls(*map(_build_sum_tree, _compute_leaf_counts(text, LEAF_CHARS, count)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialize a tree produced by ``to_bytes``."""
        midpoint = len(data) // 2
        return cls(array("I", data[:midpoint]), array("I", data[midpoint:]))

    def to_bytes(self) -> bytes:
        """Serialize the tree. The result is about a tenth the size of the text."""
        return self._chars.tobytes() + self._tokens.tobytes()

    @property
    def total(self) -> int:
        """The number of tokens in the text."""
        return self._tokens[1]

    def edit(
        self, text: str, start: int, end: int, replacement: str, count: TokenCountFn
    ) -> int:
        """Update the counts to reflect replacing ``text[start:end]`` with ``replacement``.

        Only the leaves from the character before the edit to the one after it are re-encoded.
        Their outer boundaries lie between unchanged characters, so they remain valid. Returns the
        number of characters re-encoded.
        """
        first_leaf, first_offset = self._leaf_at(start - 1)
        last_leaf, last_offset = self._leaf_at(end)
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + self._chars[last_leaf]]
        )
        num_leaves = last_leaf + 1 - first_leaf
        leaf_length = max(LEAF_CHARS, math.ceil(len(region) / num_leaves))
        if leaf_length > _STRETCH * LEAF_CHARS:
            leaf_length = LEAF_CHARS
        leaf_counts = _compute_leaf_counts(region, leaf_length, count)
        if len(leaf_counts[0]) <= num_leaves:
            for sums, leaves in zip((self._chars, self._tokens), leaf_counts):
                for node, value in enumerate(
                    leaves + [0] * (num_leaves - len(leaves)), first_leaf
                ):
                    _update_sum_tree(sums, node, value)
        else:
            width = len(self._chars) // 2
            self._chars, self._tokens = (
                _build_sum_tree(
                    [
                        n
                        for n in (
                            *sums[width:first_leaf],
                            *leaves,
                            *sums[last_leaf + 1 :],
                        )
                        if n
                    ]
                )
                for sums, leaves in zip((self._chars, self._tokens), leaf_counts)
            )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = max(0, min(position, self._chars[1] - 1))
        node, start = 1, 0
        while node < len(self._chars) // 2:
            node *= 2
            if position >= start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node, start


def _compute_leaf_counts(
    text: str, min_chars: int, count: TokenCountFn
) -> tuple[list[int], list[int]]:
    """Split ``text`` into leaves and return their character and token counts."""
    char_counts, token_counts, start = [], [], 0
    while start < len(text):
        boundary = _PRE_TOKEN_END_PATTERN.search(text, start + min_chars - 1)
        end = boundary.end() if boundary else len(text)
        char_counts.append(end - start)
        token_counts.append(count(text[start:end]))
        start = end
    return char_counts, token_counts


def _build_sum_tree(leaves: list[int]) -> array:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in reversed(range(1, width)):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return array("I", sums)


def _update_sum_tree(sums: array, node: int, value: int) -> None:
    delta = value - sums[node]
    while delta and node:
        sums[node] += delta
        node //= 2
