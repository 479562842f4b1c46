"""Cut text where byte-level BPE tokens always end, and remember the ids of each cut piece.

The split pattern of the vocabulary attaches a single space to the word after it.
A space before a non-space character therefore always starts a new match, whatever
stands before it, and the text between two such places is encoded on its own.
Words repeat so often that looking up their ids is far cheaper than merging again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

# The split pattern that belongs to the vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ODD_SPACE = re.compile(r" (?=\s|$)")
_CUT = re.compile(r"(?= \S)")

# Entries held per worker; a full memory is emptied and filled again.
REMEMBERED = 400_000


class ChunkEncoder:
    """Encode whole texts by way of ``encode_piece``, which maps a piece of text to its ids."""

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        self.encode_piece = encode_piece
        self.known: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        """Ids of ``word`` with a space before it, as little-endian unsigned 32-bit numbers."""
        ids = np.asarray(self.encode_piece(" " + word), "<u4").tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if len(word) < 64:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if _ODD_SPACE.search(text):
            first, *words = _CUT.split(text)
            words = [word[1:] for word in words]
        else:
            first, *words = text.split(" ")
        get = self.known.get
        found = [get(word) or self._ids(word) for word in words]
        head = np.asarray(self.encode_piece(first), "<u4").tobytes() if first else b""
        return head + b"".join(found)
