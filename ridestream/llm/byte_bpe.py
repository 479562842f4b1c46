"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its encoding.  The
encoder stores that last token per prefix.  The encoding of any prefix can then be
read off backwards, bytes can be appended without touching what is stored, and
after an edit only the prefixes from the edit on are worked out again.

A token can follow another exactly when the two, put together, encode to just this
pair.  That test is done once per pair and remembered.

The results equal those of merging the pair with the lowest rank again and again,
for each match of the split pattern separately, without special tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.llm.chunks import PATTERN, ChunkEncoder
from ridestream.llm.text import whole_text

# Pieces up to this many bytes share the last tokens of their prefixes, of which each
# worker holds so many at most.
SHORT = 40
REMEMBERED_PREFIXES = 800_000


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes pieces of text with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.endings = {token[i:] for token in ranks for i in range(len(token))}
        self.halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.ends: dict[bytes, bytes] = {}
        self.pattern = regex.compile(PATTERN)

    def split(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self.halves:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether ``right`` can stand directly after ``left``.

        Looks at the two tokens on either side of the border back through time,
        always undoing the later merge.  The pair is impossible when at some time
        the two would have merged across the border before either grew away from it.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        ranks, a, b = self.ranks, left, right
        left_grows = right_grows = 1 << 40
        while True:
            across = ranks.get(a + b)
            if across is not None and across < left_grows and across <= right_grows:
                known = False
                break
            undo_left = len(a) > 1 and (len(b) == 1 or ranks[a] > ranks[b])
            if undo_left:
                left_grows, a = ranks[a], self.split(a)[1]
            elif len(b) > 1:
                right_grows, b = ranks[b], self.split(b)[0]
            else:
                known = True
                break
        if len(self.pairs) >= 1_000_000:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Complete ``last``, the last token of each non-empty prefix of ``data``, in place.

        ``last`` may already hold the tokens of the first prefixes.
        """
        ranks, endings, follows = self.ranks, self.endings, self.follows
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if token not in endings:
                    raise ValueError(f"no token ends at byte {end}")
                if token in ranks and (start == 0 or follows(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def read_off(self, last: list[bytes]) -> list[int]:
        """The ids of all bytes that ``last`` covers, followed backwards through the last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        ranks, ends = self.ranks, self.ends
        if data in ranks:
            return [ranks[data]]
        if len(data) > SHORT:
            return self.read_off(self.extend(data, []))
        if len(ends) > REMEMBERED_PREFIXES:
            ends.clear()
        # Words share their beginnings: go on from the longest prefix seen before.
        done = len(data)
        while done and data[:done] not in ends:
            done -= 1
        for end in range(done + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if token in ranks and (start == 0 or self.follows(ends[data[:start]], token)):
                    ends[data[:end]] = token
                    break
        ids = []
        while data:
            token = ends[data]
            ids.append(ranks[token])
            data = data[:-len(token)]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, each match of the split pattern on its own."""
        return [token for piece in self.pattern.findall(text) for token in self.encode_bytes(piece.encode())]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join([self.tokens[token] for token in ids])


class EditableEncoding:
    """The encoding of one growing or edited byte string (a single match of the pattern)."""

    def __init__(self, encoder: PrefixEncoder, data: bytes = b""):
        self.encoder, self.data = encoder, data
        self.last = encoder.extend(data, [])

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing stored so far changes."""
        self.data += more
        self.encoder.extend(self.data, self.last)

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of bytes ``start`` to ``stop``.

        Prefixes before the edit keep their tokens.  Behind it, once the last tokens
        have agreed with the old ones over the longest token's length, all later
        ones agree too, and the old ones are kept.
        """
        old, tail = self.last, len(self.data) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start]
        edited, agreed = start + len(new), 0
        while len(self.last) < len(self.data):
            self.encoder.extend(self.data[:len(self.last) + 1], self.last)
            behind = len(self.last) - edited
            if behind > 0:
                agreed = agreed + 1 if self.last[-1] == old[len(old) - tail + behind - 1] else 0
                if agreed >= self.encoder.longest and behind >= 2 * self.encoder.longest:
                    self.last += old[len(old) - tail + behind:]

    def ids(self) -> list[int]:
        if self.data in self.encoder.ranks:
            return [self.encoder.ranks[self.data]]
        return self.encoder.read_off(self.last)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text; a null text has no ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or vocabulary_file()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(PrefixEncoder(ranks.value).encode)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in ids], dtype=np.int64).astype(np.int32)
            flat = np.frombuffer(b"".join(ids), "<i4")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "ids"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that the ids stand for, to ``doc_id`` and ``ids``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or vocabulary_file()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(sorted(ranks.value, key=ranks.value.get), pa.binary())
        widths = np.diff(np.frombuffer(tokens.buffers()[1], np.int32, len(tokens) + 1))
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.flatten()
            ends = np.concatenate([[0], np.cumsum(widths[flat.to_numpy()], dtype=np.int64)])
            starts = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])
            data = tokens.take(flat).buffers()[2] if len(flat) else pa.py_buffer(b"")
            decoded = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[starts]), data])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded.cast(pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of the decoded bytes."""
    return decode_documents(encode_documents(docs, vocabulary), vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
