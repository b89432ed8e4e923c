"""Byte-level BPE as a tree reduction: halves are encoded apart, and joined by encoding anew only where they meet."""

from __future__ import annotations

import base64
import heapq
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: What the rank files are made for: each match of it is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after white space; elsewhere a match always ends before a space.
CROWDED = re.compile(r"\s ")
#: Bytes of a leaf: the parts of a match that are encoded by themselves, all those of many texts at once.
LEAF = 16
#: Words and matches that a worker remembers, each, before it starts again.
REMEMBERED = 1 << 18
#: Windows around borders that a worker remembers.
WINDOWS = 1 << 15
#: Texts that are encoded together, and ids that are decoded at once.
AT_ONCE, DECODED = 1024, 4096
#: Stands for neighbours that no token joins.
APART = np.int32(2 ** 31 - 1)

Tokens = tuple[bytes, ...]


class Encoder:
    """Ids of texts by the ranks of a vocabulary.

    `ranks` gives every token's id by its bytes. By definition, the neighbours whose
    joined bytes have the lowest rank are joined first, the leftmost of equals. So
    tokens are right as a whole where every two neighbours are what their own bytes
    encode to, and what happens at one place reaches only as far as tokens change.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = dict(zip(ranks.values(), ranks))
        joined = {(ranks[t[:i]] << 32 | ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs, self.joined = np.array([*sorted(joined), (2 ** 63 - 1, APART)], np.int64).T.copy()
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.bytes_joined = self._rank(np.repeat(self.single, 256), np.tile(self.single, 256)).reshape(256, 256)
        self.window = lru_cache(WINDOWS)(self.merge)
        self.matches: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> Tokens:
        """The tokens of a piece by definition, joined one pair at a time."""
        ranks, parts = self.ranks, [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        pairs = [(ranks[p], i, p) for i in range(len(parts) - 1) if (p := piece[i:i + 2]) in ranks]
        heapq.heapify(pairs)
        while pairs:
            _, i, joined = heapq.heappop(pairs)
            j = after[i]
            if not parts[i] or j == len(parts) or len(parts[i]) + len(parts[j]) != len(joined):
                continue  # one of the two has changed since
            parts[i], parts[j] = joined, b""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (p := joined + parts[k]) in ranks:
                    heapq.heappush(pairs, (ranks[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + joined) in ranks:
                heapq.heappush(pairs, (ranks[p], h, p))
        return tuple(filter(None, parts))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of what neighbouring ids join to, or APART."""
        pairs = left << 32 | right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], APART)

    def leaves(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces of 1 to LEAF bytes; each step joins one pair of every piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(LEAF) < sizes[:, None]
        data = np.zeros((len(pieces), LEAF), np.uint8)
        data[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        ids = np.where(inside, self.single[data], -1)
        ranks = np.full((len(pieces), LEAF), APART, np.int64)  # of each id and the next
        ranks[:, :-1] = np.where(inside[:, 1:], self.bytes_joined[data[:, :-1], data[:, 1:]], APART)
        places, rows = np.arange(LEAF), np.arange(len(pieces))
        while len(rows):
            best = ranks[rows].argmin(1)
            joined = ranks[rows, best]
            rows, best, joined = (x[joined != APART] for x in (rows, best, joined))
            moved = np.minimum(places + (places > best[:, None]), LEAF - 1)
            own, rank = (np.take_along_axis(x[rows], moved, 1) for x in (ids, ranks))
            own[:, -1], rank[:, -1] = -1, APART
            own[np.arange(len(rows)), best] = joined
            for left in (best - 1, best):
                n = np.flatnonzero(left >= 0)
                at = left[n]
                rank[n, at] = self._rank(own[n, at], own[n, at + 1])  # nothing joins the -1 after the last id
            ids[rows], ranks[rows] = own, rank
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * kept.sum(1).cumsum()).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of two pieces put together, from the tokens of each.

        Encodes a window around the border anew, and widens it until its outer tokens
        come out as they were: then they still suit their neighbours outside.
        """
        a = b = 1
        while True:
            middle = self.window(b"".join(left[-a:] + right[:b]))
            left_stays = a >= len(left) or middle[0] == left[-a]
            right_stays = b >= len(right) or middle[-1] == right[b - 1]
            if left_stays and right_stays:
                return left[:-a] + middle + right[b:]
            a, b = a if left_stays else 2 * a, b if right_stays else 2 * b

    def tree(self, leaves: list[Tokens]) -> Tokens:
        """The tokens of neighbouring leaves, reduced from those of the two halves; the left half is a power of two, so that repeats meet alike."""
        if len(leaves) == 1:
            return leaves[0]
        half = 1 << (len(leaves) - 1).bit_length() - 1
        return self.join(self.tree(leaves[:half]), self.tree(leaves[half:]))

    def learn(self, matches: list[str]) -> None:
        """Encode matches and remember their ids; one that is a token as a whole is that token."""
        pieces = list(map(str.encode, matches))
        long = [i for i, size in enumerate(map(len, pieces)) if size > LEAF]
        cut = [[pieces[i][at:at + LEAF] for at in range(0, len(pieces[i]), LEAF)] for i in long]
        ids = self.leaves([p[:LEAF] for p in pieces] + [leaf for own in cut for leaf in own])
        found = iter(ids[len(pieces):])
        for i, own in zip(long, cut):
            tokens = self.tree([tuple(map(self.tokens.__getitem__, array("i", next(found)))) for _ in own])
            ids[i] = array("i", map(self.ranks.__getitem__, tokens)).tobytes()
        self.matches.update(zip(matches, ids))
        for whole in self.ranks.keys() & set(pieces):
            self.matches[whole.decode()] = array("i", [self.ranks[whole]]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as 32-bit integers. Every new word, and every new match in one, is encoded once."""
        for known in (self.words, self.matches):
            if len(known) > REMEMBERED:
                known.clear()
        # a match never reaches over a space that follows no white space, but begins there
        split = [[text] if CROWDED.search(text) else text.split(" ") for text in texts]
        firsts = [self.pattern.findall(own.pop(0)) for own in split]
        new = list(set().union(*split).difference(self.words))
        parts = [self.pattern.findall(" " + word) for word in new]
        self.learn(list(set().union(*firsts, *parts).difference(self.matches)))
        ids = self.matches.__getitem__
        self.words.update(zip(new, [b"".join(map(ids, own)) for own in parts]))
        return [b"".join(map(ids, first)) + b"".join(map(self.words.__getitem__, own)) for first, own in zip(firsts, split)]


def joined_bytes(ids: list[int], tokens: dict[int, bytes]) -> bytes:
    """The bytes of ids, put together from those of the two halves."""
    if len(ids) <= DECODED:
        return b"".join(map(tokens.__getitem__, ids))
    return joined_bytes(ids[:len(ids) // 2], tokens) + joined_bytes(ids[len(ids) // 2:], tokens)


def read_ranks(file: str) -> dict[bytes, int]:
    """Token ids by token, from a file with a token in base64 and its rank on every line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(file: str) -> Encoder:
    """The worker's encoder for a rank file; it lives as long as the worker, so later tasks find its words."""
    memory = sys.modules.setdefault("corpus_worker_memory", ModuleType("corpus_worker_memory"))
    if file not in memory.__dict__:
        setattr(memory, file, Encoder(read_ranks(file)))
    return getattr(memory, file)


def encode(df: DataFrame, text: str, file: str, column: str = "ids") -> DataFrame:
    """The table with the ids of every whole text in place of the text; a null text is empty.

    Special tokens in a text are ordinary text. Every worker reads the rank file
    from the path given. All other columns stay as they are; `column` must not be one.
    """
    others = [c for c in df.columns if c != text]
    if column in others:
        raise ValueError(f"the table has a column {column} already")
    schema = StructType([*[df.schema[c] for c in others], StructField(column, ArrayType(IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(i, AT_ONCE)
                ids = encoder(file).encode([t or "" for t in part.column(len(others)).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*others, column])

    return df.select(*[F.col(f"`{c}`") for c in [*others, text]]).mapInArrow(run, schema)


def decode(ids: Column, file: str) -> Column:
    """The bytes that ids stand for; null for null."""
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(file).items()}
        for batch in batches:
            yield pa.array([joined_bytes(own.values.tolist(), tokens) if own.is_valid else None for own in batch], pa.binary())

    return run(ids)
