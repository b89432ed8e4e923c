"""Token ids of whole texts, by a tokenizer file that every worker loads once."""

from __future__ import annotations

import os
import sys
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose ids a worker keeps at hand, and as many again that it met before those; bounds its memory.
REMEMBERED = 400_000
#: Bytes of text that are split together, and texts whose ids are put together at once.
TOGETHER, AT_ONCE = 16 << 20, 512
#: Marks the first word of a text, which has no space before it.
FIRST = "\0"
#: Marks that both kinds of tokenizer split from the letter before them.
MARKS = "!#$%&*,.:;?|"


class Encoder:
    """Encodes every distinct word of many texts once, and remembers the words.

    Made for tokenizers that never join characters across a space that separates
    two words, nor a letter and a mark after it, as byte-level and word-end BPE do:
    the ids of a text are those of its words, each with the space before it. A text
    in which several white spaces meet is encoded in one go. Special tokens in a
    text are ordinary text.
    """

    def __init__(self, file: str, remembered: int = REMEMBERED) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _bytes(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[list[bytes], list[int]]:
        """The ids of distinct words, and the places of those that can't be encoded apart from their neighbours."""
        if len(self.known) > self.remembered:
            self.known, self.older = {FIRST: b""}, self.known
        ids = list(map(self.known.get, words))
        new = [i for i, found in enumerate(ids) if found is None]
        apart, ask = [], []
        for i, found in zip(new, map(self.older.get, [words[i] for i in new])):
            word = words[i]
            if found is not None:
                ids[i] = self.known[word] = found
            elif not (bare := word[1:] if word[:1] == FIRST else word) or bare[0].isspace() or bare[-1].isspace():
                ids[i] = b""
                if word != FIRST:
                    apart.append(i)
            else:
                ask.append(i)
        for i, found in zip(ask, self._bytes([words[i][1:] if words[i][0] == FIRST else " " + words[i] for i in ask])):
            ids[i] = self.known[words[i]] = found
        return ids, apart

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Of each text its ids and then `end_id`, as unsigned 32-bit integers; a null text is empty."""
        texts = pc.fill_null(texts, "")
        sizes = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
        at = 0
        while at < len(texts):
            until = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + TOGETHER, "right")))
            yield from self._encode(texts.slice(at, until - at), end_id)
            at = until

    def _encode(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.binary_join_element_wise(FIRST, texts, ""), " ")
        bounds = np.asarray(split.offsets) - split.offsets[0].as_py()
        found = split.flatten().dictionary_encode()
        halves = pa.chunked_array(_halves(found.dictionary)).combine_chunks().dictionary_encode()
        ids, apart = self._words(halves.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(ids), np.uint32)
        words = np.asarray(halves.indices).reshape(2, -1).T[np.asarray(found.indices)]  # stem and marks of every word
        odd = np.zeros(len(ids) + 1, bool)
        odd[apart] = True
        whole = np.add.reduceat(odd[words[:, 0]], bounds[:-1]) > 0
        whole |= np.asarray(pc.match_substring(texts, FIRST), dtype=bool)
        for i in range(0, len(texts), AT_ONCE):
            cuts = bounds[i:i + AT_ONCE + 1]
            own = words[cuts[0]:cuts[-1]].ravel()
            size = sizes[own]
            ends = np.concatenate(([0], np.cumsum(size)))
            together = flat[np.repeat(starts[own] - ends[:-1], size) + np.arange(ends[-1])]
            last = ends[2 * (cuts - cuts[0])]
            together = np.insert(together, last[1:], np.uint32(end_id))
            last += np.arange(len(last))
            for j, (a, b) in enumerate(zip(last[:-1].tolist(), last[1:].tolist()), i):
                yield np.frombuffer(self._bytes([texts[j].as_py()])[0] + array("I", [end_id]).tobytes(), np.uint32) if whole[j] else together[a:b]


def _halves(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Words without the marks after their last letter, and those marks, as if they began a text."""
    stems = pc.utf8_rtrim(words, characters=MARKS)
    stems = pc.if_else(pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)), stems, words)
    kept, size = (np.asarray(pc.binary_length(x), dtype=np.int64) for x in (stems, words))
    ends, rest = np.cumsum(size), size - kept
    bounds = np.concatenate(([0], np.cumsum(rest)))
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset]
    at = np.repeat(offsets + ends - rest - bounds[:-1], rest) + np.arange(bounds[-1])
    marks = np.frombuffer(words.buffers()[2] or b"", np.uint8)[at]
    marks = pa.StringArray.from_buffers(len(words), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(marks))
    return stems, pc.binary_join_element_wise(FIRST, marks, "")


def encoder(file: str, remembered: int = REMEMBERED) -> Encoder:
    """The worker's encoder for a file; it lives as long as the worker, so later tasks find its words."""
    memory = sys.modules.setdefault("corpus_worker_memory", ModuleType("corpus_worker_memory"))
    if file not in memory.__dict__:
        setattr(memory, file, Encoder(file, remembered))
    return getattr(memory, file)
