"""Binary token files with a minimal perfect hash index for keyed access.

A store is a set of files and a manifest. A file holds its documents in key order:
a line of JSON (`documents`, `width` and the sections' names, types and lengths),
then the sections as raw little-endian arrays:

  keys    document keys, in order
  starts  place of each document's first id in the file, and the end
  bits    the hash index: which places of its levels are taken
  levels  size of every level
  slots   by index number, the document
  prints  by index number, a fingerprint of its key
  ids     the token ids of all documents, 2 bytes each where the vocabulary allows it, else 4
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberwall.llm.tokens import encoder
from emberwall.sources.tables import run_dir, stored

#: Ids after which a task begins another file.
FILE_IDS = 32 << 20
MANIFEST = "file string, documents long, tokens long, first_key long"
#: Stands for a missing key.
NO_KEY = -(1 << 63)


def _mix(keys: np.ndarray, salt: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _prints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, -1) >> np.uint64(32)).astype("<u4")


class KeyIndex:
    """Minimal perfect hash over distinct keys: numbers them 0 to n - 1 in about 3 bits each.

    Each level is a row of places, two for every key still without one; keys alone
    on their place keep it, the others go on to the next level. A key's number is
    how many places are taken before its own. A lookup takes two levels on average.
    """

    def __init__(self, bits: np.ndarray, levels: np.ndarray) -> None:
        self.bits, self.levels = bits, levels
        self.firsts = np.concatenate(([0], np.cumsum(levels)))
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> "KeyIndex":
        rows, levels, left = [], [], keys
        while len(left):
            size = 2 * len(left)
            place = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            rows.append(alone)
            levels.append(size)
            left = left[~alone[place]]
        return cls(np.concatenate(rows) if rows else np.zeros(0, bool), np.array(levels, np.int64))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; a key that isn't in the index gets -1 or any number."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.levels.tolist()):
            place = self.firsts[level] + (_mix(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            out[left[hit]] = self.before[place[hit]]
            left = left[~hit]
        return out


def pack_file(keys: np.ndarray, documents: list[np.ndarray], width: int) -> bytes:
    """One file of documents (their ids) in the order given."""
    distinct, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(distinct)
    number = index.number(distinct)
    slots, prints = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<u4")
    slots[number], prints[number] = first, _prints(distinct)
    starts = np.concatenate(([0], np.cumsum(list(map(len, documents))))).astype("<i8")
    ids = np.concatenate([d.astype(f"<u{width}") for d in documents]) if documents else np.zeros(0, "<u2")
    sections = {"keys": keys.astype("<i8"), "starts": starts, "bits": np.packbits(index.bits), "levels": index.levels.astype("<i8"),
                "slots": slots, "prints": prints}
    head = {"documents": len(keys), "width": width, "sections": [(name, x.dtype.str, len(x)) for name, x in sections.items()]}
    return b"".join([json.dumps(head).encode(), b"\n", *(x.tobytes() for x in [*sections.values(), ids])])


class TokenFile:
    """Keyed access to one file: the index is read once, then each document by a seek to its ids."""

    def __init__(self, path: str) -> None:
        files, name = pa.fs.FileSystem.from_uri(path)
        self.source = files.open_input_file(name)
        line = b""
        while not line.endswith(b"\n"):
            line += self.source.read(4096)
            line = line[: line.index(b"\n") + 1] if b"\n" in line else line
        self.source.seek(len(line))
        head = json.loads(line)
        self.parts = {name: np.frombuffer(self.source.read(np.dtype(kind).itemsize * n), kind) for name, kind, n in head["sections"]}
        self.first, self.width = self.source.tell(), head["width"]
        levels = self.parts["levels"]
        self.index = KeyIndex(np.unpackbits(self.parts["bits"], count=int(levels.sum())).astype(bool), levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's document in the file, the first of equal keys; -1 where its fingerprint isn't there."""
        number = self.index.number(keys)
        known = (number >= 0) & (self.parts["prints"][number] == _prints(keys)) if len(self.parts["prints"]) else np.zeros(len(keys), bool)
        return np.where(known, self.parts["slots"].astype(np.int64)[number] if len(self.parts["slots"]) else 0, -1)

    def ids(self, document: int) -> bytes:
        """The document's ids as little-endian unsigned 32-bit integers."""
        a, b = self.parts["starts"][document:document + 2].tolist()
        self.source.seek(self.first + a * self.width)
        raw = self.source.read((b - a) * self.width)
        return raw if self.width == 4 else np.frombuffer(raw, "<u2").astype("<u4").tobytes()


def write_store(spark: SparkSession, df: DataFrame, key: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode whole texts, end each with `end_id`, write them in key order, and return the manifest.

    Files go under the shared folder, which needs a file system that pyarrow
    opens. A task writes each of its files under a new name and reports it when
    done, so files of a lost or repeated task are in no manifest. Null texts count
    as empty; rows without a key are stored under the smallest long, and read back as null.
    """
    folder = run_dir(spark, "token_store")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, path = fs.FileSystem.from_uri(folder)
        keys, documents, size = [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal keys, documents, size
            name, own = f"tokens-{uuid.uuid4().hex}.bin", np.array(keys, np.int64)
            files.create_dir(path, recursive=True)
            width = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
            with files.open_output_stream(f"{path}/{name}") as out:
                out.write(pack_file(own, documents, width))
            row = pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "documents": [len(own)], "tokens": [size], "first_key": [int(own[0])]})
            keys, documents, size = [], [], 0
            return row

        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1), end_id)):
                keys.append(own)
                documents.append(ids)
                size += len(ids)
                if size >= FILE_IDS:
                    yield close()
        if documents:
            yield close()

    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    return stored(spark, rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(write, MANIFEST), "token_manifest")


def read_store(manifest: DataFrame) -> DataFrame:
    """Every document of a store: key, start (ids of all documents before it), n_tokens and ids (little-endian, 32 bits).

    Each document is fetched by its key through the file's index. Of documents with
    equal keys the index knows the first; the others are read by their place.
    """
    before = F.sum("tokens").over(Window.orderBy("first_key", "file").rowsBetween(Window.unboundedPreceding, -1))  # a row per file
    placed = manifest.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                keys, starts = file.parts["keys"], file.parts["starts"]
                found, again = file.find(keys), np.concatenate(([False], keys[1:] == keys[:-1]))
                found = np.where(again, np.arange(len(keys)), found)
                for i in range(0, len(keys), 1024):
                    part = found[i:i + 1024]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[i:i + 1024]), pa.array(start + starts[part]), pa.array(starts[part + 1] - starts[part]),
                        pa.array([file.ids(d) for d in part.tolist()], pa.binary())], names=["key", "start", "n_tokens", "ids"])

    # a given number of tasks, or Spark would join these few rows into one
    spread = placed.repartitionByRange(max(1, manifest.count()), "start")
    documents = spread.mapInArrow(read, "key long, start long, n_tokens long, ids binary")
    return documents.withColumn("key", F.nullif("key", F.lit(NO_KEY)))
