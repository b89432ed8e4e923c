"""Fill-in-the-middle transformation: texts cut at line ends in three, with the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of a block of text; only the block that a cut falls into is searched.
BLOCK = 1024
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


class Places:
    """Where the lines of a text end, in code points.

    A Fenwick tree over blocks of the UTF-8 text holds how many lines end and how
    many code points begin in them, so a line end is found by one descent and a look
    into one block, however long the text is.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        starts = np.arange(0, len(data), BLOCK)
        marks = np.stack([data == 10, (data & 0xC0) != 0x80])
        counts = np.add.reduceat(marks, starts, 1, np.int64) if len(data) else np.zeros((2, 0), np.int64)
        self.ends, self.points = map(int, counts.sum(1))
        #: the last line may lack a line feed
        self.lines = self.ends + bool(len(data) and data[-1] != 10)
        sums = np.concatenate([np.zeros((2, 1), np.int64), counts.cumsum(1)], 1)
        node = np.arange(1, len(starts) + 1)
        self.tree = (sums[:, node] - sums[:, node - (node & -node)]).T.tolist()

    def after(self, lines: int) -> int:
        """Code points of the first `lines` lines."""
        if lines == 0:
            return 0
        if lines > self.ends:
            return self.points
        block, left, points, step = 0, lines, 0, 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step <= len(self.tree) and self.tree[block + step - 1][0] < left:
                block += step
                left -= self.tree[block - 1][0]
                points += self.tree[block - 1][1]
        own = self.data[block * BLOCK:(block + 1) * BLOCK]
        cut = np.flatnonzero(own == 10)[left - 1] + 1
        return points + int(np.count_nonzero((own[:cut] & 0xC0) != 0x80))


@F.arrow_udf(StructType().add("lines", "long").add("first", "long").add("second", "long"))
def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, one, other in batches:
        found = []
        for text, *draws in zip(texts.cast(pa.large_binary()), one.to_pylist(), other.to_pylist()):
            places = Places(np.frombuffer(text.as_buffer() or b"", np.uint8))
            found.append((places.lines, *map(places.after, sorted(d % (places.lines + 1) for d in draws))))
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["lines", "first", "second"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that the key and the seed decide; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def transform(df: DataFrame, key: str, text: str, seed: int = 0, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """(key, text, n, form, prefix_chars, middle_chars, output) of every row.

    A text of n lines is cut after two line ends that the key draws. `rate` percent
    of the texts are transformed, `suffix_first` percent of those to form spm, with the
    suffix before the prefix, the others to psm. Null texts count as empty. Empty texts,
    and those that hold one of the MARKS, stay as they are: form plain, without lengths.
    """
    one, other, picked, order = draws(F.col(key), seed)
    body = F.coalesce(F.col(text), F.lit(""))
    cut = df.select(F.col(key), body.alias(text), picked.alias("picked"), order.alias("order"), _cuts(body, one, other).alias("cut"))
    plain = (F.col(text) == "") | (F.col("picked") % 100 >= rate)
    for mark in MARKS:
        plain |= F.contains(F.col(text), F.lit(mark))
    form = F.when(plain, "plain").when(F.col("order") % 100 < suffix_first, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle, suffix = F.substring(text, F.lit(1), first), F.substring(text, first + 1, second - first), F.substring(text, second + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", F.col(text))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        key, text, F.col("cut.lines").alias("n"), "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    def between(mark: str, end: str | None) -> Column:
        start = F.locate(mark, output) + len(mark)
        return F.substring(output, start, F.locate(end, output) - start if end else F.length(output))

    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))))
