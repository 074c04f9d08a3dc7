"""Removal of lines that many documents share.

An index tells how many documents have a line and which is the last of them.  It
covers the lines that are repeated often enough and is dealt to shards by the
line's hash.  In each shard a minimal perfect hash gives every line its place in
compact arrays of fingerprints, counts and last documents.  The lines of other
documents find no fingerprint of their own there, so that the index needs no line
text, and no lines are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh3_128_intdigest

from labourlens.llm.batches import add_columns, slices, written

#: White space at the ends of a line that does not count.
_BLANKS = " \t\n\v\f\r"
_WORD = (1 << 64) - 1
#: Lines held in a task before they are summed up.
_MOST_HELD = 1 << 18
#: Lines that a shard is meant to have.
_SHARD_LINES = 1 << 18
_INDEX = "shard long, levels binary, bits binary, fingerprints binary, counts binary, last binary"


def _mixed(low: np.ndarray, high: np.ndarray, level: int) -> np.ndarray:
    """64 well-mixed bits of 128-bit hashes, other ones on each level."""
    value = low + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & _WORD)
    for other in (high, np.uint64(0)):
        value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9) ^ other
        value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


class PerfectHash:
    """Numbers ``n`` distinct hashes from 0 to ``n - 1``, in about three bits for each.

    A hash that meets no other on a level sets its bit there; the others go on to
    the next, smaller level.  A hash's number is the number of set bits before its
    own.
    """

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray) -> PerfectHash:
        levels, bits = [], []
        while len(low):
            size = -(-3 * len(low) // 128) * 64
            at = (_mixed(low, high, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            bits.append(np.packbits(alone, bitorder="little").view("<u8"))
            levels.append(size)
            rest = ~alone[at]
            low, high = low[rest], high[rest]
        return cls(np.array(levels, dtype=np.int64), np.concatenate(bits) if bits else np.zeros(0, dtype="<u8"))

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 or any number for one that was not there at the start."""
        found, left, start = np.full(len(low), -1), np.arange(len(low)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = (_mixed(low[left], high[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = word & (np.uint64(1) << bit) - np.uint64(1)
            found[left[hit]] = (self.before[at >> 6] + np.bitwise_count(below))[hit]
            left, start = left[~hit], start + size
        return found


def line_hashes(text: str, least_chars: int) -> list[int]:
    """For each line a 128-bit hash, without blanks at the ends and ASCII capitals; 0 for a shorter line."""
    keys = [line.strip(_BLANKS) for line in text.split("\n")]
    return [xxh3_128_intdigest(k.encode("utf-8", "surrogatepass").lower()) if len(k) >= least_chars else 0 for k in keys]


def held_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``(block, low, high, docs)``: the hashes of distinct lines, with the documents of a block that have them.

    A block is a part of what one task reads.  A line that half of all documents
    have is thus one row for each block.
    """
    schema = "block long, low long, high long, docs array<long>"

    def summed(block: int, hashes: list[int], owners: list[int]) -> pa.RecordBatch:
        raw = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), dtype="<i8").reshape(-1, 2)
        order = np.lexsort((raw[:, 1], raw[:, 0]))
        raw, owner = raw[order], np.array(owners, dtype=np.int64)[order]
        first = np.flatnonzero(np.concatenate([[True], (raw[1:] != raw[:-1]).any(axis=1)]))
        edges = np.append(first, len(raw)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(owner))
        low, high = (pa.array(np.ascontiguousarray(raw[first, k])) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(first), block)), low, high, lists], names=["block", "low", "high", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, hashes, owners = TaskContext.get().partitionId() << 32, [], []
        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    own = set(line_hashes(text, least_chars)) - {0}
                    hashes.extend(own)
                    owners.extend([doc_id] * len(own))
                    if len(hashes) >= _MOST_HELD:
                        yield summed(block, hashes, owners)
                        block, hashes, owners = block + 1, [], []
        if hashes:
            yield summed(block, hashes, owners)

    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(run, schema)


def index_lines(held: DataFrame, least_docs: int, shards: int) -> DataFrame:
    """The sharded index of lines that at least ``least_docs`` documents have."""
    lines = held.groupBy("low", "high").agg(F.sum(F.size("docs")).alias("count"), F.max(F.array_max("docs")).alias("last"))
    lines = lines.where(F.col("count") >= least_docs).withColumn("shard", F.pmod("low", F.lit(shards)))

    def build(lines: pa.Table) -> pa.Table:
        low, high = (lines.column(c).to_numpy().view(np.uint64) for c in ("low", "high"))
        places = PerfectHash.build(low, high)
        order = np.argsort(places.find(low, high))
        arrays = {
            "levels": places.levels,
            "bits": places.words,
            "fingerprints": high[order],
            "counts": np.minimum(lines.column("count").to_numpy()[order], (1 << 32) - 1).astype(np.uint32),
            "last": lines.column("last").to_numpy()[order],
        }
        return pa.table({"shard": lines.column("shard")[:1]} | {name: [a.tobytes()] for name, a in arrays.items()})

    return lines.groupBy("shard").applyInArrow(build, _INDEX)


def find_lines(held: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``(block, low, high, last)`` for the rows of ``held`` whose line is in the index."""

    def probe(index: pa.Table, lines: pa.Table) -> pa.Table:
        if not index.num_rows:
            return lines.slice(0, 0).select(["block", "low", "high"]).append_column("last", pa.array([], pa.int64()))
        read = lambda name, kind: np.frombuffer(index.column(name)[0].as_py(), dtype=kind)
        low, high = (lines.column(c).to_numpy().view(np.uint64) for c in ("low", "high"))
        at = PerfectHash(read("levels", np.int64), read("bits", "<u8")).find(low, high)
        known = np.flatnonzero((at >= 0) & (read("fingerprints", np.uint64)[at] == high))
        rows = lines.select(["block", "low", "high"]).take(pa.array(known))
        return rows.append_column("last", pa.array(read("last", np.int64)[at[known]]))

    asked = held.select(F.pmod("low", F.lit(shards)).alias("shard"), "block", "low", "high")
    return index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(probe, "block long, low long, high long, last long")


def remove_shared_lines(
    docs: DataFrame, least_chars: int = 20, least_docs: int = 3, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, text)`` for each row of ``docs``, without lines that many rows share.

    Lines are the same if they differ only in ASCII capitals and in blanks at their
    ends.  A line of at least ``least_chars`` characters that ``least_docs`` rows
    have stays only in rows with the largest id among them, there as often as it
    is.  A null text is one empty line.  Rows without an id keep their lines and do
    not count; each row that repeats an id counts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    held = written(held_lines(rows, least_chars), "lines")
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), held.count() // _SHARD_LINES)
    found = find_lines(held, index_lines(held, least_docs, shards), shards)
    gone = held.join(found, ["block", "low", "high"]).select("low", "last", F.explode("docs").alias("doc_id")).where("doc_id <> last")
    gone = written(gone.groupBy("doc_id").agg(F.collect_set("low").alias("gone")), "lines")

    def drop(batch: pa.RecordBatch) -> list[pa.Array]:
        total, dropped, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column("gone").to_pylist()):
            total.append(text.count("\n") + 1)
            if gone:
                unwanted = {low & _WORD for low in gone}
                lines = zip(text.split("\n"), line_hashes(text, least_chars))
                left = [line for line, key in lines if not key or key & _WORD not in unwanted]
                dropped.append(total[-1] - len(left))
                text = "\n".join(left)
            else:
                dropped.append(0)
            kept.append(text)
        return [pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]

    # One row for each document that loses a line: this side grows with the corpus and is never broadcast.
    gone = gone.hint("merge")
    fields = [StructField("n_lines", LongType()), StructField("n_dropped", LongType()), StructField("text", StringType())]
    return add_columns(rows.join(gone, "doc_id", "left"), drop, StructType(fields)).drop("gone")
