"""Near-duplicate documents by SimHash fingerprints.

Each distinct fingerprint is compared with those that share two of five parts
of its bits, which fingerprints at most three bits apart always do.  The
comparison keeps 64 fingerprints as 64 bit planes, one machine word for each
bit position, and adds up all 64 distances at once with bitwise carry-save
counters; a block is left as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from labourlens.llm.batches import add_columns, written
from labourlens.llm.graph import connected_components

HASH_SEED = 42
#: Two-part keys find all pairs up to this distance when fingerprints have five parts.
MAX_RADIUS = 3
_PARTS = (13, 13, 13, 13, 12)
_LANES = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bits set in over half of the hashes of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    hashes = np.array(
        [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins[: len(words) - last].tolist(), ends[last:].tolist())],
        dtype=">u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint_bits``, a signed 64-bit number."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = np.array([fingerprint(t, shingle_words) for t in batch.column(text).to_pylist()], dtype=np.uint64)
        return [pa.array(values.view(np.int64))]

    return add_columns(docs, compute, StructType([StructField("fingerprint_bits", LongType())]), text)


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """64 words for each block of 64 fingerprints: word ``j`` holds bit ``j`` of them all."""
    padded = np.concatenate([fingerprints, np.zeros(-len(fingerprints) % _LANES, dtype=np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, _LANES, 8), axis=2, bitorder="little")
    planes = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)[:, :, 0]


def lanes_within(planes: np.ndarray, blocks: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each (block, query), a word with a bit for each lane within ``radius`` of the query."""
    result = np.zeros(len(queries), dtype=np.uint64)
    live = np.arange(len(queries))
    counters = np.zeros((radius.bit_length() + 1, len(queries)), dtype=np.uint64)
    limit = 1 << radius.bit_length()
    over = np.zeros(len(queries), dtype=np.uint64)
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    # counters start so that the carry out of the last one means "beyond the radius"
    for bit in range(radius.bit_length()):
        if (limit - 1 - radius) >> bit & 1:
            counters[bit] = every
    for bit in range(64):
        wanted = np.uint64(0) - (queries[live] >> np.uint64(bit) & np.uint64(1))
        carry = planes[blocks[live], bit] ^ wanted
        for counter in counters[:-1]:
            counter ^= carry
            carry &= ~counter
        over |= carry
        if bit % 8 == 7:
            keep = over != every
            live, over, counters = live[keep], over[keep], counters[:, keep]
    result[live] = ~over
    return result


def _smallest_linked(count: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels after links ``a``-``b``: for each item the smallest position in its group."""
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(before, label):
            return label


def link_groups(keys: np.ndarray, fingerprints: np.ndarray, radius: int, pairs: int = 1 << 18) -> np.ndarray:
    """For each fingerprint the position of the first one it is linked to, directly or not.

    ``keys`` is sorted; fingerprints are compared where their keys are equal.
    ``pairs`` bounds how many (block, query) comparisons are held at a time.
    """
    count = len(keys)
    label = np.arange(count)
    planes = bit_planes(fingerprints)
    ends = np.searchsorted(keys, keys, side="right")  # of each key's run
    first = np.arange(count) // _LANES
    blocks = (ends - 1) // _LANES - first + 1
    blocks[ends - np.arange(count) <= 1] = 0  # nothing after it to compare with
    upto = np.cumsum(blocks)
    start = 0
    while start < count:
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + pairs, side="right")))
        query = np.repeat(np.arange(start, stop), blocks[start:stop])
        if len(query):
            offset = np.arange(len(query)) - np.repeat(np.cumsum(blocks[start:stop]) - blocks[start:stop], blocks[start:stop])
            block = first[query] + offset
            near = lanes_within(planes, block, fingerprints[query], radius)
            found = np.flatnonzero(near)
            for some in np.array_split(found, len(found) // 65536 + 1):
                lanes = np.unpackbits(near[some].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                row, lane = np.nonzero(lanes)
                other = block[some][row] * _LANES + lane
                mine = query[some][row]
                real = (other > mine) & (other < count)
                label = _smallest_linked(count, mine[real], other[real], label)
        start = stop
    return label


def near_duplicate_links(fingerprints: DataFrame, radius: int = MAX_RADIUS) -> DataFrame:
    """Links ``(a, b)`` that join all ``(node, fingerprint_bits)`` rows within ``radius`` bits into groups.

    Each key's fingerprints give at most one link each, to the first of their
    group, so that large groups don't give all their pairs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    begins = np.cumsum((0, *_PARTS[:-1])).tolist()
    keys = []
    for i, (a, b) in enumerate(combinations(range(len(_PARTS)), 2)):
        part = lambda k: F.shiftrightunsigned("fingerprint_bits", begins[k]).bitwiseAND((1 << _PARTS[k]) - 1)
        keys.append(F.lit(i) * (1 << 26) + part(a) * (1 << 13) + part(b))
    spark = fingerprints.sparkSession
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = fingerprints.select("node", "fingerprint_bits", F.explode(F.array(*keys)).alias("key"))

    def link(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(groups)
        key, bits, node = (table.column(c).to_numpy() for c in ("key", "fingerprint_bits", "node"))
        order = np.lexsort((node, key))
        key, bits, node = key[order], bits[order].astype(np.int64).view(np.uint64), node[order]
        to = link_groups(key, bits, radius)
        linked = to != np.arange(len(to))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[to[linked]])], names=["a", "b"])

    return keyed.groupBy(F.pmod(F.hash("key"), F.lit(shards)).alias("shard")).applyInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = MAX_RADIUS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id in the group that links join.  Texts
    that are null or have no words share fingerprint zero.  Rows that repeat an
    id are kept and belong together.  Rows without an id are left out.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    marked = written(with_fingerprints(ids, shingle_words).drop("text"), "fingerprints")
    distinct = written(marked.groupBy("fingerprint_bits").agg(F.min("doc_id").alias("node")), "fingerprints")
    links = near_duplicate_links(distinct, radius)
    repeated = marked.groupBy("doc_id").agg(F.min("fingerprint_bits").alias("x"), F.max("fingerprint_bits").alias("y")).where("x <> y")
    same_id = marked.join(repeated.select("doc_id"), "doc_id").join(distinct, "fingerprint_bits")
    links = links.union(same_id.select(F.col("node").alias("a"), F.col("doc_id").alias("b")))
    components = connected_components(links)
    named = distinct.join(components, "node", "left").select(
        "fingerprint_bits", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint_bits").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint_bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
