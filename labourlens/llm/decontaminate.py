"""Benchmark decontamination: find the words of documents that repeat benchmark passages.

A passage is a window of consecutive words of a benchmark item.  A document
can hold a window only if it holds the window's rarest word, so a set join on
whole containment needs a prefix of one word: windows are indexed by the word
that is rarest over all documents, each occurrence of such a word proposes one
position for each window, positions where the window would not fit are
dropped, and the rest is compared word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from labourlens.llm.batches import add_columns

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
Window = tuple[bytes, ...]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _windows(text: str | None, size: int) -> set[Window]:
    """All runs of ``size`` words; of a shorter text its only run of all words."""
    found = words(text)
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def _word_counts(docs: DataFrame, text: str, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        known = sent.value.__contains__
        for batch in batches:
            for value in batch.column(0):
                counts.update(filter(known, words(value.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counted.collect()}


def _blocks(items: Iterator[Row], most: int) -> Iterator[list[tuple[str, str]]]:
    """Items in blocks of about ``most`` characters."""
    block: list[tuple[str, str]] = []
    held = 0
    for item_id, text in items:
        block.append((item_id, text))
        held += len(text)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


def _match(found: list[bytes], index: dict[bytes, dict[tuple[int, int], dict[Window, list[str]]]]) -> tuple[list[int], set[str]]:
    """Starts and ends of the runs of hit words, and the items that hit them."""
    hits: set[tuple[int, int]] = set()
    items: set[str] = set()
    for at in np.flatnonzero(np.fromiter(map(index.__contains__, found), bool, len(found))).tolist():
        for (offset, size), windows in index[found[at]].items():
            start = at - offset
            if start < 0 or start + size > len(found):
                continue
            owners = windows.get(tuple(found[start : start + size]))
            if owners:
                hits.add((start, start + size))
                items.update(owners)
    return [edge for span in sorted(hits) for edge in span], items


def _count_covered(edges: list[int]) -> int:
    """Words covered by spans given as start, end, start, end …"""
    covered = reached = 0
    for start, end in sorted(zip(edges[::2], edges[1::2])):
        covered += max(0, end - max(start, reached))
        reached = max(reached, end)
    return covered


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_chars: int = 8 << 20,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items`` (sorted ids as strings).

    Items of fewer than ``window`` words count as one window of all their
    words.  The benchmark is read in blocks of ``block_chars``, so what is sent
    to the tasks at a time is bounded; each block passes over all documents.
    Null and empty texts have no words.  Items without text or id are ignored;
    items that repeat an id count once.
    """
    spark = docs.sparkSession
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(item_text)).dropna().toLocalIterator()
    working = StructType(
        [
            StructField("n_words", LongType()),
            StructField("n_hit", LongType()),
            StructField("items", ArrayType(StringType())),
            StructField("hit_spans", ArrayType(LongType())),
        ]
    )
    marked = docs
    blocks = 0
    for block in _blocks(rows, block_chars):
        owners: dict[Window, list[str]] = {}
        for name, value in block:
            for found in _windows(value, window):
                owners.setdefault(found, []).append(name)
        counts = _word_counts(docs, text, {w for found in owners for w in found})
        index: dict[bytes, dict[tuple[int, int], dict[Window, list[str]]]] = {}
        for found, names in owners.items():
            rarest = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), found[i]))
            if counts.get(found[rarest]):
                index.setdefault(found[rarest], {}).setdefault((rarest, len(found)), {})[found] = names
        marked = _mark(marked, spark.sparkContext.broadcast(index), working, text, blocks > 0)
        blocks += 1
    if not blocks:
        marked = _mark(marked, spark.sparkContext.broadcast({}), working, text, False)
    return marked.drop("hit_spans")


def _mark(docs: DataFrame, sent, working: StructType, text: str, again: bool) -> DataFrame:
    """``docs`` with the spans and items of one block of the benchmark, besides those of earlier blocks."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, spans, items = [], [], []
        for row, value in enumerate(batch.column(text)):
            found = words(value.as_py())
            edges, names = _match(found, sent.value)
            if again:
                edges += batch.column("hit_spans")[row].as_py()
                names.update(batch.column("items")[row].as_py())
            counts.append(len(found))
            spans.append(edges)
            items.append(sorted(names))
        return [
            pa.array(counts, pa.int64()),
            pa.array([_count_covered(s) for s in spans], pa.int64()),
            pa.array(items, pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.int64())),
        ]

    return add_columns(docs, compute, working, text)
