"""Remove passages that repeat across documents, found in suffix arrays.

Matches of at least ``length`` bytes are wanted.  Every window of that length
has an anchor: its sixteen bytes with the smallest hash.  Equal windows have
equal anchors, so only spans of text around anchors that occur in several
documents can repeat, and all spans of an anchor meet in one shard.  There the
suffixes of distinct spans are sorted.  Those that agree in their first
``length`` bytes stand next to each other, so that all occurrences of a string
and the smallest document that has it are known.

Documents are dealt to blocks.  A block tells each shard once what it holds,
however often it repeats there, and learns which stretches also occur in a
document with a smaller id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANCHOR = 16
_NO_ID = np.iinfo(np.int64).max
_BYTE_HASH = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
_CHUNK = 1 << 17
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def _anchor_order(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the sixteen bytes from each position on."""
    value, factor = _BYTE_HASH[data], 0x01000193
    for step in (1, 2, 4, 8):
        value = value[:-step] * np.uint32(factor) + value[step:]
        factor = factor * factor % 2**32
    value ^= value >> np.uint32(15)
    value *= np.uint32(0x85EBCA6B)
    return value ^ (value >> np.uint32(13))


def _spans(data: np.ndarray, length: int, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, first window and last window of each span of the texts in ``data``."""
    width = length - _ANCHOR + 1
    order = _anchor_order(data)
    if len(order) < width:
        return (np.zeros(0, dtype=np.int64),) * 3
    least = order.astype(np.uint64) << _HALF | np.arange(len(order), dtype=np.uint64)
    covered = 1
    while covered * 2 <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    if covered < width:
        least = np.minimum(least[: -(width - covered)], least[width - covered :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = sizes >= length
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, begins[long] + sizes[long] - length + 1, -1)
    inside = np.cumsum(inside[: len(anchor)], dtype=np.int8).astype(bool)
    change = np.ones(len(anchor), dtype=bool)
    change[1:] = (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    change[begins[begins < len(anchor)]] = True
    first = np.flatnonzero(change & inside)
    stop = np.ones(len(anchor), dtype=bool)
    stop[:-1] = change[1:] | ~inside[1:]
    return anchor[first], first, np.flatnonzero(stop & inside)


def _mix(value: np.ndarray, word: np.ndarray) -> np.ndarray:
    value = (value ^ word) * _M1
    value = (value ^ (value >> _HALF)) * _M2
    return value ^ (value >> np.uint64(29))


@dataclass
class Block:
    """The texts of a block, joined, and their spans: anchor and text hashes, place and document."""

    data: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    texts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    owner: np.ndarray


def read_block(docs: pa.Table, length: int) -> Block:
    raw = [t.encode("utf-8", "surrogatepass") if t else b"" for t in docs.column("text").to_pylist()]
    ids = docs.column("doc_id").fill_null(_NO_ID).to_numpy()
    sizes = np.array([len(t) for t in raw], dtype=np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join([*raw, bytes(8)]), dtype=np.uint8)
    found, row = [], 0
    while row < len(raw):  # some texts at a time, so that they stay in the processor's cache
        after = max(row + 1, int(np.searchsorted(begins, begins[row] + _CHUNK)))
        start, stop = begins[row], begins[after - 1] + sizes[after - 1]
        spans = _spans(data[start:stop], length, begins[row:after] - start, sizes[row:after]) if stop - start >= length else ()
        if spans:
            found.append(np.stack(spans) + start)
        row = after
    anchor, begin, last = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
    end = last + length
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    anchors = _mix(_mix(np.zeros(len(anchor), dtype=np.uint64), words[anchor]), words[anchor + 8])
    texts = (end - begin).astype(np.uint64)
    for step in range(0, 2 * length - _ANCHOR, 8):
        texts = _mix(texts, words[np.minimum(begin + step, end - 8)])
    owner = np.searchsorted(begins + sizes, begin, side="right")
    return Block(data, ids, sizes, anchors, texts, begin, end, owner)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """First positions of runs in which all sorted ``keys`` stay equal."""
    change = np.ones(len(keys[0]), dtype=bool)
    change[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(change)


def _gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` one after the other."""
    return data[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]


def _by_shard(shard: np.ndarray, shards: int) -> list[slice]:
    edges = np.searchsorted(shard, np.arange(shards + 1))
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _held(block: Block, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct anchors of a block by shard, and whether several of its documents have them."""
    shard = (block.anchors % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((block.owner, block.anchors, shard))
    anchors, owner = block.anchors[order], block.owner[order]
    first = _runs(anchors)
    last = np.append(first[1:], len(anchors)) - 1 if len(first) else first
    return shard[order][first], anchors[first], owner[first] != owner[last]


def repeated_stretches(
    data: np.ndarray, begin: np.ndarray, size: np.ndarray, smallest: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the texts at ``begin`` with ``size``, and the smallest document that has each.

    The suffixes are sorted by their first ``length`` bytes.  Neighbours that agree
    there are the occurrences of one string, whose smallest document is the least of
    ``smallest`` among their texts.  Strings that follow one another in a text and
    have the same smallest document are one stretch.  Returns the stretches in the
    order of the texts: text, start, end and smallest document.
    """
    windows = size - length + 1
    text = np.repeat(np.arange(len(begin)), windows)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    suffix = np.ndarray((len(data) - length + 1,), dtype=f"S{length}", buffer=data, strides=(1,))[begin[text] + offset]
    order = np.argsort(suffix, kind="stable")
    suffix = suffix[order]
    first = np.flatnonzero(np.concatenate([[True], suffix[1:] != suffix[:-1]]))
    least = np.empty(len(text), dtype=np.int64)
    least[order] = np.repeat(np.minimum.reduceat(smallest[text[order]], first), np.diff(np.append(first, len(order))))
    start = _runs(text, least)
    stop = np.append(start[1:], len(text)) - 1
    return text[start], offset[start], offset[stop] + length, least[start]


def _earlier_text(rows: pa.Table, length: int, most_suffixes: int = 1 << 18) -> list[tuple[np.ndarray, ...]]:
    """For each block's spans: stretches that repeat, as (text hash, start, end, smallest document)."""
    column = lambda name, kind: [np.frombuffer(x, dtype=kind) for x in rows.column(name).to_pylist()]
    anchors, texts = np.concatenate(column("anchors", np.uint64)), column("texts", np.uint64)
    source = np.repeat(np.arange(rows.num_rows), [len(t) for t in texts])
    texts, size = np.concatenate(texts), np.concatenate(column("sizes", np.uint16)).astype(np.int64)
    low, high = np.concatenate(column("low", np.int64)), np.concatenate(column("high", np.int64))
    data = np.frombuffer(b"".join(zstandard.decompress(x) if x else b"" for x in rows.column("data").to_pylist()), dtype=np.uint8)
    begin = np.cumsum(size) - size
    order = np.lexsort((texts, anchors))
    first = _runs(anchors[order], texts[order])  # of each distinct span
    span = np.empty(len(order), dtype=np.int64)
    span[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    smallest = np.minimum.reduceat(low[order], first)
    largest = np.maximum.reduceat(high[order], first)
    one = order[first]
    group = _runs(anchors[one])
    members = np.diff(np.append(group, len(one)))
    alone = group[members == 1]  # the only text around its anchor repeats whole or not at all
    found = [(alone, np.zeros(len(alone), dtype=np.int64), size[one][alone], smallest[alone])]
    mixed = np.flatnonzero(np.repeat(members > 1, members))  # spans that share an anchor but differ
    edges = _runs(anchors[one][mixed]) if len(mixed) else np.zeros(0, dtype=np.int64)
    suffixes = np.concatenate([[0], np.cumsum(size[one][mixed] - length + 1)])
    at = 0
    while at < len(mixed):  # anchors have no windows in common, so some are sorted at a time
        stop = int(np.searchsorted(suffixes, suffixes[at] + most_suffixes))
        later = edges[edges > max(at, stop - 1)]
        stop = int(later[0]) if len(later) else len(mixed)
        some = mixed[at:stop]
        text, start, end, least = repeated_stretches(data, begin[one][some], size[one][some], smallest[some], length)
        found.append((some[text], start, end, least))
        at = stop
    which, start, end, least = (np.concatenate(x) for x in zip(*found))
    useful = largest[which] > least
    which, start, end, least = which[useful], start[useful], end[useful], least[useful]
    by_span = np.argsort(which, kind="stable")
    which, start, end, least = which[by_span], start[by_span], end[by_span], least[by_span]
    pieces = np.searchsorted(which, np.arange(len(first) + 1))
    answers = []
    for row in range(rows.num_rows):
        mine = np.flatnonzero(source == row) if rows.num_rows < 8 else np.arange(*np.searchsorted(source, [row, row + 1]))
        count = pieces[span[mine] + 1] - pieces[span[mine]]
        piece = _gather(np.arange(len(which)), pieces[span[mine]], count)
        above = np.repeat(high[mine], count) > least[piece]
        key = np.repeat(_mix(anchors[mine], texts[mine]), count)
        answers.append((key[above], start[piece][above].astype(np.uint16), end[piece][above].astype(np.uint16), least[piece][above]))
    return answers


def remove_repeats(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for each row of ``docs``.

    Removes every byte inside a string of ``length`` bytes that also starts in a
    document with a smaller id, and keeps the rest as binary ``kept``.  Strings
    are judged on the whole UTF-8 input.  Null texts are empty.  Rows with the
    same id leave each other alone; rows without an id come after all others.
    """
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be at least {2 * _ANCHOR}")
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(2 * shards)).cast("int")).repartition(shards, "block")

    def tell_anchors(docs: pa.Table) -> pa.Table:
        shard, anchors, several = _held(read_block(docs, length), shards)
        parts = _by_shard(shard, shards)
        return pa.table(
            {
                "block": pa.array([docs.column("block")[0].as_py()] * shards, pa.int32()),
                "shard": pa.array(range(shards), pa.int32()),
                "anchors": [anchors[p].tobytes() for p in parts],
                "several": [np.packbits(several[p]).tobytes() for p in parts],
            }
        )

    def find_shared(rows: pa.Table) -> pa.Table:
        held = [np.frombuffer(x, dtype=np.uint64) for x in rows.column("anchors").to_pylist()]
        several = [np.unpackbits(np.frombuffer(x, dtype=np.uint8), count=len(h)) for x, h in zip(rows.column("several").to_pylist(), held)]
        _, place, count = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        shared = (count > 1) | (np.bincount(place, np.concatenate(several), minlength=len(count)) > 0)
        parts = np.split(shared[place], np.cumsum([len(h) for h in held])[:-1])
        return pa.table({"block": rows.column("block"), "shard": rows.column("shard"), "shared": [np.packbits(p).tobytes() for p in parts]})

    def tell_spans(docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = read_block(docs, length)
        shard, anchors, _ = _held(block, shards)
        reply = dict(zip(replies.column("shard").to_pylist(), replies.column("shared").to_pylist()))
        parts = _by_shard(shard, shards)
        bits = [np.unpackbits(np.frombuffer(reply[k], dtype=np.uint8), count=p.stop - p.start) for k, p in enumerate(parts)]
        shared = np.sort(anchors[np.concatenate(bits).astype(bool)])
        at = np.searchsorted(shared, block.anchors)
        use = np.flatnonzero(shared[np.minimum(at, len(shared) - 1)] == block.anchors) if len(shared) else at[:0]
        shard = (block.anchors[use] % np.uint64(shards)).astype(np.int32)
        order = use[np.lexsort((block.texts[use], block.anchors[use], shard))]
        first = _runs(block.anchors[order], block.texts[order])
        owner = block.ids[block.owner[order]]
        one = order[first]
        low = np.minimum.reduceat(owner, first) if len(first) else owner
        high = np.maximum.reduceat(owner, first) if len(first) else owner
        size = block.end[one] - block.begin[one]
        parts = _by_shard((block.anchors[one] % np.uint64(shards)).astype(np.int32), shards)
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.table(
            {
                "block": pa.array([docs.column("block")[0].as_py()] * shards, pa.int32()),
                "shard": pa.array(range(shards), pa.int32()),
                "anchors": [block.anchors[one][p].tobytes() for p in parts],
                "texts": [block.texts[one][p].tobytes() for p in parts],
                "sizes": [size[p].astype(np.uint16).tobytes() for p in parts],
                "low": [low[p].tobytes() for p in parts],
                "high": [high[p].tobytes() for p in parts],
                "data": [pack(_gather(block.data, block.begin[one][p], size[p]).tobytes()) for p in parts],
            }
        )

    def find_earlier(rows: pa.Table) -> pa.Table:
        if not any(rows.column("anchors").to_pylist()):
            answers = [(np.zeros(0),) * 4] * rows.num_rows
        else:
            answers = _earlier_text(rows, length)
        columns = {n: [a[k].tobytes() for a in answers] for k, n in enumerate(("span", "start", "end", "least"))}
        return pa.table({"block": rows.column("block"), **columns})

    def remove(docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = read_block(docs, length)
        column = lambda name, kind: np.concatenate([np.frombuffer(x, dtype=kind) for x in replies.column(name).to_pylist()])
        span, start, end, least = column("span", np.uint64), column("start", np.uint16), column("end", np.uint16), column("least", np.int64)
        order = np.argsort(span, kind="stable")
        span, start, end, least = span[order], start[order], end[order], least[order]
        own = _mix(block.anchors, block.texts)
        low, high = np.searchsorted(span, own), np.searchsorted(span, own, side="right")
        place = np.repeat(np.arange(len(own)), high - low)
        piece = _gather(np.arange(len(span)), low, high - low)
        earlier = least[piece] < block.ids[block.owner[place]]
        place, piece = place[earlier], piece[earlier]
        edges = np.bincount(block.begin[place] + start[piece], minlength=len(block.data) + 1)
        edges -= np.bincount(block.begin[place] + end[piece], minlength=len(block.data) + 1)
        gone = np.cumsum(edges[:-1]) > 0
        removed, spans, kept, at = [], [], [], 0
        for size in block.sizes.tolist():
            mine = gone[at : at + size]
            removed.append(int(mine.sum()))
            spans.append(int((mine[1:] & ~mine[:-1]).sum() + mine[0]) if size else 0)
            kept.append(block.data[at : at + size][~mine].tobytes())
            at += size
        return pa.table({"doc_id": docs.column("doc_id"), "n_bytes": block.sizes, "n_removed": removed, "n_spans": spans, "kept": kept})

    anchors = blocks.groupBy("block").applyInArrow(tell_anchors, "block int, shard int, anchors binary, several binary")
    shared = anchors.groupBy("shard").applyInArrow(find_shared, "block int, shard int, shared binary")
    kinds = "anchors binary, texts binary, sizes binary, low binary, high binary, data binary"
    spans = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(tell_spans, f"block int, shard int, {kinds}")
    earlier = spans.groupBy("shard").applyInArrow(find_earlier, "block int, span binary, start binary, end binary, least binary")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(remove, result)
