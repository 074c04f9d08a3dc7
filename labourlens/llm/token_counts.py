"""Token counts by greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie.  For each of its nodes it is known in advance how
many pieces are complete if the next byte has no edge there, and at which node
the match then goes on.  With these links followed beforehand, every node has a
next node and a number of completed pieces for every byte, and a word is
counted in one pass over its bytes, whatever the pieces.  A vocabulary can keep
pieces for the ends of words only, so a word's last byte has a table of its own.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from labourlens.llm.batches import add_columns

#: English contractions, runs of letters, single digits, and runs of other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_WORD_END = "</w>"


@dataclass(frozen=True)
class Automaton:
    """``moves[node, byte]``: next node, shifted by ``bits``, plus completed pieces; ``ends[node, byte]``: pieces if the word ends here.

    A move completes at most as many pieces as the longest one has bytes.
    """

    moves: np.ndarray
    ends: np.ndarray
    bits: int


def read_pieces(path: str) -> tuple[list[bytes], list[bytes]]:
    """Byte strings of a tokenizer file's vocabulary: those within words, and those that end a word.

    Special tokens are left out.  If the file marks no word ends, every piece can be either.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [b for b in range(256) if chr(b).isprintable() and chr(b) != " " and b < 127 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in content.get("added_tokens", [])}
    tokens = [t for t in content["model"]["vocab"] if t not in special]
    marked = [t.removesuffix(_WORD_END) for t in tokens if t.endswith(_WORD_END)]
    inner = [t for t in tokens if not t.endswith(_WORD_END)]
    pieces, endings = (sorted(bytes(byte_of[c] for c in t) for t in part if t) for part in (inner, marked or inner))
    return pieces, endings


def build(pieces: list[bytes], endings: list[bytes]) -> Automaton:
    """The automaton of a vocabulary; bytes that it lacks are pieces of their own."""
    children: list[dict[int, int]] = [{}]
    final = [False]

    def reach(path: bytes) -> int:
        node = 0
        for byte in path:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                final.append(False)
            node = children[node][byte]
        return node

    for piece in [*pieces, *(bytes([b]) for b in range(256))]:
        final[reach(piece)] = True
    closing: dict[int, list[int]] = {}
    for piece in endings:
        closing.setdefault(reach(piece[:-1]), []).append(piece[-1])
    longest = max(map(len, [b"", *pieces, *endings])) + 1
    bits = longest.bit_length()
    moves = np.zeros((len(children), 256), dtype=np.min_scalar_type(-(len(children) << bits)))
    ends = np.ones((len(children), 256), dtype=np.min_scalar_type(longest))
    moves[0] = np.array([children[0][b] << bits for b in range(256)])
    level = [(child, 0, byte) for byte, child in children[0].items()]
    while level:
        below = []
        for node, parent, byte in level:
            if final[node]:  # this piece is complete and the next starts afresh
                link, done = 0, 1
            else:  # as its parent, which lacks an edge for this byte in every shorter match
                move = int(fallback[parent][byte])
                link, done = move >> bits, move & (1 << bits) - 1
            moves[node] = moves[link] + done
            ends[node] = ends[link] + done
            ends[node, closing.get(node, [])] = 1
            below += [(child, node, b) for b, child in children[node].items()]
        # what a node would do without its own edges, for its children
        fallback = {node: moves[node].copy() for node, _, _ in level if children[node]}
        for node, _, _ in level:
            for b, child in children[node].items():
                moves[node, b] = child << bits
        level = below
    return Automaton(moves, ends, bits)


def count_pieces(words: list[bytes], automaton: Automaton) -> np.ndarray:
    """Number of greedy longest-match pieces of each word."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    begins = (np.cumsum(sizes) - sizes)[order]
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    falling = -sizes[order]
    node, count = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    for step in range(int(sizes.max(initial=0)) - 1):
        live = int(np.searchsorted(falling, -step - 1))  # words that go on after this byte
        move = automaton.moves[node[:live], data[begins[:live] + step]]
        count[:live] += move & (1 << automaton.bits) - 1
        node[:live] = move >> automaton.bits
    some = int(np.searchsorted(falling, 0))  # words that aren't empty
    count[:some] += automaton.ends[node[:some], data[begins[:some] - falling[:some] - 1]]
    result = np.empty(len(words), dtype=np.int64)
    result[order] = count
    return result


_built: dict[int, tuple[tuple[list[bytes], list[bytes]], Automaton]] = {}


def _automaton(vocabulary: tuple[list[bytes], list[bytes]]) -> Automaton:
    """Built once in each Python worker: it is larger than the vocabulary that is sent."""
    if id(vocabulary) not in _built:
        _built.clear()
        _built[id(vocabulary)] = (vocabulary, build(*vocabulary))
    return _built[id(vocabulary)][1]


def with_token_counts(
    docs: DataFrame, pieces: list[bytes], text: str = "text", pattern: str = WORD_PATTERN, endings: list[bytes] | None = None
) -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of the whole lower-cased text.

    A word's last piece is one of ``endings``, by default any of ``pieces``.
    Null and empty texts, and texts of white space only, have none.
    """
    sent = docs.sparkSession.sparkContext.broadcast((pieces, pieces if endings is None else endings))
    fields = StructType([StructField("n_words", LongType()), StructField("n_tokens", LongType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        find = regex.compile(pattern).findall
        found = [find((t or "").lower()) for t in batch.column(text).to_pylist()]
        distinct = list({w for words in found for w in words})
        sizes = count_pieces([w.encode("utf-8", "surrogatepass") for w in distinct], _automaton(sent.value))
        size = dict(zip(distinct, sizes.tolist()))
        return [pa.array([len(w) for w in found], pa.int64()), pa.array([sum(map(size.__getitem__, w)) for w in found], pa.int64())]

    return add_columns(docs, compute, fields, text)
