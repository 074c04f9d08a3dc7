"""Score texts with a bigram language model kept in Elias-Fano tries.

The model gives a word after another one the discounted frequency of the pair,
plus what the discounts left over, shared out by the frequency of the word
alone.  Pairs are dealt to shards by their first word.  A shard's trie has the
first words as one level and all second words, each relative to the range of
its first word, as the next; monotone pointers say where a range begins, and
one byte holds a pair's probability.

Documents are dealt to blocks.  A block sends the shards each of its pairs once
with its count in training texts, and gets their probabilities back in the same
order, so neither the model nor the texts are ever in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labourlens.llm.elias_fano import EliasFano, mapped

#: Stands for the end of a text, and before its first word; no word has white space.
_END = b"\n"
#: Step of quantised probabilities in powers of ten, and the code for none.
_STEP, _NONE = 0.04, 255
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


@dataclass
class Block:
    """Texts of a block as numbers into its vocabulary, which is in order of shard and hash."""

    vocabulary: np.ndarray
    shard: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    training: np.ndarray

    @property
    def previous(self) -> np.ndarray:
        """The token before each token; a text begins after the end of another."""
        return np.where(self.starts, self.tokens[-1], np.roll(self.tokens, 1))

    @property
    def starts(self) -> np.ndarray:
        starts = np.zeros(len(self.tokens), dtype=bool)
        starts[np.cumsum(self.lengths) - self.lengths] = True
        return starts

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (previous, token) in order, in one number each, and the pair of each token."""
        return np.unique(self.previous.astype(np.uint64) << _HALF | self.tokens.astype(np.uint64), return_inverse=True)


def read_block(docs: pa.Table, shards: int) -> Block:
    number: dict[bytes, int] = {}
    texts = []
    for value in docs.column("text").to_pylist():
        words = (value or "").encode("utf-8", "surrogatepass").lower().split()
        words.append(_END)
        texts.append(np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64))
    hashes = np.array([xxh64_intdigest(w) for w in number], dtype=np.uint64)
    shard = (hashes % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((hashes, shard))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    training = np.repeat(docs.column("training").fill_null(False).to_numpy(zero_copy_only=False), lengths)
    return Block(hashes[order], shard[order], place[np.concatenate(texts)], lengths, training)


def _parts(shard: np.ndarray, shards: int) -> list[slice]:
    edges = np.searchsorted(shard, np.arange(shards + 1))
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _arrays(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=kind) for x in table.column(column).to_pylist()]


class PairTrie:
    """Pairs of word hashes with discounted probabilities, and for each first word what its discounts left over."""

    def __init__(self, first: np.ndarray, second: np.ndarray, count: np.ndarray):
        """``first`` are 64-bit and ``second`` 32-bit hashes; pairs may repeat, and counts be 0."""
        used = count > 0
        contexts, context = np.unique(first[used], return_inverse=True)
        values = context.astype(np.uint64) << _HALF | second[used]
        order = np.argsort(values, kind="stable")
        values = values[order]
        begin = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
        counts = np.add.reduceat(count[used][order].astype(np.int64), begin) if len(begin) else begin
        values = values[begin]
        owner = (values >> _HALF).astype(np.int64)
        discount = _discounts(counts)[np.minimum(counts, 3)]
        total = np.bincount(owner, counts, minlength=len(contexts))
        self.first, self.second = EliasFano(contexts), EliasFano(values)
        self.left = mapped((np.bincount(owner, discount, minlength=len(contexts)) / np.maximum(total, 1)).astype(np.float32))
        with np.errstate(divide="ignore"):
            code = np.ceil(-np.log10((counts - discount) / total[owner]) / _STEP)  # rounds down: sums stay below 1
        self.codes = mapped(np.minimum(code, _NONE).astype(np.uint8))

    def look_up(self, first: np.ndarray, sizes: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of pairs given as first words, each with ``sizes`` second words, and the left-over shares."""
        context = self.first.find(first)
        left = np.where(context >= 0, self.left[context], np.float32(1)) if len(self.left) else np.ones(len(first), dtype=np.float32)
        owner = np.repeat(context, sizes)
        codes = np.full(len(second), _NONE, dtype=np.uint8)
        known = np.flatnonzero(owner >= 0)
        found = self.second.find(owner[known].astype(np.uint64) << _HALF | second[known])
        codes[known[found >= 0]] = self.codes[found[found >= 0]]
        return codes, left


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, from how many pairs occur one to four times."""
    n = np.bincount(np.minimum(counts, 5), minlength=6).astype(float)
    if not n[1:5].all():
        return np.array([0, 0.75, 0.75, 0.75])
    share = n[1] / (n[1] + 2 * n[2])
    estimate = [k - (k + 1) * share * n[k + 1] / n[k] for k in (1, 2, 3)]
    return np.array([0, *(min(max(e, 0.05), k - 0.05) for k, e in enumerate(estimate, 1))])


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts by a model of those where ``training`` holds.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``:
    tokens are the lower-cased words and the end, known ones occur in training,
    ``base_score`` uses single words only, with half a count added to each word
    and to one unknown word.  Null texts are empty.  Second words are told apart
    by 32 bits of their hashes.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), training.alias("training"))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(2 * shards)).cast("int")).repartition(shards, "block")

    def to_shards(docs: pa.Table, **columns: list[bytes]) -> pa.Table:
        block = docs.column("block")[0].as_py()
        return pa.table({"block": pa.array([block] * shards, pa.int32()), "shard": pa.array(range(shards), pa.int32()), **columns})

    def tell_words(docs: pa.Table) -> pa.Table:
        block = read_block(docs, shards)
        counts = np.bincount(block.tokens[block.training], minlength=len(block.vocabulary))
        parts = _parts(block.shard, shards)
        return to_shards(docs, words=[block.vocabulary[p].tobytes() for p in parts], counts=[counts[p].astype(np.uint32).tobytes() for p in parts])

    def count_words(rows: pa.Table) -> pa.Table:
        words, counts = _arrays(rows, "words", np.uint64), _arrays(rows, "counts", np.uint32)
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts)).astype(np.int64)
        answers = np.split(total[place], np.cumsum([len(w) for w in words])[:-1])
        sums = np.array([total.sum(), (total > 0).sum()], dtype=np.int64).tobytes()
        return pa.table(
            {
                "block": rows.column("block"),
                "shard": rows.column("shard"),
                "step": pa.array([0] * rows.num_rows, pa.int32()),
                "answer": [a.tobytes() for a in answers],
                "more": [sums] * rows.num_rows,
            }
        )

    def tell_pairs(docs: pa.Table) -> pa.Table:
        block = read_block(docs, shards)
        pairs, place = block.pairs()
        counts = np.bincount(place[block.training], minlength=len(pairs)).astype(np.uint32)
        first, second = (pairs >> _HALF).astype(np.int64), (pairs & _LOW).astype(np.int64)
        sizes = np.bincount(first, minlength=len(block.vocabulary)).astype(np.uint32)  # every token comes before one
        parts, pair_parts = _parts(block.shard, shards), _parts(block.shard[first], shards)
        hashes = (block.vocabulary[second] >> _HALF).astype(np.uint32)
        return to_shards(
            docs,
            first=[block.vocabulary[p].tobytes() for p in parts],
            sizes=[sizes[p].tobytes() for p in parts],
            second=[hashes[p].tobytes() for p in pair_parts],
            counts=[counts[p].tobytes() for p in pair_parts],
        )

    def answer_pairs(rows: pa.Table) -> pa.Table:
        first, sizes = _arrays(rows, "first", np.uint64), _arrays(rows, "sizes", np.uint32)
        second, counts = _arrays(rows, "second", np.uint32), _arrays(rows, "counts", np.uint32)
        trie = PairTrie(np.concatenate([np.repeat(f, s) for f, s in zip(first, sizes)]), np.concatenate(second), np.concatenate(counts))
        answers = [trie.look_up(f, s, w) for f, s, w in zip(first, sizes, second)]
        return pa.table(
            {
                "block": rows.column("block"),
                "shard": rows.column("shard"),
                "step": pa.array([1] * rows.num_rows, pa.int32()),
                "answer": [codes.tobytes() for codes, _ in answers],
                "more": [left.tobytes() for _, left in answers],
            }
        )

    def add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = read_block(docs, shards)
        answers = answers.sort_by([("step", "ascending"), ("shard", "ascending")])
        about_words, about_pairs = answers.slice(0, shards), answers.slice(shards)
        count = np.concatenate(_arrays(about_words, "answer", np.int64))[block.tokens]
        tokens, words = np.sum(_arrays(about_words, "more", np.int64), axis=0)
        alone = (count + 0.5) / (tokens + 0.5 * (words + 1))
        codes = np.concatenate(_arrays(about_pairs, "answer", np.uint8))[block.pairs()[1]]
        left = np.concatenate(_arrays(about_pairs, "more", np.float32))[block.previous]
        paired = np.where(codes == _NONE, 0, 10.0 ** (-_STEP * codes))
        begin = np.cumsum(block.lengths) - block.lengths
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat((count > 0).astype(np.int64), begin),
                "train_tokens": np.full(len(begin), tokens),
                "base_score": np.add.reduceat(np.log10(alone), begin),
                "score": np.add.reduceat(np.log10(paired + left * alone), begin),
            }
        )

    reply = "block int, shard int, step int, answer binary, more binary"
    words = blocks.groupBy("block").applyInArrow(tell_words, "block int, shard int, words binary, counts binary")
    about_words = words.groupBy("shard").applyInArrow(count_words, reply)
    kinds = "block int, shard int, first binary, sizes binary, second binary, counts binary"
    about_pairs = blocks.groupBy("block").applyInArrow(tell_pairs, kinds).groupBy("shard").applyInArrow(answer_pairs, reply)
    answers = about_words.union(about_pairs)
    id_type = docs.schema[doc_id].dataType.simpleString()
    result = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, result)
