"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in sample text of a
language; the language that needs the fewest phrases, each weighted with the
bits of a pointer into its sample, is the text's language.  A suffix automaton
recognises all phrases of a sample.  Its missing transitions are filled in with
"end the phrase, start the next one here", so that parsing is one table look-up
for each letter, done for many segments of text at once.  Every letter of the
samples keeps its own symbol, whatever the number of scripts: a table has columns
for the letters of its own sample, and rows only for states with several transitions.
"""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from labourlens.llm.batches import add_columns

UNDETERMINED = "und"
#: Letters parsed in one go; phrases end where a segment does.
SEGMENT = 256
_SPACE, _OTHER, _FIRST_LETTER = 0, 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """For each language its sample's length and its automaton's transitions (state, symbol, next)."""

    languages: list[str]
    lengths: list[int]
    transitions: list[np.ndarray]
    letters: str


@dataclass(frozen=True)
class ParseTable:
    """Moves of one language: next state × 2, plus 1 where a phrase ends.

    ``columns`` gives each symbol's column, 0 if the sample lacks it.  A state
    moves by its ``row`` of ``moves``, except at its ``only_column``.
    """

    columns: np.ndarray
    row: np.ndarray
    moves: np.ndarray
    only_column: np.ndarray
    only_move: np.ndarray

    def move(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        column = self.columns[symbols]
        return np.where(self.only_column[states] == column, self.only_move[states], self.moves[self.row[states], column])


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Transitions (state, symbol, next state) of the automaton of all substrings; state 0 is the start."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at >= 0:
            reached = following[at][symbol]
            if length[reached] == length[at] + 1:
                link[new] = reached
            else:
                clone = len(following)
                following.append(dict(following[reached]))
                length.append(length[at] + 1)
                link.append(link[reached])
                link[reached] = link[new] = clone
                while at >= 0 and following[at].get(symbol) == reached:
                    following[at][symbol] = clone
                    at = link[at]
        last = new
    edges = [(state, symbol, to) for state, out in enumerate(following) for symbol, to in out.items()]
    return np.array(edges, dtype=np.int32).reshape(-1, 3)


@cache
def _symbol_table(letters: str) -> np.ndarray:
    """Symbol of each code point: a letter in either case, another letter, or a space for the rest."""
    known = {letter: _FIRST_LETTER + i for i, letter in enumerate(letters)}
    table = np.zeros(0x110000, dtype=np.int32)
    for point in range(len(table)):
        char = chr(point)
        if unicodedata.category(char)[0] == "L":
            table[point] = known.get(char.lower()[:1], _OTHER)
    return table


def _symbols(texts: list[str], letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, with runs of spaces as one, and each text's number of symbols."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = _symbol_table(letters)[points]
    ends = np.cumsum([len(t) + 1 for t in texts])
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != _SPACE) | (symbols[:-1] != _SPACE)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return symbols[keep], np.diff(kept[np.concatenate([[0], ends])])


def _parse_table(transitions: np.ndarray, symbols: int) -> ParseTable:
    """The table of an automaton over ``symbols`` symbols."""
    state, symbol, following = transitions.T
    used, column = np.unique(symbol, return_inverse=True)
    column += 1
    columns = np.zeros(symbols, dtype=np.int32)
    columns[used] = np.arange(1, len(used) + 1)
    states = int(transitions[:, [0, 2]].max(initial=0)) + 1
    several = np.bincount(state, minlength=states) > 1
    several[0] = True
    row = np.where(several, np.cumsum(several), 0).astype(np.int32)  # row 0: the phrase ends at every symbol
    start = np.ones(len(used) + 1, dtype=np.int32)  # a symbol that the sample lacks is a phrase
    start[column[state == 0]] = following[state == 0] * 2
    moves = np.tile(start | 1, (int(several.sum()) + 1, 1))
    moves[row[0]] = start
    wide = several[state]
    moves[row[state[wide]], column[wide]] = following[wide] * 2
    only_column, only_move = np.full(states, -1, dtype=np.int32), np.zeros(states, dtype=np.int32)
    only_column[state[~wide]] = column[~wide]
    only_move[state[~wide]] = following[~wide] * 2
    return ParseTable(columns, row, moves, only_column, only_move)


def phrase_counts(texts: list[str], tables: list[ParseTable], letters: str) -> np.ndarray:
    """Phrases that each text takes by each language's table: one row for each text."""
    symbols, lengths = _symbols(texts, letters)
    pieces = -(-lengths // SEGMENT)
    text = np.repeat(np.arange(len(texts)), pieces)
    begins = np.cumsum(lengths) - lengths
    part = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = begins[text] + part * SEGMENT
    size = np.minimum(lengths[text] - part * SEGMENT, SEGMENT)
    order = np.argsort(-size, kind="stable")
    begin, size, text = begin[order], size[order], text[order]
    counts = np.zeros((len(texts), len(tables)), dtype=np.int64)
    states = np.zeros((len(tables), len(text)), dtype=np.int32)
    phrases = np.zeros((len(tables), len(text)), dtype=np.int32)
    for step in range(int(size.max(initial=0))):
        live = int(np.searchsorted(-size, -step))  # segments longer than step
        symbol = symbols[begin[:live] + step]
        for k, table in enumerate(tables):
            move = table.move(states[k, :live], symbol)
            phrases[k, :live] += move & 1
            states[k, :live] = move >> 1
    phrases += states != 0
    for k in range(len(tables)):
        counts[:, k] = np.bincount(text, weights=phrases[k], minlength=len(texts))
    return counts


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = 64, sample_chars: int = 400
) -> LanguageModel:
    """Fit on a bounded sample: ``sample_chars`` from each of ``sample_texts`` texts a language.

    The texts are those with the smallest hash in each of ``sample_texts``
    hash ranges.  Rows without text or language are ignored; an empty table
    gives a model without languages.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    chosen = (
        hashed.groupBy("lang", F.pmod("hash", F.lit(sample_texts)).alias("part")).agg(F.min("hash").alias("hash")).drop("part")
    )
    rows = (
        hashed.join(F.broadcast(chosen), ["lang", "hash"])  # one row for each language and range
        .select("lang", "hash", F.substring("text", 1, sample_chars).alias("text"))
        .distinct()
        .collect()
    )
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["hash"])):
        samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    letters = "".join(sorted({c for s in samples.values() for c in s.lower() if unicodedata.category(c)[0] == "L"}))
    parsed = {k: _symbols([s], letters)[0] for k, s in samples.items()}
    return LanguageModel(
        languages=list(samples),
        lengths=[len(s) for s in parsed.values()],
        transitions=[suffix_automaton(s.tolist()) for s in parsed.values()],
        letters=letters,
    )


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of probability by code length.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if the model has no language.  Ties go to the first language in
    order of name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the sample
    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        model, tables = _loaded(sent)
        texts = [t or "" for t in batch.column(text).to_pylist()]
        has_letter = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        if not model.languages:
            has_letter[:] = False
            return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
        bits = phrase_counts(texts, tables, model.letters) * np.array([math.log2(n + 1) for n in model.lengths])
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, has_letter)]
        return [pa.array(names, pa.string()), pa.array(np.where(has_letter, share, 0.0))]

    return add_columns(docs, compute, fields, text)


_loaded_models: dict[int, tuple[LanguageModel, list[ParseTable]]] = {}


def _loaded(sent) -> tuple[LanguageModel, list[ParseTable]]:
    """The broadcast model with its parse tables, built once in each Python worker."""
    model = sent.value
    if id(model) not in _loaded_models:
        _loaded_models.clear()
        width = _FIRST_LETTER + len(model.letters)
        _loaded_models[id(model)] = (model, [_parse_table(t, width) for t in model.transitions])
    return _loaded_models[id(model)]
