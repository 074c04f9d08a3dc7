"""Text operators on small rows built here, odd ones included, against plain versions of the same rules."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
from urllib.parse import quote

import numpy as np
import pytest

from labourlens.llm import decontaminate, elias_fano, language, mixing, perplexity, repeats, secrets, simhash, token_counts

SCHEMA = "doc_id long, text string, score string, n_words string"
#: Made-up sentences of two languages.
ENGLISH = "the quick brown fox jumps over the lazy dog while the other animals sleep in the shade of a tree "
FRENCH = "le renard brun saute par dessus le chien paresseux pendant que les autres animaux dorment sous un arbre "


def texts(seed: int = 5, rows: int = 60) -> list[str | None]:
    """Random text with shared passages, copies, and odd rows."""
    rng = random.Random(seed)
    passage = [" ".join(rng.choice("ab cde fgh ijk é lmnop qr".split()) for _ in range(25)) for _ in range(6)]
    made: list[str | None] = []
    for _ in range(rows):
        made.append(" ".join(rng.choice(passage) if rng.random() < 0.4 else "".join(rng.choices("abcdéfg ", k=40)) for _ in range(4)))
    return [*made, made[0], made[0], None, "", " \n\t", "...", "x\0" * 60, "a" * 300, "x\0" * 59, "word " * 4000, "a" * 120]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_a_window_by_window_search(docs, empty):
    length, seen = 50, set()
    expected = {}
    for doc_id, text in enumerate(texts()):
        raw = (text or "").encode()
        windows = [raw[i : i + length] for i in range(len(raw) - length + 1)]
        gone = bytearray(len(raw))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i : i + length] = b"\1" * length
        seen.update(windows)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected[doc_id] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()}
    assert got == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_rows_with_the_same_id_keep_their_repeats(spark):
    rows = spark.createDataFrame([(1, "y" * 9 + ENGLISH), (1, ENGLISH), (None, ENGLISH)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(rows).collect())
    assert got == [(0, len(ENGLISH)), (1, 0), (1, 0)]


def test_a_text_keeps_one_stretch_for_each_document_that_was_first():
    """Thirty texts, each with one byte more of a common passage: nested repeats are told once, not once a length."""
    common, length = np.random.default_rng(3).integers(0, 200, 84, dtype=np.uint8), 50
    parts = [np.concatenate([common[: length + k], np.full(34 - k, 201 + k, dtype=np.uint8)]) for k in range(30)]
    begin, size = np.arange(30) * 84, np.full(30, 84)
    found = repeats.repeated_stretches(np.concatenate(parts), begin, size, np.arange(100, 130), length)
    shared = [(k, j, j + length, 100 + j) for k in range(1, 30) for j in range(k)]
    assert [*zip(*(x.tolist() for x in found))] == sorted([(0, 0, 84, 100), *shared, *((k, k, 84, 100 + k) for k in range(1, 30))])


def test_base_scores_and_probabilities_of_pairs(docs, empty):
    from pyspark.sql import functions as F

    rows = perplexity.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts())}
    training = [w for i, words in split.items() if i % 3 for w in words]
    counts = {w: training.count(w) for w in set(training)}
    for row in rows:
        single = [np.log10((counts.get(w, 0) + 0.5) / (len(training) + 0.5 * (len(counts) + 1))) for w in split[row.doc_id]]
        assert row.base_score == pytest.approx(sum(single))
        assert (row.n_tokens, row.n_known) == (len(single), sum(w in counts for w in split[row.doc_id]))
        assert row.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert perplexity.score_texts(empty, F.lit(True)).count() == 0


def test_pair_probabilities_of_a_context_add_up_to_at_most_one():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 20, 5000).astype(np.uint64), rng.zipf(1.5, 5000).astype(np.uint32)
    trie = perplexity.PairTrie(first, second, np.ones(5000, dtype=np.uint32))
    for word in range(20):
        follows = np.unique(second[first == word])
        codes, left = trie.look_up(np.array([word], dtype=np.uint64), np.array([len(follows)]), follows)
        total = (10.0 ** (-0.04 * codes[codes < 255])).sum() + left[0]
        assert 0.85 < total <= 1 + 1e-6


@pytest.mark.parametrize(("count", "top"), [(0, 1), (1, 5), (900, 1000), (1000, 2**40), (3000, 2**64 - 1)])
def test_elias_fano_finds_what_it_holds(count, top):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, top, count, dtype=np.uint64))
    asked = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64)])
    place = {int(v): i for i, v in enumerate(values)}
    assert elias_fano.EliasFano(values).find(asked).tolist() == [place.get(int(v), -1) for v in asked]


@pytest.mark.parametrize("block_chars", [20, 1 << 20])
def test_contamination_equals_a_search_for_every_window(spark, docs, empty, block_chars):
    source = texts()
    items = [(1, source[3][:80]), (2, source[7]), (2, source[7]), (10, "É"), (4, None), (None, source[1]), (6, "?!"), (7, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(str(i), tuple(w[k : k + 10])) for i, t in items if i and t for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    expected = {}
    for doc_id, text in enumerate(source):
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        expected[doc_id] = (len(words), len(hit), sorted(found))
    marked = decontaminate.find_contamination(docs, benchmark, block_chars=block_chars)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in marked.collect()} == expected
    assert decontaminate.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_contamination(empty, benchmark).count() == 0


def test_word_pieces_equal_greedy_matching(docs, empty):
    pieces = [b"a", b"ab", b"abc", b"bcde", b"cd", b"cdef", b"fgh", b"lmn", "é".encode(), b"op qr", b"word"]
    known = {*pieces, *(bytes([b]) for b in range(256))}

    def greedy(word: bytes) -> int:
        return 1 + greedy(word[next(n for n in range(len(word), 0, -1) if word[:n] in known) :]) if word else 0

    split = lambda t: [w.encode() for w in re.findall(r"[^\W\d_]+|[^\w\s]+|\0", (t or "").lower())]
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.with_token_counts(docs, pieces, pattern=r"\p{L}+|[^\s\p{L}]+").collect()}
    for doc_id, text in enumerate(texts()):
        if text and "a" * 100 not in text:
            assert got[doc_id] == (len(split(text)), sum(map(greedy, split(text)))), text[:40]
    assert got[len(texts()) - 1] == (1, 120)
    assert token_counts.with_token_counts(empty, pieces).count() == 0


def test_pieces_for_word_ends_match_only_there():
    pieces, endings = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    inner, last = set(pieces), set(endings)
    assert len(last - inner) > 20_000

    def greedy(word: bytes) -> int:
        fits = lambda n: n == 1 or word[:n] in (last if n == len(word) else inner)
        return 1 + greedy(word[next(n for n in range(len(word), 0, -1) if fits(n)) :]) if word else 0

    rng = random.Random(6)
    joined = [b"".join(rng.choices(pieces, k=2)) + rng.choice(endings) for _ in range(5000)]
    words = [b"", *endings[::7], *pieces[::7], *joined]
    assert token_counts.count_pieces(words, token_counts.build(pieces, endings)).tolist() == [greedy(w) for w in words]


def test_near_duplicate_groups_equal_comparing_all_fingerprints(docs, empty):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert prints == {i: simhash.fingerprint(t) for i, t in enumerate(texts())}
    group = {i: i for i in prints}
    while True:
        merged = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if merged == group:
            break
        group = merged
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_count_distances(radius):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 64, dtype=np.uint64)
    asked = prints ^ (np.uint64(1) << rng.integers(0, 64, 64, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 64, dtype=np.uint64))
    near = simhash.lanes_within(simhash.bit_planes(prints), np.zeros(64, dtype=int), asked, radius)
    lanes = np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
    assert (lanes == (np.bitwise_count(asked[:, None] ^ prints) <= radius)).all()


def test_languages_are_told_apart(spark, docs, empty):
    labelled = spark.createDataFrame([(ENGLISH, "en"), (FRENCH, "fr"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.train(labelled)
    asked = spark.createDataFrame([("The DOG sleeps in the shade!",), ("les animaux dorment",), (None,), ("12 %",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).collect()] == ["en", "fr", "und", "und"]
    assert all(0 <= r.score <= 1 for r in language.identify(docs, model).collect())
    assert {r.lang_pred for r in language.identify(docs, language.train(labelled.limit(0))).collect()} == {"und"}
    assert language.identify(empty, model).count() == 0


def test_languages_of_many_scripts_are_told_apart(spark):
    rng = random.Random(8)  # made-up words of three letters from a range of each script

    def sentence(first: int) -> str:
        return " ".join("".join(chr(first + rng.randrange(300)) for _ in range(3)) for _ in range(90))

    scripts = {"han": 0x4E00, "hangul": 0xAC00, "vai": 0xA500, "yi": 0xA000}
    labelled = spark.createDataFrame([(sentence(first), name) for name, first in scripts.items() for _ in range(9)], "text string, lang string")
    asked = spark.createDataFrame([(name, sentence(first)) for name, first in scripts.items()], "script string, text string")
    assert all(r.lang_pred == r.script for r in language.identify(asked, language.train(labelled)).collect())


def test_secrets_are_found_in_every_encoding(spark, docs, empty):
    plain = "api_key=not-a-real-key-1"  # credentials here are made up for the test
    packed = base64.b64encode(gzip.compress(quote(plain, safe="").encode(), mtime=0)).decode()
    for form in (plain, quote(plain, safe=""), base64.b64encode(plain.encode()).decode(), packed, "".join(f"\\u{ord(c):04x}" for c in plain)):
        base, every = secrets.find_spans(f"é {form} end")
        assert (2, 2 + len(form), "assign") in every
        assert bool(base) == (form == plain)
    text = f"token: abcde Password = 'abcdef' AKIA{'B2' * 8} {'0f' * 12} {packed}"
    row = spark.createDataFrame([(text,)], "text string")
    assert [s.kind for s in secrets.find_secrets(row).first().plain_secrets] == ["assign", "access", "hex"]
    assert secrets.redact(row).first().text == "token: abcde [secret]' [secret] [secret] [secret]"
    assert secrets.find_secrets(docs).count() == len(texts())
    assert secrets.redact(empty).count() == 0


def test_secrets_are_found_beside_undecodable_escapes_over_lines_and_below_two_compressions():
    found = lambda text: [text[a:b] for a, b, _ in secrets.find_spans(text)[1]]  # credentials here are made up for the test
    assert found("?name=Jos%E9&api%5Fkey%3Dabcdef123") == ["api%5Fkey%3Dabcdef123"]
    assert found("see password%3D hunter2abc") == ["password%3D hunter2abc"]
    assert found("%E9%70assword=hunter2abc") == ["%E9%70assword=hunter2abc"]
    assert found("\\ud83d password\\u003d hunter2abc") == ["password\\u003d hunter2abc"]
    noise = " ".join(str(i * i) for i in range(90))
    for data in (gzip.compress(f"{noise} token=not-a-real-one".encode()), gzip.compress(gzip.compress(b"token=not-a-real-one"))):
        packed = base64.b64encode(data).decode()
        for width in (20, 64, 76, 1000):
            block = "\n".join(packed[i : i + width] for i in range(0, len(packed), width))
            assert found(f"key: {block}\nThe end") == [block]
    lines = base64.encodebytes(f"{'x ' * 24}token=not-a-real-one {'y ' * 50}".encode()).decode().split("\n")
    assert "\n".join(lines[:2]) in found("\n".join(lines))


def test_secrets_beside_unprintable_bytes_are_found():
    # The credential is made up for the test.
    for data in (bytes(range(1, 32)) + b"password=hunter2abc", b"\xff\xfe password=hunter2abc \x00", gzip.compress(b"\x00\xff\ntoken: not-a-real-one")):
        packed = base64.b64encode(data).decode()
        assert [s[:2] for s in secrets.find_spans(f"x {packed} y")[1]] == [(2, 2 + len(packed))]


def test_words_of_many_pieces_beside_a_very_long_piece():
    pieces = [b"a" * 401]
    automaton = token_counts.build(pieces, pieces)
    assert token_counts.count_pieces([b"a" * 300 + b"b", b"a" * 401, b"a" * 802 + b"b"], automaton).tolist() == [301, 1, 3]


def test_rates_meet_the_targets(spark, empty):
    rng = random.Random(2)
    word = {"good": "plain", "bad": "nasty"}
    rows = [(i, d, " ".join([word[d], *rng.choices(ENGLISH.split(), k=30)])) for i in range(300) for d in [rng.choice(["good", "good", "bad"])]]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, text string")
    model = mixing.train(docs, docs.where("doc_id < 200"))
    mixed = mixing.mix(docs, model, {"good": 0.9, "bad": 0.1}).collect()
    total = sum(r.n_tokens for r in mixed)
    assert sum(r.rate * r.n_tokens for r in mixed if r.domain == "bad") == pytest.approx(0.1 * total, rel=0.1)
    assert {r.rate for r in mixing.mix(docs, mixing.train(docs, docs.limit(0)), {"good": 1.0}).collect()} == {1.0}
    assert mixing.mix(empty, model, {"good": 1.0}).count() == 0
