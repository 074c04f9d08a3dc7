"""Secret scan: find credentials in texts, also where they are encoded.

A text is the first layer of a worklist.  A layer with URL or Unicode escapes
gives another with these decoded, and so does each part in base64, also broken
over lines or compressed.  The new layers are scanned and unwrapped in turn until
nothing new appears.  Every character of a layer knows which span of the original text it
comes from, so a secret found in any layer is reported where it stands.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from labourlens.llm.batches import add_columns

#: Kinds of secret in order, with their pattern, the group whose length counts and its least length.
KINDS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
_URL_BYTES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_ESCAPE_SIGNS = {_URL_BYTES: "%", _UNICODE_ESCAPES: "\\u"}
_BASE64_PART = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2})")
_BASE64_RUN = 16
#: Words of which a text with an "assign" secret holds one, in lower case.
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_HEX_DIGITS = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_BASE64_SIGNS = bytes(120 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))
Span = tuple[int, int, str]


@dataclass(frozen=True)
class Layer:
    """Decoded text; character ``i`` stands for ``starts[i]`` to ``ends[i]`` of the original."""

    text: str
    starts: list[int] | range
    ends: list[int] | range


def _has_run(text: str, signs: bytes, least: int) -> bool:
    """Whether ``least`` characters in a row are of the marked ASCII signs."""
    return b"x" * least in text.encode("ascii", "replace").translate(signs)


def scan(text: str) -> list[Span]:
    """Start, end and kind of each secret written plainly in ``text``, kind by kind.

    Cheap searches first rule out the kinds that the text can't hold.
    """
    lower = text.lower()
    possible = {
        "assign": any(word in lower for word in _ASSIGN_WORDS),
        "access": "AKIA" in text,
        "hex": _has_run(text, _HEX_DIGITS, KINDS["hex"][2]),
    }
    spans = []
    for kind, (pattern, group, least) in KINDS.items():
        for match in pattern.finditer(text) if possible[kind] else ():
            if len(match[group]) >= least:
                spans.append((match.start(), match.end(), kind))
    return spans


def _unescape(layer: Layer, escapes: re.Pattern[str], decode) -> Layer | None:
    """The layer with its runs of escapes decoded, each character mapped to the run that it comes from."""
    text: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    at = 0
    for run in escapes.finditer(layer.text):
        decoded = decode(run[0])
        if decoded.lower() == run[0].lower():  # nothing in it can be decoded
            continue
        text += [layer.text[at : run.start()], decoded]
        starts += layer.starts[at : run.start()]
        ends += layer.ends[at : run.start()]
        starts += [layer.starts[run.start()]] * len(decoded)
        ends += [layer.ends[run.end() - 1]] * len(decoded)
        at = run.end()
    if not text:
        return None
    text.append(layer.text[at:])
    starts += layer.starts[at:]
    ends += layer.ends[at:]
    return Layer("".join(text), starts, ends)


def _as_text(data: bytes) -> tuple[str, str]:
    """The bytes as UTF-8 or, if they aren't, with one character for each byte; and the encoding."""
    try:
        return data.decode(), "utf-8"
    except UnicodeDecodeError:
        return data.decode("latin-1"), "latin-1"


def _percent(run: str) -> str:
    """The run as UTF-8; bytes that aren't stay escaped."""
    text = bytes.fromhex(run.replace("%", "")).decode(errors="surrogateescape")
    return re.sub("[\udc80-\udcff]", lambda m: f"%{ord(m[0]) - 0xDC00:02X}", text)


def _code_units(run: str) -> str:
    """The run as UTF-16; halves of pairs stay escaped."""
    text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "surrogatepass")
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def _decompress(data: bytes) -> bytes:
    """What is below all layers of gzip and zlib."""
    seen = set()
    while (data[:2] == b"\x1f\x8b" or data[:1] == b"\x78") and data not in seen:  # some data decompresses to itself
        seen.add(data)
        try:
            data = zlib.decompress(data, wbits=47)
        except zlib.error:
            break
    return data


def _base64_parts(text: str) -> Iterator[list[tuple[int, int]]]:
    """Places of the lines of each part that can be base64: every run alone, and runs on consecutive lines.

    Wrapped base64 has lines of one length, but its first line can follow other
    text and its last one is shorter.  A word on the next line can look like one more.
    """
    done = 0
    for match in _BASE64_PART.finditer(text):
        yield [match.span()]
        if match.start() < done:
            continue
        lines = [match.span()]
        while lines[-1][1] - lines[-1][0] >= _BASE64_RUN and text[lines[-1][1] - 1] != "=":
            following = _BASE64_NEXT_LINE.match(text, lines[-1][1])
            if not following:
                break
            lines.append(following.span(1))
        done = lines[-1][1]
        sizes = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            last = first
            while last + 1 < len(lines) and sizes[last + 1] == sizes[first]:
                last += 1
            for a in (first - 1, first):
                for b in (last, last + 1):
                    if 0 <= a < b < len(lines):
                        yield lines[a : b + 1]
            first = last + 1


def _unpack(layer: Layer, lines: list[tuple[int, int]]) -> Layer | None:
    """What is in base64, readable or not: each character mapped to its lines, or in gzip or zlib below base64, mapped to all of them."""
    bare = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(bare + "=" * (-len(bare) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None
    plain = _decompress(data)
    text, encoding = _as_text(plain)
    if not text:
        return None
    starts, ends = [layer.starts[a] for a, _ in lines], [layer.ends[b - 1] for _, b in lines]
    if len(lines) == 1 or plain is not data:
        return Layer(text, [starts[0]] * len(text), [ends[-1]] * len(text))
    breaks = list(accumulate(b - a for a, b in lines[:-1]))
    after = list(accumulate(len(c.encode(encoding)) for c in text))  # bytes up to the end of each character
    return Layer(
        text,
        [starts[bisect_right(breaks, byte * 4 // 3)] for byte in [0, *after[:-1]]],
        [ends[bisect_right(breaks, (byte * 8 - 1) // 6)] for byte in after],
    )


def unwrap(layer: Layer) -> list[Layer]:
    """The layers directly below ``layer``."""
    found: list[Layer | None] = []
    for escapes, decode in ((_URL_BYTES, _percent), (_UNICODE_ESCAPES, _code_units)):
        if _ESCAPE_SIGNS[escapes] in layer.text:
            found.append(_unescape(layer, escapes, decode))
    if _has_run(layer.text, _BASE64_SIGNS, _BASE64_RUN):
        found += [_unpack(layer, lines) for lines in _base64_parts(layer.text)]
    return [x for x in found if x is not None]


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain secrets of ``text``, and these with the decoded ones, by start and kind."""
    order = {kind: i for i, kind in enumerate(KINDS)}
    by_place = lambda s: (s[0], order[s[2]], s[1])
    plain = scan(text)
    every = set(plain)
    work = [Layer(text, range(len(text)), range(1, len(text) + 1))]
    seen = {(text, 0)}
    while work:
        for layer in unwrap(work.pop()):
            place = (layer.text, layer.starts[0] if layer.text else 0)
            if place in seen:  # decodes to a layer above it
                continue
            seen.add(place)
            work.append(layer)
            every.update((layer.starts[a], layer.ends[b - 1], kind) for a, b, kind in scan(layer.text))
    return sorted(plain, key=by_place), sorted(every, key=by_place)


SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``plain_secrets`` and ``secrets``: spans in code points, the end exclusive.

    ``secrets`` adds to the plain ones those found in decoded layers.  Null and
    empty texts have none.  The same secret at the same place is given once.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [find_spans(t or "") for t in batch.column(text).to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        rows = [[[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in pair] for pair in found]
        return [pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], kind)]

    return add_columns(docs, compute, StructType([StructField("plain_secrets", SPANS), StructField("secrets", SPANS)]), text)


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with each stretch of ``text`` that holds secrets, plain or encoded, replaced by ``mask``."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for value in batch.column(text).to_pylist():
            at, kept = 0, []
            for start, end, _ in find_spans(value)[1] if value else []:
                if end <= at:
                    continue
                if start >= at:
                    kept += [value[at:start], mask]
                at = end
            texts.append("".join([*kept, value[at:]]) if at else value)
        return [pa.array(texts, pa.string())]

    return add_columns(docs, compute, StructType([StructField(text, StringType())]), text)
