"""Secrets in text, also below URL, Unicode, base64 and compressed layers.

Each text goes on a worklist. A layer that can be unwrapped puts what is inside
on the list, until nothing new turns up, and every find is mapped back to the
place in the original text that holds it.
"""

from __future__ import annotations

import base64
import codecs
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, text_or_empty

KINDS = ("assign", "access", "hex")
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPED = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Encoded lines that follow each other, possibly indented or quoted. The first
# may be short, as it can follow other text, and so may the last.
_WRAPPED = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++
                          (?:(?:\r?\n[ \t>]*+[A-Za-z0-9+/_-]{16,}+)++(?:\r?\n[ \t>]*+[A-Za-z0-9+/_-]++)?
                            |(?<=[A-Za-z0-9+/_-]{48})\r?\n[ \t>]*+[A-Za-z0-9+/_-]++)={0,2}""", re.VERBOSE)
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# The shortest secret has 14 characters, so shorter stretches of text cannot hold one.
_READABLE = re.compile(rb"(?:[\t\n\r\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}){14,}+")
# How gzip data begins in base64, and zlib data at the start of a part.
_PACKED = re.compile(r"H4sI|(?<![A-Za-z0-9])e(?:AE|F[4-7]|J[w-z]|N[o-r])")
_STANDARD = str.maketrans("-_", "+/")
# The reversed end of a text that breaks off within an encoded run or wrapped lines.
_ENDING = re.compile(r"[A-Za-z0-9+/_.=%\\-]*+(?:[ \t>]*+\n\r?[A-Za-z0-9+/_.=%\\-]{16,}+)*+")
_PIECE, _OVERLAP = 8 << 20, 4096  # compressed layers are read in pieces that overlap
_LONGEST = 256 << 20  # encoded characters in a row that are held in memory
_STEP = 1 << 14  # compressed bytes taken at a time

Span = tuple[int, int]
Origin = Callable[[int, int], Span]


def plain_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find in the text as it stands."""
    lowered = text.lower()
    if any(word in lowered for word in WORDS):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield m.start(), 1, m.end()
    for m in _HEX.finditer(text):
        yield m.start(), 2, m.end()


def _replaced(text: str, pattern: re.Pattern, decode: Callable[[str], str], origin: Origin) -> tuple[str, Origin] | None:
    """``text`` with every match decoded, and where its parts come from."""
    parts, starts, sources, at, size = [], [], [], 0, 0
    for m in pattern.finditer(text):
        for part, source in ((text[at:m.start()], (at, None)), (decode(m[0]), m.span())):
            if part:
                parts.append(part)
                starts.append(size)
                sources.append(source)
                size += len(part)
        at = m.end()
    if not at:
        return None
    starts.append(size)
    sources.append((at, None))
    parts.append(text[at:])

    def back(start: int, end: int) -> Span:
        def place(position: int) -> Span:
            k = bisect_right(starts, position) - 1
            first, last = sources[k]
            return (first, last) if last is not None else (first + position - starts[k],) * 2

        first, (last_start, last_end) = place(start)[0], place(end - 1)
        return origin(first, last_end if last_end > last_start else last_end + 1)

    return "".join(parts), back


def _from_percent(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _from_escapes(run: str) -> str:
    units = [int(code, 16) for code in re.findall(r"\\[ux]([0-9A-Fa-f]+)", run)]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _unpacked(data: memoryview) -> Iterator[bytes]:
    """What gzip or zlib data holds, in pieces of bounded size: one stream after
    another, up to the first damage."""
    step = _STEP
    while len(data):
        engine = zlib.decompressobj(wbits=47)
        while len(data) and not engine.eof:
            before, some = engine.copy(), data[:step]
            try:
                piece = engine.decompress(some, _PIECE)
            except zlib.error:
                if step == 1:
                    return
                engine, step = before, 1  # up to the damaged byte
                continue
            yield piece
            data = data[len(some) - len(engine.unconsumed_tail) - len(engine.unused_data):]
        if not engine.eof:
            yield engine.flush()


def _unfinished(text: str) -> int:
    """Where the encoded characters at the end of a text begin, over wrapped lines."""
    return len(text) - _ENDING.match(text[::-1]).end()


def _inflated(data: memoryview) -> Iterator[str]:
    """The text of gzip or zlib data in pieces. Encoded characters at the end of
    one, which may go on, wait for the next, up to ``_LONGEST`` of them."""
    decoder, text, shown = codecs.getincrementaldecoder("utf-8")("ignore"), "", 0
    looked = 0
    for piece in _unpacked(data):
        text += decoder.decode(piece)
        if len(text) - looked < _PIECE:
            continue
        done = len(text) if len(text) >= _LONGEST else _unfinished(text)
        if done > shown:
            yield text[:done]
            text = text[max(done - _OVERLAP, 0):]
            shown = min(done, _OVERLAP)
        looked = len(text)
    if len(text) > shown:
        yield text


def _encoded_runs(text: str) -> Iterator[tuple[str, Origin]]:
    """Runs of base64 characters, each line alone and wrapped lines joined, and
    where their parts come from."""
    for m in _BASE64.finditer(text):
        yield m[0], lambda start, end, at=m.start(): (at + start, at + end)
    for m in _WRAPPED.finditer(text) if "\n" in text else ():
        lines = [line.span() for line in _LINE.finditer(text, *m.span())]
        size = sum(end - start for start, end in lines)
        if lines[-1][1] - lines[-1][0] < 16 and size % 4:  # a word of the text that follows
            size -= lines[-1][1] - lines.pop()[0]
        if len(lines) < 2:
            continue
        starts = [0, *accumulate(end - start for start, end in lines)]

        def back(start: int, end: int, lines=lines, starts=starts) -> Span:
            first, last = bisect_right(starts, start) - 1, bisect_left(starts, end) - 1
            return lines[first][0] + start - starts[first], lines[last][0] + end - starts[last]

        yield "".join(text[start:end] for start, end in lines), back


def _decoded(run: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """Readable and compressed text in a run of base64 characters. It may begin
    anywhere, as in a URL path, so all four ways to group them are decoded."""
    digits = run.rstrip("=").translate(_STANDARD)
    packed = [m.start() for m in _PACKED.finditer(run)]
    for shift in range(4):
        size = len(digits) - shift
        size -= size % 4 == 1
        data = base64.b64decode(digits[shift:shift + size] + "=" * (-size % 4))

        for m in _READABLE.finditer(data):
            inner = m[0].decode("utf-8", "replace")

            def back(start: int, end: int, inner=inner, first=m.start(), shift=shift) -> Span:
                start, end = (first + (at if inner.isascii() else len(inner[:at].encode())) for at in (start, end))
                end = shift + -(-end * 4 // 3)
                return origin(shift + start * 4 // 3, len(run) if end >= len(digits) else end)

            yield inner, back
        for at in packed:
            if at % 4 == shift:
                where = origin(at, len(run))
                for inner in _inflated(memoryview(data)[(at - shift) // 4 * 3:]):
                    yield inner, lambda start, end, where=where: where


def _layers(text: str, origin: Origin) -> Iterator[tuple[str, Origin]]:
    """Everything that one unwrapping step finds in a text."""
    if "%" in text and (layer := _replaced(text, _PERCENT, _from_percent, origin)):
        yield layer
    if "\\" in text and (layer := _replaced(text, _ESCAPED, _from_escapes, origin)):
        yield layer
    for run, place in _encoded_runs(text):
        yield from _decoded(run, lambda start, end, place=place: origin(*place(start, end)))


def scan_text(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, depth) of all secrets, in that order. Depth 0 is the
    text itself; a find seen at several depths counts at the least."""
    found: dict[tuple[int, int, int], int] = {}
    seen = {(text if len(text) < 256 else hash(text), (0, len(text)))}
    work: list[tuple[Iterator[tuple[str, Origin]], int]] = [(iter([(text, lambda start, end: (start, end))]), 0)]
    while work:
        layers, depth = work[-1]
        layer = next(layers, None)
        if layer is None:
            work.pop()
            continue
        inner, origin = layer
        if depth:
            # With its place, so that every copy of an encoded secret is reported.
            key = inner if len(inner) < 256 else hash(inner), origin(0, len(inner))
            if key in seen:
                continue
            seen.add(key)
        for start, kind, end in plain_secrets(inner):
            start, end = origin(start, end)
            found[start, kind, end] = min(depth, found.get((start, kind, end), depth))
        work.append((_layers(inner, origin), depth + 1))
    return [(*span, depth) for span, depth in sorted(found.items())]


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array of secrets: kind, start, end (code points, end
    exclusive) and depth (layers unwrapped), by start and kind.

    Null and empty texts have none; an existing column of that name is replaced.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())])

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint, depth: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": start, "end": end, "depth": depth}
                          for start, k, end, depth in scan_text(t.as_py())] for t in texts], type=pa.list_(kind))

    return docs.withColumn(into, scan(text_or_empty(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of those in plain sight, and
    all places."""
    docs = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    docs = docs.withColumn("plain", F.filter("secrets", lambda s: s["depth"] == 0))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return docs.select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
                       _listed(F.col("secrets")).alias("spans"))
