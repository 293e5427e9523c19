"""Finding and removing benchmark passages in training documents.

The test items form a suffix automaton that every task holds; documents stream
past it whole, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.automaton import SuffixAutomaton
from weftgraph.llm.tables import read_table, settle, text_or_empty

WINDOW = 10
BLOCK_BYTES = 16 << 20  # test text that one automaton holds

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Lower-cases A-Z and turns every other ASCII character that no word has into a space.
_FOLD = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32
              for c in range(256))

_FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>, clean: binary>"


_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
    ("clean", pa.binary()),
])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given word intervals and what follows each up to the
    next word."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:words[start][0]])
        at = words[end][0] if end < len(words) else len(text)
    return b"".join([*kept, text[at:]])


def _item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The test items in blocks of bounded size, of which the driver holds one
    at a time."""
    own = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
                       text_or_empty(text_col).cast("binary").alias("text"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        rows = own.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toLocalIterator()
        yield [(row["name"], words_of(bytes(row["text"]))) for row in rows]


def _scanner(shared: Broadcast[SuffixAutomaton], clean: bool):
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        automaton, out = shared.value, []
        for value in texts:
            text = value.as_py()
            words = words_of(text)
            spans, items = automaton.scan(words)
            row = {"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(items)}
            if clean and spans:
                while spans:  # what a removal joins may form a new passage
                    text = without_spans(text, spans)
                    spans, _ = automaton.scan(words_of(text))
                row["clean"] = text
            out.append(row)
        return pa.array(out, type=_FOUND_ARROW)

    return scan.asNondeterministic()  # or a filter on the result would run it again


def _scanned(docs: DataFrame, items: DataFrame, window: int, coverage: float, clean: bool, item_id_col: str,
             text_col: str) -> tuple[DataFrame, int]:
    """``docs`` with ``__found``, one result per block of items, and the number
    of blocks. When cleaning, each block works on what the one before has left."""
    docs = docs.withColumn("__found", F.array().cast(f"array<{_FOUND}>"))
    text = text_or_empty(text_col).cast("binary")
    for number, block in enumerate(_item_blocks(items, item_id_col, "text"), 1):
        if number > 1:  # so that no task holds two automata
            docs = settle(docs)
        shared = docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block, window, coverage))
        docs = docs.withColumn("__found", F.concat("__found", F.array(_scanner(shared, clean)(text))))
        if clean:
            left = F.element_at("__found", -1)["clean"]
            docs = docs.withColumn(text_col, F.coalesce(left.cast("string"), text_col))
    return docs, number


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = 1.0,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside a
    leaked passage) and ``items`` (ids of the test items found, sorted as text).

    A passage leaks if it has ``window`` consecutive words of an item, or at
    least ``coverage`` of an item that is shorter. Null and empty texts have no
    words; repeated rows stay; without items nothing is hit.
    """
    found, _ = _scanned(docs.select(id_col, text_col), items, window, coverage, False, item_id_col, text_col)
    spans = F.array_sort(F.flatten(F.transform("__found", lambda f: f["spans"])))
    state = "struct<words: bigint, last: bigint>"
    hit = F.aggregate(
        spans, F.struct(F.lit(0), F.lit(0)).cast(state),
        lambda s, x: F.struct(s["words"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["last"])),
                              F.greatest(s["last"], x["end"])).cast(state))["words"]
    return found.select(id_col, F.col("__found")[0]["n_words"].alias("n_words"), hit.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten(F.transform("__found", lambda f: f["items"]))))
                        .alias("items"))


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = 1.0,
                 text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """``docs`` with leaked passages cut out of the text.

    A document of which no word is left goes; one that had none stays. All
    other columns and rows are unchanged.
    """
    cut, blocks = _scanned(docs, items, window, coverage, True, item_id_col, text_col)
    changed = F.exists("__found", lambda f: f["clean"].isNotNull())
    has_words = F.col(text_col).rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]")
    if blocks == 1:
        return cut.where(~changed | has_words).select(docs.columns)
    # What one block's removal joins may be a passage of another block, so changed
    # documents are scanned again until nothing is left to cut.
    cut = settle(cut)
    done = cut.where(~changed).select(docs.columns)
    while not (left := cut.where(changed & has_words).select(docs.columns)).isEmpty():
        cut = settle(_scanned(left, items, window, coverage, True, item_id_col, text_col)[0])
        done = done.unionByName(cut.where(~changed).select(docs.columns))
    return done


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
