"""Near-duplicate groups by SimHash, with fuzzy keys from the Golay code.

Fingerprints that differ in few bits are found through shared keys. The 64
bits are cut into three segments. Decoding a segment, and each word one bit
away from it, to the nearest codeword of the [23,12] Golay code gives one to
six codeword indices, and two segments up to two bits apart share at least one
of them. Three differing bits either leave one segment untouched and another
with at most one (an exact segment and a codeword index as key), or put one in
each segment (one half of every segment is untouched: those halves as key).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.components import connected_components
from weftgraph.llm.tables import read_table, settle, text_or_empty

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, width
MOST_BITS = 3  # what the keys guarantee to find
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BLOCK = 4096  # fingerprints compared with each other in one step

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_HASHES_AT_ONCE = 1 << 18


# ---- fingerprints

def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text, repeats counted."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = map(xxhash.xxh64_intdigest, grams, repeat(42))
    total, ones = len(words) - shingle + 1, np.zeros((8, 8), dtype=np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        some = np.fromiter(hashes, dtype=np.uint64, count=min(_HASHES_AT_ONCE, total - start))
        for k, column in enumerate(some.view(np.uint8).reshape(-1, 8).T):
            ones[k] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(ones.ravel() * 2 > total, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle: int, text_col: str, into: str) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(found.view(np.int64))

    return docs.withColumn(into, fingerprints(text_or_empty(text_col).cast("binary")))


# ---- keys

def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the high 12 bits, and the error pattern of each remainder."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    errors = np.zeros(2048, dtype=np.uint64)
    for weight in range(4):
        for bits in combinations(range(23), weight):
            pattern = sum(1 << b for b in bits)
            errors[remainder(pattern)] = pattern
    return np.array([remainder(high << 11) for high in range(4096)], dtype=np.uint64), errors


_REMAINDER, _ERROR = _golay_tables()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the one codeword within three bits of each word."""
    return (words ^ _ERROR[_REMAINDER[words >> 11] ^ (words & 0x7FF)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) of every key of each fingerprint."""
    u = np.uint64
    parts = [(prints >> u(first)) & u((1 << width) - 1) for first, width in SEGMENTS]
    rows, keys = [], []
    for kind, (same, near) in enumerate(permutations(range(3), 2)):
        flips = [u(0), *(u(1 << b) for b in range(SEGMENTS[near][1]))]
        found = np.sort(np.stack([codeword_index(parts[near] ^ f) for f in flips]), axis=0)
        new = np.ones(found.shape, dtype=bool)
        new[1:] = found[1:] != found[:-1]
        _, at = np.nonzero(new)
        rows.append(at)
        keys.append(u(kind << 40) | parts[same][at] << u(12) | found[new])
    halves = [((p & u(0x7FF)), (p >> u(11)) | u(1 << 11)) for p in parts]
    for kind, chosen in enumerate(product((0, 1), repeat=3), start=6):
        a, b, c = (halves[i][side] for i, side in enumerate(chosen))
        rows.append(np.arange(len(prints)))
        keys.append(u(kind << 40) | a << u(24) | b << u(12) | c)
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


# ---- links

def spanning_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect what is within ``most_bits``, directly or through
    others of the group; one link fewer than members of each component."""
    rest, links = prints, []
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            close = np.bitwise_count(rest ^ at) <= most_bits
            found, rest = rest[close], rest[~close]
            links += [(at, x) for x in found]
            front.extend(found)
    return links


def _linked(most_bits: int, block: int):
    """Arrow rows (key, print) sorted by key -> links, and the members of
    groups over ``block`` (0: no limit) for a second pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held, count, spilling = None, [], 0, False

        def rows(a, b, key) -> pa.RecordBatch:
            a = np.asarray(a, dtype=np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(a), pa.array(np.asarray(b, dtype=np.uint64).view(np.int64)) if b is not None
                 else pa.nulls(len(a), pa.int64()), pa.array(np.full(len(a), key, dtype=np.int64))], ["a", "b", "key"])

        def close() -> Iterator[pa.RecordBatch]:
            if not spilling and count > 1:
                links = spanning_links(np.concatenate(held), most_bits)
                if links:
                    yield rows(*zip(*links), 0)

        for batch in batches:
            keys = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(keys)]
            inner = slice(1, -1)  # the first and last group may go on in another batch
            pairs = starts[inner][(ends - starts)[inner] == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= most_bits]
            if len(pairs):
                yield rows(prints[pairs], prints[pairs + 1], 0)
            large = np.flatnonzero(ends - starts > 2)
            for i in sorted({0, len(starts) - 1, *large.tolist()}):
                key, some = keys[starts[i]], prints[starts[i]:ends[i]]
                if key != held_key:
                    yield from close()
                    held_key, held, count, spilling = key, [], 0, False
                held.append(some)
                count += len(some)
                if spilling or block and count > block:
                    spilling = True
                    yield rows(np.concatenate(held), None, key)
                    held = []
        yield from close()

    return run


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct values of column ``print`` within
    ``most_bits`` of each other.

    Members of a key's group are compared in one task while they are few. A
    larger group is cut into blocks, and every pair of blocks is a group of its
    own, so nothing is left out and no task holds a large group.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the keys find up to {MOST_BITS} differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for start in range(0, len(values), 8192):
                some = values[start:start + 8192]
                at, keys = fuzzy_keys(some.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[at])], ["key", "print"])

    def link(groups: DataFrame, block: int) -> DataFrame:
        return (groups.repartition("key").sortWithinPartitions("key")
                .mapInArrow(_linked(most_bits, block), "a long, b long, key long"))

    keys = prints.select("print").distinct().mapInArrow(keyed, "key long, print long")
    first = settle(link(keys, BLOCK))
    large = first.where("b is null").select("key", F.col("a").alias("print"))
    blocks = large.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    spread = (large.join(blocks, "key").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "print"))
    return first.where("b is not null").unionByName(link(spread, 0)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` (hex) and ``component_id``, the
    smallest id reachable over links of at most ``most_bits`` differing bits.

    Words are lower-cased (A-Z) and split on white space. Null and empty texts
    have the fingerprint zero and are linked like any other. Repeated rows stay;
    rows with a null id get the component of their fingerprint, if it has ids.
    """
    prints = settle(with_fingerprint(docs.select(id_col, text_col), shingle, text_col, "print")
                    .select(id_col, "print"))
    firsts = prints.groupBy("print").agg(F.min(id_col).alias("first"))
    roots = connected_components(fingerprint_links(prints, most_bits)).withColumnRenamed("node", "print")
    rooted = firsts.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(rooted.join(groups, "root").select("print", "component_id"), "print")
            .select(id_col, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that have a near copy with a smaller id.
    Rows that repeat an id stay together; rows without an id stay."""
    copies = near_duplicates(docs, shingle, most_bits, id_col, text_col).where(F.col("component_id") < F.col(id_col))
    return docs.join(copies.select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
