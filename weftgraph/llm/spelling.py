"""Spelling variants: words one edit apart, found through pivotal bigrams.

Bigrams have one order for all words, rare ones first. A word's prefix is its
first three bigrams in that order, with ties. One edit breaks at most two
bigrams that overlap, so of two disjoint ones (the pivots) one survives in the
other word, and of any two words one has a surviving pivot in the other's
prefix. A surviving pivot has untouched text on one side and, the edit being
either in the first or in the second half of the other side, half of that side
untouched too. Pivots and prefix bigrams are joined on the bigram, its
position and that text; what the join finds is then verified.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, settle

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 4  # code points below which a word may lack two disjoint bigrams in its prefix
BUCKETS = 65_521  # bigram counts are kept by remainder, so their table has a fixed size
_WORDS_HELD = 1 << 20


# ---- words of the documents

def misspelled(doc_id: object, word: str, one_in: int) -> str:
    """``word`` as document ``doc_id`` writes it: one in ``one_in`` loses a
    letter, always the same for the same document and word."""
    draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if draw % one_in:
        return word
    at = draw % len(word)
    return word[:at] + word[at + 1:]


def document_words(docs: DataFrame, shortest: int = 7, least: int = 2, one_in: int = 31, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(``word``, ``n``): words of whole texts and how often they occur.

    Words are runs of Latin letters with A-Z lower-cased, of at least
    ``shortest`` code points, that occur ``least`` times or more. Some lose a
    letter (``misspelled``). Null and empty texts have no words; repeated rows
    count each; a null id is taken as empty.
    """
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py().lower().decode()  # lower() of bytes changes A-Z alone
                for word, n in Counter(map(re.Match.group, run.finditer(text))).items():
                    held[misspelled(doc_id, word, one_in)] += n
                if len(held) > _WORDS_HELD:
                    yield rows()
                    held.clear()
        yield rows()

    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).cast("binary"))
    return (texts.mapInArrow(count, "word string, n long").where(F.length("word") >= shortest)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


# ---- bigrams, prefixes and pivots

def bigram_codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of every bigram of all words, and where each word's begin."""
    lengths = np.array([len(w) for w in words.to_pylist()], dtype=np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    inner = np.ones(len(letters), dtype=bool)
    inner[np.cumsum(lengths) - 1] = False  # a word's last letter starts no bigram
    at = np.flatnonzero(inner)
    return letters[at] << 21 | letters[at + 1], np.r_[0, np.cumsum(lengths - 1)]


def bigram_ranks(words: DataFrame) -> np.ndarray:
    """Rank of each bucket of bigrams, the rarest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(bigram_codes(batch.column(0))[0] % BUCKETS, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in words.select("word").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    ranks = np.empty(BUCKETS, dtype=np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BUCKETS)
    return ranks


def prefix_and_pivots(order: list[int]) -> tuple[list[int], tuple[int, int], int]:
    """Positions of a word's prefix bigrams, its two pivots, and the last place
    in the order that the prefix reaches. ``order`` has the place of each
    bigram by position.

    The pivots are the disjoint pair of prefix bigrams of the least summed
    rank, built from the best single bigram that ends before each position.
    """
    last = sorted(order)[2]
    prefix = [at for at, place in enumerate(order) if place <= last]
    best, pair, done = None, None, 0
    for at in prefix:
        while prefix[done] + 2 <= at:
            single = (order[prefix[done]], prefix[done])
            best = min(best or single, single)
            done += 1
        if best:
            both = ((best[0] >> 42) + (order[at] >> 42), best[1], at)
            pair = min(pair or both, both)
    return prefix, pair[1:], last


def untouched(word: str, at: int, edit_right: bool, length: int) -> Iterator[str]:
    """The two keys of the bigram at ``at`` for a word of ``length`` letters,
    when the edit lies to its right (or left) and so in one half of that side."""
    if edit_right:
        whole, rest = word[:at + 2], word[at + 2:]
    else:
        whole, rest = word[at:], word[:at]
    side = length - len(whole)
    half = side // 2
    if side >= 0:
        place = f"{'>' if edit_right else '<'}{length} {len(whole)} {whole}"
        yield f"{place} {rest[:half]}"
        if len(rest) >= side - half:
            yield f"{place}  {rest[len(rest) - (side - half):]}"


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct words that differ by one inserted,
    deleted or replaced code point, each pair once and in no set order.

    ``words`` has distinct values in ``word``; nulls and words under
    ``SHORTEST`` code points have no partners.
    """
    words = words.select("word").where(F.length("word") >= SHORTEST)
    ranks = bigram_ranks(words)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                some = batch.column(0).slice(start, 4096)
                codes, starts = bigram_codes(some)
                order = (ranks[codes % BUCKETS] << 42 | codes).tolist()
                keys, owners, lasts, pivotal = [], [], [], []
                for i, word in enumerate(some.to_pylist()):
                    prefix, (first, second), last = prefix_and_pivots(order[starts[i]:starts[i + 1]])
                    before, n = len(keys), len(word)
                    for length in (n - 1, n, n + 1):  # any edit is right of the first pivot or left of the second
                        keys.extend(untouched(word, first, True, length))
                        keys.extend(untouched(word, second, False, length))
                    pivots = len(keys) - before
                    for at in prefix:
                        keys.extend(untouched(word, at, True, n))
                        keys.extend(untouched(word, at, False, n))
                    found = len(keys) - before
                    owners += [word] * found
                    lasts += [last] * found
                    pivotal += [True] * pivots + [False] * (found - pivots)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(owners, pa.string()),
                                                  pa.array(lasts, pa.int64()), pa.array(pivotal)],
                                                 ["key", "word", "last", "pivotal"])

    entries = settle(words.mapInArrow(keyed, "key string, word string, last long, pivotal boolean")
                     .withColumn("key", F.xxhash64("key")))
    pivots = entries.where("pivotal").select("key", F.col("word").alias("a"), F.col("last").alias("last_a"))
    prefixes = entries.where("not pivotal").select("key", F.col("word").alias("b"), F.col("last").alias("last_b"))
    return (pivots.join(prefixes, "key").where("last_a <= last_b and a <> b and levenshtein(a, b, 1) = 1")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


# ---- forms

def roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for rows (``word``, ``form``) without cycles: the
    last word that following forms leads to. Each round doubles the step."""
    steps = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settle(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``words`` (``word``, ``n``; distinct words) with the usual form of each.

    ``form`` is the near word with the largest ``n`` (ties: first in code-point
    order) if it occurs at least ``ratio`` times as often, else null; ``root``
    follows forms to the last one; ``n_near`` counts near words and ``form_n``
    is the form's ``n``. ``ratio`` is over 1, so forms never lead in a circle.
    """
    if ratio <= 1:
        raise ValueError("ratio must be over 1")
    words = settle(words.select("word", "n"))
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.join(words.select(F.col("word").alias("b"), "n"), "b")
    best = (counted.groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best")))
    usual = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    formed = settle(words.join(best, "word", "left")
                    .select("word", F.when(usual, F.col("best.b")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(usual, -F.col("best.less")).alias("form_n")))
    return (formed.join(roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual form of every repeated word of at least seven letters."""
    return variants(document_words(read_table(spark, tables_dir, "documents")))
