"""Token counts under a unigram vocabulary, worked out once per shared prefix.

The best segmentation of a word depends, up to any character, on the part
before it. Words are therefore put into a trie whose nodes keep the forward
score of their prefix, so words with a common beginning share that work.
"""

from __future__ import annotations

import math
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import read_table, text_or_empty

WORD_START = "▁"  # how the vocabulary marks the beginning of a word
BYTE_SCORE = -20.0  # log-probability of one byte of a character without a piece
_MOST_NODES = 1_000_000  # then a task starts a new trie; results do not change
_LONG_WORD = 256  # longer words share little and stay outside the trie


def read_vocabulary(path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece model file.

    The file ranks its pieces, it has no probabilities, so they follow Zipf's
    law over the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - norm for rank, piece in enumerate(pieces, start=1)}


class PrefixTrie:
    """Forward scores of every prefix seen, and token counts of whole words."""

    def __init__(self, scores: dict[str, float]):
        # Every ending of a piece; those that are no piece themselves have None.
        self.endings: dict[str, float | None] = {p[i:]: None for p in scores for i in range(len(p))} | scores
        self.longest = max(map(len, scores), default=1)
        self.clear()

    def clear(self) -> None:
        # The nodes, each under the prefix it stands for: (score, minus the
        # number of tokens) of the best segmentation. Ties go to fewer tokens.
        self.nodes: dict[str, tuple[float, int]] = {"": (0.0, 0)}
        self.counts: dict[str, int] = {}

    def _forward(self, text: str, end: int, before: list[tuple[float, int]]) -> tuple[float, int]:
        """The result of ``text[:end]``; ``before`` ends with those of the
        prefixes one, two, ... characters shorter, last first."""
        best, endings = None, self.endings
        for length in range(1, end + 1):
            piece = endings.get(text[end - length:end], 0)
            if not piece:
                if piece is None:
                    continue
                break
            score, tokens = before[-length]
            reached = (score + piece, tokens - 1)
            if best is None or reached > best:
                best = reached
        if best is None:
            score, tokens = before[-1]
            size = len(text[end - 1].encode())
            best = (score + size * BYTE_SCORE, tokens - size)
        return best

    def count(self, word: str) -> int:
        """Tokens of one word, stored for the next time. Only the part of the
        word that no earlier word began with is worked out."""
        text, nodes = WORD_START + word, self.nodes
        if len(text) > _LONG_WORD:
            before = [nodes[""]]
            for end in range(1, len(text) + 1):
                near = text[max(0, end - self.longest):end]
                before.append(self._forward(near, len(near), before))
                del before[:-self.longest]
            return -before[-1][1]
        known = len(text)
        while text[:known] not in nodes:
            known -= 1
        before = [nodes[text[:end]] for end in range(max(0, known - self.longest), known + 1)]
        for end in range(known + 1, len(text) + 1):
            before.append(self._forward(text, end, before))
            nodes[text[:end]] = before[-1]
        self.counts[word] = -before[-1][1]
        return self.counts[word]

    def total(self, text: str) -> tuple[int, int]:
        """(words, tokens) of a text."""
        words = text.split()
        if len(self.nodes) > _MOST_NODES:
            self.clear()
        counts = self.counts
        return len(words), sum([counts[w] if w in counts else self.count(w) for w in words])


def with_token_counts(docs: DataFrame, scores: dict[str, float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` (between white space) and ``n_tokens``.

    Null and empty texts have none. Characters without a piece count one token
    per UTF-8 byte. Existing columns of the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PrefixTrie(scores))
    both = pa.struct([("words", pa.int64()), ("tokens", pa.int64())])

    @F.arrow_udf("struct<words: bigint, tokens: bigint>")
    def count(texts: pa.Array) -> pa.Array:
        totals = [shared.value.total(t.as_py()) for t in texts]
        return pa.array([{"words": w, "tokens": t} for w, t in totals], type=both)

    return (docs.withColumn("__count", count(text_or_empty(text_col)))
            .withColumns({"n_words": F.col("__count.words"), "n_tokens": F.col("__count.tokens")}).drop("__count"))


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document, by a SentencePiece model file."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, read_vocabulary(vocabulary or default_vocabulary())).drop("text")
