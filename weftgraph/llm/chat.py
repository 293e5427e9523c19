"""Chat conversations as training sequences that share common beginnings.

Conversations that start with the same turns form a prefix tree. Its turns are
written once each, depth first, so a shared beginning costs its tokens once.
Position ids count from the start of a conversation, and every turn lists the
token intervals of its ancestors, the only earlier tokens it may attend to.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"

# The split pattern that belongs to the byte-level vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
_LEARNED = re.compile(b"\x01+")

SEQUENCE = ("token_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
            "turns array<struct<start: int, end: int, context: array<struct<start: int, end: int>>>>, "
            "conversations array<struct<conv_id: bigint, turn: int>>")


def escape(text: str) -> str:
    """``text`` without control strings: one backslash more inside every ``<|``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line breaks and backslashes are spelled out."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class ChatTokenizer:
    """A byte-level vocabulary with two more ids for the control strings."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        first = max(self.ranks.values()) + 1
        self.start, self.end = first + 1, first + 2

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "encoding"}

    @cached_property
    def encoding(self):
        import tiktoken

        return tiktoken.Encoding("chat", pat_str=_SPLIT, mergeable_ranks=self.ranks,
                                 special_tokens={START: self.start, END: self.end})

    def turn(self, role: str, text: str) -> tuple[list[int], list[bool]]:
        """Token ids of one turn, and which of them are learned."""
        encode = self.encoding.encode_ordinary
        head, body, tail = encode(escape_role(role) + "\n"), encode(escape(text)), encode("\n")
        mask = [False] * (1 + len(head)) + [role == LEARNED_ROLE] * len(body) + [False] * (1 + len(tail))
        return [self.start, *head, *body, self.end, *tail], mask


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Sequence:
    """One training sequence while it grows, and the path of open turns."""

    def __init__(self, tokenizer: ChatTokenizer, most_tokens: int, most_conversations: int):
        self.tokenizer, self.most_tokens, self.most_conversations = tokenizer, most_tokens, most_conversations
        self.clear()

    def clear(self) -> None:
        self.ids: list[int] = []
        self.positions: list[int] = []
        self.mask: list[bool] = []
        self.turns: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conversation: int, turns: list[tuple[str, str]]) -> dict | None:
        """Add a conversation; returns the sequence before it if that is full."""
        shared = self._shared(turns)
        new = [self.tokenizer.turn(*turn) for turn in turns[shared:]]
        full = None
        if self.members and (len(self.members) >= self.most_conversations
                             or len(self.ids) + sum(len(ids) for ids, _ in new) > self.most_tokens):
            full = self.close()
            new = [self.tokenizer.turn(*turn) for turn in turns[:shared]] + new
            shared = 0
        del self.path[shared:]
        for turn, (ids, mask) in zip(turns[shared:], new):
            self._write(turn, ids, mask)
        self.members.append({"conv_id": conversation, "turn": self.path[-1][1] if self.path else None})
        return full

    def _shared(self, turns: list[tuple[str, str]]) -> int:
        count = 0
        for turn, (open_turn, _) in zip(turns, self.path):
            if turn != open_turn:
                break
            count += 1
        return count

    def _write(self, turn: tuple[str, str], ids: list[int], mask: list[bool]) -> None:
        start, context, position = len(self.ids), [], 0
        if self.path:
            parent = self.turns[self.path[-1][1]]
            context = list(parent["context"])
            if context and context[-1]["end"] == parent["start"]:
                context[-1] = {"start": context[-1]["start"], "end": parent["end"]}
            else:
                context.append({"start": parent["start"], "end": parent["end"]})
            position = self.positions[parent["end"] - 1] + 1
        self.ids += ids
        self.mask += mask
        self.positions += range(position, position + len(ids))
        self.path.append((turn, len(self.turns)))
        self.turns.append({"start": start, "end": len(self.ids), "context": context})

    def close(self) -> dict:
        row = {"token_ids": self.ids, "position_ids": self.positions, "loss_mask": self.mask, "turns": self.turns,
               "conversations": self.members}
        self.clear()
        return row


_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SEQUENCE = pa.schema([
    ("token_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
    ("turns", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("context", pa.list_(_INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("turn", pa.int32())]))),
])


def format_conversations(rows: DataFrame, vocabulary: str | None = None, most_tokens: int = 8192,
                         most_conversations: int = 1024) -> DataFrame:
    """Training sequences of all conversations in ``rows`` (conv_id, turn, role, text).

    Turns are ordered by ``turn`` (nulls first), equal ones by role and text;
    repeated rows are turns of their own. Null roles and texts count as empty.
    Other columns are not read, and an empty table gives no sequences.

    A sequence ends before it passes ``most_tokens`` or ``most_conversations``
    (copies add no tokens); the next one repeats the turns it shares. A single
    conversation longer than that stays whole in a sequence of its own.

    Sorting conversations by their turns is the depth-first order of the prefix
    tree. The sort also splits a beginning that very many share over tasks; each
    sequence then repeats it once, so that it is complete by itself.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (rows.select("conv_id", turn.alias("turn")).groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    tokenizer = rows.sparkSession.sparkContext.broadcast(ChatTokenizer(vocabulary or default_vocabulary()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = _Sequence(tokenizer.value, most_tokens, most_conversations)
        for batch in batches:
            for conversation, turns in zip(batch["conv_id"], batch["turns"]):
                full = sequence.add(conversation.as_py(), [(t["role"], t["text"]) for t in turns.as_py()])
                if full:
                    yield pa.RecordBatch.from_pylist([full], _SEQUENCE)
        if sequence.members:
            yield pa.RecordBatch.from_pylist([sequence.close()], _SEQUENCE)

    return (whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .select("conv_id", "turns").mapInArrow(write, SEQUENCE))


def read_conversations(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations in training sequences, from their tokens alone.

    Columns: ``conv_id``, ``turns`` (role and text), ``learned`` (all text under
    the loss mask) and ``formatted`` (the text with its template).
    """
    tokenizer = sequences.sparkSession.sparkContext.broadcast(ChatTokenizer(vocabulary or default_vocabulary()))
    schema = pa.schema([("conv_id", pa.int64()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                        ("learned", pa.string()), ("formatted", pa.string())])

    def conversation(row: dict, member: dict) -> dict:
        decode = tokenizer.value.encoding.decode
        ids, runs, mask = [], [], bytes(row["loss_mask"])
        if member["turn"] is not None:
            last = row["turns"][member["turn"]]
            for part in [*last["context"], last]:
                ids += row["token_ids"][part["start"]:part["end"]]
                runs += [row["token_ids"][slice(*m.span())] for m in _LEARNED.finditer(mask, part["start"], part["end"])]
        formatted = decode(ids)
        return {"conv_id": member["conv_id"], "formatted": formatted,
                "turns": [{"role": unescape_role(r), "text": unescape(t)} for r, t in _TURN.findall(formatted)],
                "learned": "".join(unescape(decode(run)) for run in runs)}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                yield pa.RecordBatch.from_pylist([conversation(row, m) for m in row["conversations"]], schema)

    return sequences.mapInArrow(read, "conv_id bigint, turns array<struct<role: string, text: string>>, "
                                      "learned string, formatted string")


def conversation_digests(rows: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Formats ``rows`` and returns one row per conversation with lengths and
    digests of what can be read back, to check that nothing was lost."""
    back = read_conversations(format_conversations(rows, vocabulary), vocabulary)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
