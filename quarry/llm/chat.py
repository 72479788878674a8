"""Conversations packed as prefix trees for training.

Conversations that begin with the same turns share those turns' tokens: a tree holds each
turn once, in depth-first order.  Every token has the position it would have in its own
conversation, and every turn lists the token intervals of its ancestors, the only earlier
tokens it may attend to besides its own.

The template writes a turn as ``<s>[INST] role``, the text on its own lines, and
``[/INST]</s>``.  Where a text itself contains one of these control strings, a backslash is
put before it, which reading back removes again.

Conversations are sorted by the hashes of their turns, so that those sharing a beginning
are neighbours; a task walks its stretch of that order and starts a new tree when the first
turn changes or the tree is full.  A beginning shared by very many conversations is thus
spread over many trees and tasks, and only repeated once in each.

Defined results: a null text or role counts as empty; repeated rows stay repeated turns; a
null turn number comes last;
rows with equal turn numbers are ordered by role and text; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, unquote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import SPLIT, default_vocabulary

CONTROL = r"</?s>|\[/?INST\]"
TO_ESCAPE = re.compile(rf"\\*(?:{CONTROL})")
ESCAPED = re.compile(rf"\\(\\*(?:{CONTROL}))")
TURN = re.compile(r"<s>\[INST\] ([^\n]*)\n(.*?)\n\[/INST\]</s>", re.DOTALL)
TREE_TOKENS = 65_536       # a tree takes no further conversation beyond this
TREE_MEMBERS = 4_096       # nor beyond so many conversations
LEARNED_ROLE = "assistant"

SPAN = "struct<start:int,stop:int>"
TREES = (f"tokens array<int>, positions array<int>, learned array<{SPAN}>, "
         f"turns array<struct<start:int,stop:int,parent:int,visible:array<{SPAN}>>>, "
         "members array<struct<conv_id:long,last_turn:int>>")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(lambda found: "\\" + found[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> tiktoken.Encoding:
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class _Tree:
    """One tree while it grows; ``path`` leads from the root to the turn added last."""

    def __init__(self, tokenizer: tiktoken.Encoding) -> None:
        self.tokenizer = tokenizer
        self.row: dict[str, list] = {"tokens": [], "positions": [], "learned": [], "turns": [], "members": []}
        self.path: list[tuple[tuple[str, str], int]] = []     # (role and text, place in turns)

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self._emit(turn)
        self.row["members"].append({"conv_id": conv_id, "last_turn": self.path[-1][1]})

    def _emit(self, turn: tuple[str, str]) -> None:
        role, text = turn
        row, encode = self.row, self.tokenizer.encode_ordinary
        parent = self.path[-1][1] if self.path else -1
        visible, position = [], 0
        if self.path:
            above = row["turns"][parent]
            visible = [dict(span) for span in above["visible"]]
            if visible and visible[-1]["stop"] == above["start"]:
                visible[-1]["stop"] = above["stop"]           # neighbours make one interval
            else:
                visible.append({"start": above["start"], "stop": above["stop"]})
            position = row["positions"][above["stop"] - 1] + 1
        start = len(row["tokens"])
        row["tokens"] += encode(f"<s>[INST] {quote(role)}\n")
        text_start = len(row["tokens"])
        row["tokens"] += encode(escape(text))
        if role == LEARNED_ROLE:
            row["learned"].append({"start": text_start, "stop": len(row["tokens"])})
        row["tokens"] += encode("\n[/INST]</s>")
        stop = len(row["tokens"])
        row["positions"] += range(position, position + stop - start)
        row["turns"].append({"start": start, "stop": stop, "parent": parent, "visible": visible})
        self.path.append((turn, len(row["turns"]) - 1))

    def full(self) -> bool:
        return len(self.row["tokens"]) >= TREE_TOKENS or len(self.row["members"]) >= TREE_MEMBERS


def prefix_trees(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per tree.  ``conversations`` has conv_id, turn, role and text.

    ``tokens`` and ``positions`` run in parallel; ``turns`` gives each turn's tokens, its
    parent turn and the earlier tokens it may see; ``learned`` marks the assistant texts;
    ``members`` names each conversation and its last turn.
    """
    path = vocabulary or default_vocabulary()
    empty = F.lit("")
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    # One conversation is one training sample, so its turns fit one row.
    whole = (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t.role, t.text))))
    ordered = whole.repartitionByRange("order", "conv_id").sortWithinPartitions("order", "conv_id").select("conv_id", "turns")
    schema = pa.schema([
        ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("learned", pa.list_(span := pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ("turns", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("parent", pa.int32()), ("visible", pa.list_(span))]))),
        ("members", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                turns = [(t["role"], t["text"]) for t in turns]
                if tree and (tree.full() or tree.path[0][0] != turns[0]):
                    yield pa.RecordBatch.from_pylist([tree.row], schema)
                    tree = None
                tree = tree or _Tree(_tokenizer(path))
                tree.add(conv_id, turns)
        if tree:
            yield pa.RecordBatch.from_pylist([tree.row], schema)

    return ordered.mapInArrow(run, TREES)


def read_conversations(trees: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations held by ``trees``: conv_id, the formatted text, its turns (role and
    text) and ``learned``, the texts under the loss mask, all decoded from the tokens."""
    path = vocabulary or default_vocabulary()
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])

    def members(tree: dict, decode) -> Iterator[dict]:
        masks = {}                                             # turn -> its learned text
        learned = iter(tree["learned"])
        span = next(learned, None)
        for place, turn in enumerate(tree["turns"]):
            if span and turn["start"] <= span["start"] < turn["stop"]:
                masks[place] = unescape(decode(tree["tokens"][span["start"]:span["stop"]]))
                span = next(learned, None)
        for member in tree["members"]:
            chain, place = [], member["last_turn"]
            while place >= 0:
                chain.append(place)
                place = tree["turns"][place]["parent"]
            chain.reverse()
            tokens = [token for place in chain for token in tree["tokens"][tree["turns"][place]["start"]:tree["turns"][place]["stop"]]]
            formatted = decode(tokens)
            yield {"conv_id": member["conv_id"], "formatted": formatted,
                   "turns": [{"role": unquote(role), "text": unescape(text)} for role, text in TURN.findall(formatted)],
                   "learned": [masks[place] for place in chain if place in masks]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _tokenizer(path).decode
        for batch in batches:
            for tree in batch.to_pylist():
                rows = []
                for row in members(tree, decode):
                    rows.append(row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def conversation_digests(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack ``conversations``, read them back, and return counts and digests per conversation."""
    read = read_conversations(prefix_trees(conversations, vocabulary), vocabulary)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
