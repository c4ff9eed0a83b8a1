"""Pack conversations into prefix trees so that a model processes shared prefixes only once.

Each tree is one training sequence whose nodes are turns in depth-first order. A token attends to
its own turn and to the intervals of that turn's ancestors, and keeps the position id it would have
without packing. The model therefore sees each conversation exactly as it would in isolation.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tilth.llm.batches import map_records
from tilth.llm.chat_template import ASSISTANT, ChatTokenizer, parse_turn, unescape
from tilth.llm.columns import text_or_empty
from tilth.llm.tokenizer_files import read_tokenizer

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_TREE_SCHEMA = """token_ids array<int>, position_ids array<int>, loss_mask array<tinyint>,
    nodes array<struct<start: int, end: int, parent: int, shared_by: int,
        attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_node: int>>"""

_UNPACKED_SCHEMA = """conv_id long, turns array<struct<role: string, text: string>>,
    loss_text string, formatted string"""


@dataclass
class _PrefixTree:
    """Prefix tree built depth first. Conversations must be added sorted by their turns."""

    tokenizer: ChatTokenizer
    learn_end_mark: bool
    token_ids: list[int] = field(default_factory=list)
    position_ids: list[int] = field(default_factory=list)
    loss_mask: list[int] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[tuple] = field(default_factory=list)
    # (turn, node index) pairs of the most recently added conversation.
    path: list[tuple[dict, int]] = field(default_factory=list)

    def shared_turns(self, turns: list[dict]) -> int:
        """Return the length of the common prefix of ``turns`` and the current path."""
        mismatches = (
            i for i, ((old, _), new) in enumerate(zip(self.path, turns)) if old != new
        )
        return next(mismatches, min(len(self.path), len(turns)))

    def add(self, conv_id: int, turns: list[dict]) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            self._branch(turn)
        for _, node in self.path:
            self.nodes[node]["shared_by"] += 1
        self.conversations.append((conv_id, self.path[-1][1]))

    def _branch(self, turn: dict) -> None:
        opening, content, closing = self.tokenizer.encode_turn(
            turn["role"], turn["text"]
        )
        parent = self.path[-1][1] if self.path else None
        intervals = [] if parent is None else list(self.nodes[parent]["attends"])
        start, position = len(self.token_ids), sum(
            end - start for start, end in intervals
        )
        self.token_ids += opening + content + closing
        end = len(self.token_ids)
        mask_value = int(turn["role"] == ASSISTANT)
        self.position_ids += range(position, position + end - start)
        self.loss_mask += [0] * len(opening) + [mask_value] * len(content)
        self.loss_mask += [mask_value * self.learn_end_mark] * len(closing)
        follows_parent = intervals and intervals[-1][1] == start
        intervals.append((intervals.pop()[0] if follows_parent else start, end))
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            dict(start=start, end=end, parent=parent, shared_by=0, attends=intervals)
        )

    def as_row(self) -> tuple:
        return (
            self.token_ids,
            self.position_ids,
            self.loss_mask,
            self.nodes,
            self.conversations,
        )


def _sort_by_prefix(turns: DataFrame) -> DataFrame:
    """Group turns into one row per conversation, sorted so that shared prefixes are adjacent.

    Range partitioning limits skew by spreading a common system prompt or first turn over tasks.
    """
    turn = struct(
        "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    )
    sorted_turns = transform(
        sort_array(collect_list(turn)), lambda t: t.dropFields("turn")
    )
    conv_id = col("conv_id").cast("bigint").alias("conv_id")
    conversations = turns.groupBy(conv_id).agg(sorted_turns.alias("turns"))
    keyed = conversations.withColumn("path", transform("turns", lambda t: xxhash64(t)))
    sort_keys = ["path", "conv_id"]
    return (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("path")
    )


def pack_conversations(
    turns: DataFrame,
    vocabulary_path: str | None = None,
    target_tokens: int = 16_384,
    learn_end_mark: bool = True,
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``token_ids``, ``position_ids`` and ``loss_mask`` have one entry per token. The mask is 1 for
    assistant text and, with ``learn_end_mark``, its closing delimiter. Each entry in ``nodes``
    holds a turn's token range, ``parent``, conversation count (``shared_by``) and causal attention
    intervals (``attends``). ``conversations`` maps each conversation to its last node.

    A tree is emitted when its token or conversation count reaches ``target_tokens``, when the first
    turn changes, or at the end of a partition; the next tree repeats any shared turns. Like a
    document, a conversation is held in a single row and is never split.

    Null roles and texts are treated as empty. Null turn numbers sort first, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Empty input produces empty output.
    """
    vocabulary = read_tokenizer(vocabulary_path, DEFAULT_VOCABULARY)

    def build_trees(conversations: Iterator[tuple]) -> Iterator[tuple]:
        tree = _PrefixTree(ChatTokenizer(vocabulary), learn_end_mark)
        for conv_id, conv_turns in conversations:
            is_full = max(len(tree.token_ids), len(tree.conversations)) >= target_tokens
            if tree.conversations and (is_full or not tree.shared_turns(conv_turns)):
                yield tree.as_row()
                tree = _PrefixTree(tree.tokenizer, learn_end_mark)
            tree.add(conv_id, conv_turns)
        if tree.conversations:
            yield tree.as_row()

    return map_records(_sort_by_prefix(turns), build_trees, _TREE_SCHEMA)


def unpack_conversations(
    trees: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Decode each conversation from its packed tree to audit what a model would see.

    Each row has ``conv_id``, its ``turns``, the unescaped ``loss_text`` selected by the loss mask,
    and the ``formatted`` text that its last turn attends to.
    """
    vocabulary = read_tokenizer(vocabulary_path, DEFAULT_VOCABULARY)

    def decode_trees(rows: Iterator[tuple]) -> Iterator[tuple]:
        decode = ChatTokenizer(vocabulary).decode
        for tokens, mask, nodes, conversations in rows:
            turns = [
                parse_turn(decode(tokens[n["start"] : n["end"]].tolist()))
                for n in nodes
            ]
            for conversation in conversations:
                path = [conversation["last_node"]]
                intervals = nodes[path[0]]["attends"]
                attended = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in intervals]
                )
                while (parent := nodes[path[-1]]["parent"]) is not None:
                    path.append(parent)
                yield (
                    conversation["conv_id"],
                    [turns[node] for node in reversed(path)],
                    unescape(decode(tokens[attended][mask[attended] > 0].tolist())),
                    decode(tokens[attended].tolist()),
                )

    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return map_records(projected, decode_trees, _UNPACKED_SCHEMA)
