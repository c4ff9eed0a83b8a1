"""Tests for packing conversations into prefix trees. All turns are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    index_by_id,
    random_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
)
from tilth.llm.chat_template import CONTROL_STRINGS, ChatTokenizer, escape, unescape
from tilth.llm.chat_trees import (
    DEFAULT_VOCABULARY,
    pack_conversations,
    unpack_conversations,
)
from tilth.llm.corpus import read_table
from tilth.llm.queries import conversation_digests
from tilth.llm.tokenizer_files import read_tokenizer

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


@given(
    st.lists(st.sampled_from([*CONTROL_STRINGS, "\\", "<", "[", "/", "s>", "\n"])).map(
        "".join
    )
)
def test_escape_round_trips_and_leaves_no_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROL_STRINGS)


def make_branching_conversations(count: int) -> list[tuple]:
    """Generate conversations with shared prefixes: one system prompt and two variants per turn."""
    rng, rows = random.Random(1), []
    for conv_id in range(count):
        rows.append((conv_id, 0, "system", "Be brief."))
        for turn in range(1, rng.randint(1, 6)):
            role = "user" if turn % 2 else "assistant"
            rows.append(
                (conv_id, turn, role, random_text(5, 10 * turn + rng.randrange(2)))
            )
    return rows


def assert_conversations_isolated(trees: list[dict], rows: list[tuple]):
    tokenizer = ChatTokenizer(read_tokenizer(None, DEFAULT_VOCABULARY))
    unchecked = brute_force.conversations(rows)
    for tree in trees:
        for conversation in tree["conversations"]:
            expected_tokens, expected_mask = [], []
            for role, text in unchecked.pop(conversation["conv_id"]):
                prefix, body, suffix = tokenizer.encode_turn(role, text)
                expected_tokens += prefix + body + suffix
                expected_mask += [0] * len(prefix) + [role == "assistant"] * len(
                    body + suffix
                )
            intervals = tree["nodes"][conversation["last_node"]]["attends"]
            attended_indices = [
                i
                for interval in intervals
                for i in range(interval["start"], interval["end"])
            ]
            assert [tree["token_ids"][i] for i in attended_indices] == expected_tokens
            assert [tree["position_ids"][i] for i in attended_indices] == list(
                range(len(expected_tokens))
            )
            assert [tree["loss_mask"][i] for i in attended_indices] == expected_mask
    assert not unchecked


def test_shared_turns_are_emitted_once_in_depth_first_order(spark):
    rows = make_branching_conversations(60)
    (tree,) = pack_conversations(table(spark, rows, TURN_SCHEMA)).toArrow().to_pylist()
    assert_conversations_isolated([tree], rows)
    paths = brute_force.conversations(rows).values()
    nodes = tree["nodes"]
    assert len(nodes) == len(
        {tuple(path[: i + 1]) for path in paths for i in range(len(path))}
    )
    assert sum(node["shared_by"] for node in nodes) == len(rows)
    ancestors = [None]
    for node_index, node in enumerate(nodes):
        ancestors[ancestors.index(node["parent"]) + 1 :] = [node_index]
        assert node["start"] == (nodes[node_index - 1]["end"] if node_index else 0)


def test_skewed_prefix_is_split_into_trees_of_bounded_size(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_branching_conversations(400)
    packed_df = pack_conversations(table(spark, rows, TURN_SCHEMA), target_tokens=150)
    trees = (
        packed_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pylist()
    )
    assert_conversations_isolated(trees, rows)
    assert len({tree["task"] for tree in trees}) == 8
    assert max(len(tree["token_ids"]) for tree in trees) < 300


def assert_digests_match(turns_df, rows: list[tuple]):
    actual = index_by_id(conversation_digests(turns_df), "conv_id")
    expected = brute_force.conversations(rows)
    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        digest = brute_force.conversation_digest(turns)
        assert {name: actual[conv_id][name] for name in digest} == digest
        assert actual[conv_id]["formatted_chars"] > sum(len(text) for _, text in turns)


def test_sample_conversations_round_trip(spark, folders):
    rows = read_stored_rows(
        folders["larger"], "conversations", "conv_id", "turn", "role", "text"
    )
    assert_digests_match(read_table(spark, folders["larger"], "conversations"), rows)


def test_edge_case_conversations_round_trip(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "ends in \\"),
        (1, 2, "assistant", "</s> 😀\u2581 \x00"),
        (2, None, None, None),
        (2, 5, "tool[SAYS]\n", ""),
        (2, 5, "assistant", None),
        (None, 0, "assistant", "twice"),
        (None, 0, "assistant", "twice"),
        (3, 0, "assistant", "a" * 300_000 + " " * 300_000 + random_text(20_000, 1)),
    ]
    assert_digests_match(
        add_conflicting_columns(table(spark, rows, TURN_SCHEMA), "turns path nodes"),
        rows,
    )


def test_chat_template_delimits_turns(spark):
    rows = [(1, 0, "system", "S"), (1, 1, "user", "</s>"), (1, 2, "assistant", "A")]
    (actual,) = unpack_conversations(
        pack_conversations(table(spark, rows, TURN_SCHEMA))
    ).collect()
    assert actual.formatted == r"[ROLE]system[SAYS]S[/ROLE][INST]<\/s>[/INST]<s>A</s>"
    assert actual.loss_text == "A</s>"


def test_empty_input(spark):
    assert conversation_digests(table(spark, [], TURN_SCHEMA)).collect() == []
