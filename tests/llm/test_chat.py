"""Test role repair against an exhaustive reference search. All chat turns are synthetic."""

import heapq
import re
from itertools import groupby, pairwise
from random import Random

import pytest

from shelfcast.llm import queries
from shelfcast.llm.chat import PartSizes, ChatTemplate, TurnRules, format_conversations
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, get_data_folder, to_pandas, table

SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", between_merged="+"
)
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", "narrator"]


def compute_min_edit_cost(roles, rules):
    """Return the minimum repair cost, using Dijkstra's algorithm over single edits."""
    frontier, visited = [(0.0, 0, "")], set()
    while True:
        cost, position, last_role = heapq.heappop(frontier)
        if position == len(roles) and last_role in rules.last:
            return cost
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        next_roles = rules.successors.get(last_role, rules.first)
        for role in next_roles:
            heapq.heappush(frontier, (cost + rules.insert_cost, position, role))
        transitions = [(role, 0.0) for role in next_roles] + [
            (last_role, rules.merge_cost)
        ] * bool(last_role)
        for role, step_cost in transitions if position < len(roles) else []:
            step_cost += rules.relabel_cost * (role != roles[position])
            heapq.heappush(frontier, (cost + step_cost, position + 1, role))


@pytest.mark.parametrize(
    ("rules", "sizes"),
    [
        (TurnRules(), PartSizes()),
        (TurnRules(), PartSizes(part_bytes=100, block_turns=4)),
        (
            TurnRules(merge_cost=2.5, relabel_cost=1),
            PartSizes(part_bytes=1, block_turns=7),
        ),
    ],
)
def test_repairs_are_valid_minimize_cost_and_preserve_text(
    spark, as_if_large, rules, sizes
):
    rng = Random(0)
    chats = [rng.choices(ROLES, k=length) for length in [*range(1, 13)] * 10 + [60]]
    rows = [
        (conv_id, 3 * i, role, f"t{i}")
        for conv_id, chat in enumerate(chats)
        for i, role in enumerate(chat)
    ]
    rng.shuffle(rows)
    parts = sorted(
        format_conversations(
            table(spark, rows, SCHEMA), rules, COMPACT_TEMPLATE, sizes
        ).collect()
    )
    for part in parts:
        assert re.fullmatch(r"(\[\w+:[t\d+]*\])+", part.rendered)
        *leading_turn_counts, _ = [
            message.turns for message in part.messages if message.turns
        ]
        assert 34 * sum(leading_turn_counts) < sizes.part_bytes
    for roles, (_, chat_parts) in zip(
        chats, groupby(parts, lambda part: part.conv_id), strict=True
    ):
        chat_parts = list(chat_parts)
        rendered = "".join(part.rendered for part in chat_parts)
        assert all(
            (part.part, part.n_parts) == (i, len(chat_parts))
            for i, part in enumerate(chat_parts)
        )
        assert re.findall(r"t\d+", rendered) == [f"t{i}" for i in range(len(roles))]
        repaired_roles = re.findall(r"\[(\w+):", rendered)
        assert repaired_roles[0] in rules.first and repaired_roles[-1] in rules.last
        assert all(
            next_role in rules.successors[prev_role]
            for prev_role, next_role in pairwise(repaired_roles)
        )
        assert sum(part.cost for part in chat_parts) == compute_min_edit_cost(
            roles, rules
        )


def test_handles_each_edit_type_and_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        *[(1, 0, "user", "a"), (1, 1, " USER ", "b"), (1, 2, "assistant", "c")],
        *[(2, 0, "assistant", long_text)],
        *[(3, None, "assistant", "z"), (3, 5, None, None)],
        *[(4, 0, "assistant", "b"), (4, 0, "user", "a"), (4, 0, "user", "a")],
        *[(5, 0, "alice", "hi"), (5, 0, "bob", "hi"), (5, 0, "Bob", "hi")],
        *[(None, 0, "user", "lost")],
    ]
    result_df = format_conversations(
        add_conflicting_columns(table(spark, rows, SCHEMA)), template=COMPACT_TEMPLATE
    )
    expected = [
        (1, 1, 0, 0, "[user:a+b][assistant:c]"),
        (2, 0, 0, 1, f"[user:][assistant:{long_text}]"),
        (3, 0, 1, 0, "[user:][assistant:z]"),
        (4, 0, 0, 0, "[user:a][assistant:b]"),
        (5, 0, 2, 0, "[user:hi][assistant:hi]"),
    ]
    edit_count_cols = ["n_merges", "n_relabels", "n_insertions"]
    assert_same_rows(
        result_df.select("conv_id", *edit_count_cols, "rendered"), expected
    )


def test_splits_oversized_same_role_run_into_valid_messages_without_losing_text(spark):
    turns_df = table(spark, [(1, turn, "user", str(turn)) for turn in range(5)], SCHEMA)
    result_df = format_conversations(
        turns_df, template=COMPACT_TEMPLATE, sizes=PartSizes(40, message_bytes=66)
    )
    expected = [
        "[user:0+1]",
        "[assistant:][user:2+3]",
        "[assistant:][user:4][assistant:]",
    ]
    assert_same_rows(result_df.select("part", "rendered"), list(enumerate(expected)))


def test_sample_conversations_match_reference_costs(spark):
    folder = get_data_folder("sf0.01")
    turns_pdf = to_pandas(queries.read(spark, folder, "conversations")).sort_values(
        "turn"
    )
    expected = [
        (conv_id, len(chat), compute_min_edit_cost(list(chat.role), TurnRules()))
        for conv_id, chat in turns_pdf.groupby("conv_id")
    ]
    result_df = queries.repaired_conversations(spark, folder)
    assert_same_rows(result_df.select("conv_id", "n_turns", "cost"), expected)
