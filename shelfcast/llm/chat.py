"""Repair conversation role sequences at minimum cost and render them for training.

A state machine defines the valid role transitions; its state is the role of the latest message.
Each input turn can move it from any state to any role at a cost, either by starting a message
(after inserting empty ones if needed) or by merging into the latest message, with or without
relabeling. Dynamic programming finds the minimum-cost path to an accepting state.

The costs are matrices that compose under the (min, +) product. A long conversation is therefore
split into blocks, each summarized by one matrix. These matrices determine the states at the block
boundaries, and each block then solves its own segment of the path, at the same total cost as the
unsplit conversation. Only then is the text shuffled into parts of bounded size, which are split at
message boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.llm.frames import prepare_workers
from shelfcast.operators.blocks import (
    max_before,
    sum_after,
    sum_before,
    with_running_totals,
)
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import checkpoint, materialize

_START, _END = 0, -1
_PLAN_SCHEMA = (
    "messages array<struct<role: string, first: int, turns: int>>, "
    "cost double, n_merges int, n_relabels int, n_insertions int"
)
_STEPS_SCHEMA = "array<struct<before: int, after: int, merges: boolean>>"
_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "code", "digest"]
# Fixed overhead per turn, so that empty turns also count toward a part's size.
_TURN_BYTES = 32


def _default_role_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that render a message as ``opening``, role, ``after_role``, text, ``closing``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"


@dataclass(frozen=True)
class PartSizes:
    """Size limits for splitting long conversations.

    Attributes:
        part_bytes: Each part holds the messages that start within a byte range of this size.
        message_bytes: A message stops merging turns beyond this size, since it must fit in a row.
        block_turns: Number of turns a task solves at a time. Does not affect the repair cost.
    """

    part_bytes: int = 2**20
    message_bytes: int = 2**26
    block_turns: int = 1024

    def __post_init__(self) -> None:
        if self.block_turns < 2 or not 0 < self.part_bytes <= self.message_bytes:
            raise ValueError(
                "a block has at least two turns, and a part no more than a message"
            )


@dataclass(frozen=True)
class TurnRules:
    """Valid role sequences and the cost of each edit operation."""

    first: tuple[str, ...] = ("system", "user")
    successors: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_role_transitions
    )
    last: tuple[str, ...] = ("assistant",)
    merge_cost: float = 1.0
    insert_cost: float = 2.0
    relabel_cost: float = 3.0

    @property
    def states(self) -> list[str | None]:
        """The start state, then the roles. A turn's code is its role's index, or 0 if unknown."""
        return [None, *self.successors]

    def _fillers(self, state: int, targets: Sequence[str]) -> list[str] | None:
        """Return the shortest valid role sequence from ``state`` to any of ``targets``."""
        role = self.states[state]
        paths = [
            [next_role] for next_role in (self.successors[role] if role else self.first)
        ]
        for path in paths:
            if path[-1] in targets:
                return path
            paths += [
                [*path, next_role]
                for next_role in self.successors[path[-1]]
                if next_role not in path
            ]
        return None

    def _closing(self, state: int) -> list[str] | None:
        return (
            [] if self.states[state] in self.last else self._fillers(state, self.last)
        )

    def _start_cost(self, state: int, target: int) -> float:
        path = self._fillers(state, [self.states[target]])
        return math.inf if path is None else (len(path) - 1) * self.insert_cost

    def _merges(self, state: int, target: int) -> bool:
        return _START != state == target and self.merge_cost < self._start_cost(
            state, target
        )

    @cached_property
    def costs(self) -> np.ndarray:
        """The minimum cost of each turn's transition, indexed as ``costs[code, state, target]``."""
        states = range(len(self.states))
        transition_costs = [
            [
                (
                    self.merge_cost
                    if self._merges(src, dst)
                    else self._start_cost(src, dst)
                )
                for dst in states
            ]
            for src in states
        ]
        return (
            np.array(transition_costs)
            + self.relabel_cost * (1 - np.eye(len(states)))[:, None, :]
        )

    def cheapest_path(
        self, cost_matrices: np.ndarray, entry_state: int, exit_state: int
    ) -> list[int]:
        """Return the states on the minimum-cost path, including both endpoints.

        An ``exit_state`` of -1 picks the best final state, including the cost of closing messages.
        """
        best_costs = np.where(np.arange(len(self.states)) == entry_state, 0.0, np.inf)
        backpointers = []
        for matrix in cost_matrices:
            totals = best_costs[:, None] + matrix
            backpointers.append(totals.argmin(axis=0))
            best_costs = totals.min(axis=0)
        if exit_state == _END:
            closings = map(self._closing, range(len(self.states)))
            closing_costs = [
                math.inf if roles is None else len(roles) * self.insert_cost
                for roles in closings
            ]
            exit_state = int((best_costs + closing_costs).argmin())
        path = [exit_state]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    def steps(
        self, codes: Sequence[int], entry_state: int, exit_state: int
    ) -> list[tuple[int, int, bool]]:
        """Return (state before, state after, is merged) for each turn on the minimum-cost path."""
        path = self.cheapest_path(self.costs[list(codes)], entry_state, exit_state)
        return [
            (*transition, self._merges(*transition)) for transition in pairwise(path)
        ]

    def repair(self, codes: Sequence[int]) -> dict:
        """Return the minimum-cost repair ``plan`` for a whole conversation."""
        return self.plan(
            codes, self.cheapest_path(self.costs[list(codes)], _START, _END), True
        )

    def plan(
        self, codes: Sequence[int], path: Sequence[int], is_last_part: bool
    ) -> dict:
        """Group consecutive turns into messages, and return them with the edit counts and cost."""
        messages, n_merges = [], 0

        def start_messages(roles: Sequence[str], first_turn: int) -> None:
            messages.extend(
                {"role": role, "first": first_turn, "turns": 0} for role in roles
            )

        for turn_number, (state, target) in enumerate(pairwise(path), 1):
            if messages and self._merges(state, target):
                n_merges += 1
            else:
                target_roles = [self.states[target]]
                start_messages(
                    self._fillers(state, target_roles) or target_roles, turn_number
                )
            messages[-1]["turns"] += 1
        if is_last_part:
            start_messages(self._closing(path[-1]), len(path))
        edit_counts = {
            "n_merges": n_merges,
            "n_relabels": sum(code != state for code, state in zip(codes, path[1:])),
            "n_insertions": sum(not message["turns"] for message in messages),
        }
        cost = np.dot(
            list(edit_counts.values()),
            [self.merge_cost, self.relabel_cost, self.insert_cost],
        )
        return {"messages": messages, "cost": float(cost), **edit_counts}


def _min_plus_product(matrices: np.ndarray) -> list[float]:
    return (
        reduce(lambda a, b: (a[:, :, None] + b).min(axis=1), matrices).ravel().tolist()
    )


def _to_hashable(value: list | int) -> tuple | int:
    return tuple(value) if isinstance(value, list) else value


def _memoized_list_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a function of lists and numbers as an Arrow UDF, memoized within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def memoized_udf(*columns: pa.Array) -> pa.Array:
        cached_func = cache(func)
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [cached_func(*map(_to_hashable, row)) for row in rows], arrow_type
        )

    return memoized_udf


def _with_boundary_states(
    parts: DataFrame, matrix: Column, max_parts: int, fan_in: int, rules: TurnRules
) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` state on its conversation's minimum-cost path.

    ``matrix`` is a part's cost matrix, and no conversation has more than ``max_parts`` parts. Parts
    are combined recursively in groups of ``fan_in``, so no row holds more than ``fan_in`` matrices.
    """
    if max_parts <= 1:
        return parts.withColumns({"entry": F.lit(_START), "exit": F.lit(_END)})
    shape = (-1, len(rules.states), len(rules.states))

    def find_boundaries(
        matrices: tuple[float, ...], entry_state: int, exit_state: int
    ) -> list[tuple[int, int]]:
        path = rules.cheapest_path(np.reshape(matrices, shape), entry_state, exit_state)
        return list(pairwise([*path[:-1], exit_state]))

    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "matrix")))
    groups = materialize(
        parts.select("conv_id", "part", matrix.alias("matrix"))
        .groupBy("conv_id", F.floor(F.col("part") / fan_in).alias("run"))
        .agg(F.flatten(sorted_parts["matrix"]).alias("steps"))
        .withColumnRenamed("run", "part")
    )
    product_udf = _memoized_list_udf(
        lambda matrices: _min_plus_product(np.reshape(matrices, shape)), "array<double>"
    )
    groups = _with_boundary_states(
        groups, product_udf("steps"), math.ceil(max_parts / fan_in), fan_in, rules
    )
    boundaries = _memoized_list_udf(
        find_boundaries, "array<struct<entry: int, exit: int>>"
    )("steps", "entry", "exit")
    part_states = groups.select(
        "conv_id", "part", F.posexplode(boundaries).alias("place", "ends")
    ).select(
        "conv_id", (F.col("part") * fan_in + F.col("place")).alias("part"), "ends.*"
    )
    return parts.join(part_states, ["conv_id", "part"])


def _compute_repair_steps(
    numbered_turns: DataFrame, rules: TurnRules, block_size: int
) -> DataFrame:
    """Return each turn's ``number``, ``offset`` and minimum-cost step, without reading its text."""
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("number", "offset", "code"))
    ).alias("turns")
    block_id = F.floor(F.col("number") / block_size).alias("part")
    blocks = materialize(numbered_turns.groupBy("conv_id", block_id).agg(sorted_turns))
    codes_col = "turns.code"
    matrix = _memoized_list_udf(
        lambda codes: _min_plus_product(rules.costs[list(codes)]), "array<double>"
    )(codes_col)
    with_states = _with_boundary_states(
        blocks, matrix, blocks.agg(F.max("part")).first()[0] + 1, block_size, rules
    )
    with_steps = with_states.withColumn(
        "steps",
        _memoized_list_udf(rules.steps, _STEPS_SCHEMA)(codes_col, "entry", "exit"),
    )
    turns = with_steps.select("conv_id", F.inline(F.arrays_zip("turns", "steps")))
    return materialize(
        turns.select("conv_id", "turns.number", "turns.offset", "steps.*")
    )


def _plan_long_conversations(
    turns: DataFrame, rules: TurnRules, sizes: PartSizes
) -> DataFrame:
    """Split and plan long conversations. Each turn goes to the part where its message starts."""
    running_totals = {
        "number": sum_before(F.lit(1)),
        "offset": sum_before(F.col("size")),
    }
    numbered_turns = with_running_totals(
        materialize(turns.distinct()), ["conv_id"], _TURN_SORT_COLUMNS, running_totals
    )
    numbered_turns = materialize(numbered_turns)
    offset = F.col("offset")
    new_message_offset = F.when(~F.col("merges"), F.col("offset"))
    steps = _compute_repair_steps(numbered_turns, rules, sizes.block_turns)
    steps = with_running_totals(
        steps, ["conv_id"], ["number"], {"start": max_before(new_message_offset)}
    )
    message_start = (
        offset
        - (offset - F.coalesce(new_message_offset, "start")) % sizes.message_bytes
    )
    part_key = F.call_function("div", message_start, F.lit(sizes.part_bytes)).alias(
        "cut"
    )

    turn = F.struct("number", "code", "before", "after", "text")
    # Checkpoint, because the Parquet reader would load thousands of these large rows per batch.
    parts = checkpoint(
        numbered_turns.join(steps.drop("offset"), ["conv_id", "number"])
        .groupBy("conv_id", part_key)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    part_counts = {"part": sum_before(F.lit(1)), "later": sum_after(F.lit(1))}
    path = F.concat(F.slice("turns.before", 1, 1), "turns.after")
    return with_running_totals(parts, ["conv_id"], ["cut"], part_counts).select(
        "conv_id",
        "part",
        (F.col("part") + F.col("later") + 1).alias("n_parts"),
        F.col("turns.text").alias("texts"),
        F.inline(
            F.array(
                _memoized_list_udf(rules.plan, _PLAN_SCHEMA)(
                    "turns.code", path, F.col("later") == 0
                )
            )
        ),
    )


def _plan_conversations(
    turns: DataFrame, rules: TurnRules, sizes: PartSizes
) -> DataFrame:
    """Return each part's plan and ordered, deduplicated ``texts``. Most conversations are one part."""
    conv_sizes = turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    long_conv_ids = materialize(
        conv_sizes.where(F.col("size") > sizes.part_bytes).select("conv_id")
    )
    all_short = long_conv_ids.isEmpty()
    short_conv_turns = (
        turns
        if all_short
        else join_lookup(turns, long_conv_ids, ["conv_id"], "left_anti")
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "text")))
    short_convs = short_conv_turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    short_plans = short_convs.select(
        "conv_id",
        F.lit(0).cast("long").alias("part"),
        F.lit(1).cast("long").alias("n_parts"),
        F.col("turns.text").alias("texts"),
        F.inline(F.array(_memoized_list_udf(rules.repair, _PLAN_SCHEMA)("turns.code"))),
    )
    if all_short:
        return short_plans
    return short_plans.union(
        _plan_long_conversations(
            join_lookup(turns, long_conv_ids, ["conv_id"], "left_semi"), rules, sizes
        )
    )


def format_conversations(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    sizes: PartSizes = PartSizes(),
) -> DataFrame:
    """Repair and render conversations, given as rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Returns roughly one row per ``part_bytes`` of a conversation (usually just one), with columns
    ``conv_id``, ``part`` (0-based), ``n_parts``, ``n_turns``, ``cost``, ``n_merges``,
    ``n_relabels``, ``n_insertions``, ``messages`` and ``rendered``. Each row holds only complete,
    closed messages, and concatenating the parts in order gives the full conversation. A turn's text
    is never split, so a task needs memory of a few times the size of the longest one.

    All text is preserved. Roles are trimmed and case-insensitive, null or unknown roles are
    relabeled, and null text is treated as empty. Rows are deduplicated. Turns with a null number
    sort last, and ties are broken by the order of roles in the rules, then by a hash of role and
    text. The choice between equal-cost repairs is deterministic. Rows with a null ``conv_id`` are
    dropped, and other columns are ignored.
    """
    prepare_workers(turns.sparkSession)
    role = F.lower(F.trim("role"))
    text = F.coalesce("text", F.lit(""))
    role_code = F.array_position(F.lit(rules.states[1:]), role)
    encoded_turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        F.coalesce(role_code, F.lit(0)).cast("int").alias("code"),
        F.xxhash64(role, text).alias("digest"),
        text.alias("text"),
        (F.octet_length(text).cast("long") + _TURN_BYTES).alias("size"),
    )

    def with_text(message: Column) -> Column:
        texts = F.slice("texts", message["first"], message["turns"])
        merged_text = F.array_join(texts, template.between_merged)
        return message.withField("text", merged_text).dropFields("first")

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), message["role"], F.lit(template.after_role)
        )
        return F.concat(header, message["text"], F.lit(template.closing))

    plans = _plan_conversations(encoded_turns, rules, sizes)
    return plans.withColumn("messages", F.transform("messages", with_text)).select(
        "conv_id",
        "part",
        "n_parts",
        F.size("texts").alias("n_turns"),
        "cost",
        "n_merges",
        "n_relabels",
        "n_insertions",
        "messages",
        F.array_join(F.transform("messages", render_message), "").alias("rendered"),
    )
