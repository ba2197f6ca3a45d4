"""Format conversations for training using a declarative chat template and a state machine."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, int_div
from seatlens.operators.skew import salted_join
from seatlens.sources.scratch import materialize

START_STATE = "start"
ESCAPE = "\\"

# The state machine processes each conversation in blocks spanning this many turn numbers.
TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, loss masking and allowed role order for a conversation.

    A turn is rendered as `turn_start`, role, `role_end`, text and `turn_end`. These three markers
    and the `reserved` strings are escaped within the role and text. `transitions` maps each state
    to the roles allowed next and the state each role leads to.
    """

    turn_start: str = "<s>"
    role_end: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            START_STATE: {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "asked"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if any(len(control) < 2 or ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        for first, second in product(self.controls, repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (first != second and first in second):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} overlap"
                )
        target_states = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if unknown := {START_STATE, *target_states, *self.final_states} - set(
            self.transitions
        ):
            raise ValueError(f"transitions lacks the states {sorted(unknown)}")

    @property
    def controls(self) -> tuple[str, ...]:
        """Control strings that must be escaped within a turn's role and text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert one after the first character of each control string."""
        pattern = "|".join(map(re.escape, (ESCAPE, *self.controls)))
        return F.regexp_replace(text, f"(?s)(?={pattern})(.)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as (text, loss) segments: header, escaped text and end marker."""
        is_loss_role = role.isin(*self.loss_roles)
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.role_end)
        )
        parts = [
            (header, F.lit(False)),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        ]
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into the original (role, text) turns."""

        def parse_turn(turn: Column) -> Column:
            body = F.substr(turn, F.lit(len(self.turn_start) + 1))
            parts = F.split(body, re.escape(self.role_end))
            role = self.unescape(parts[0])
            text = self.unescape(parts[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, turn, segments, valid, fault_turn).

    A conversation's training text is its segments concatenated in turn order. `valid` indicates
    whether the template allows its role order. If not, `fault_turn` is the first out-of-order turn,
    or null if the conversation only ends early or has a null turn number. Invalid conversations
    are still formatted. Text is never aggregated, so conversations can be of any length.

    A null role or text is rendered as an empty string. Null or unknown roles and null or duplicate
    turn numbers fail validation; duplicate rows are each formatted. Rows with a null `conv_id` are
    invalid. Other columns are ignored, and empty input gives empty output.
    """
    sanitized_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    validation_df = materialize(_validate_turn_order(sanitized_df, template))
    invalid_df = validation_df.filter(~F.col("valid")).drop("_rows")
    return salted_join(
        sanitized_df, invalid_df, ["conv_id"], "left", validation_df
    ).select(
        "conv_id",
        "turn",
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        F.coalesce("valid", F.col("conv_id").isNotNull()).alias("valid"),
        "fault_turn",
    )


def assemble_conversations(formatted_df: DataFrame) -> DataFrame:
    """Aggregate `format_turns` output to one row per conversation, with its `segments` and `text`.

    Null turn numbers sort last, and ties are broken by segments. Each conversation must fit in a
    single row; to write longer ones, sort the turns instead.
    """
    sortable_turn = F.struct(F.col("turn").isNull(), "turn", "segments")
    return (
        formatted_df.groupBy("conv_id")
        .agg(
            F.flatten(F.sort_array(F.collect_list(sortable_turn))["segments"]).alias(
                "segments"
            ),
            F.bool_and("valid").alias("valid"),
            F.min("fault_turn").alias("fault_turn"),
        )
        .withColumn("text", F.array_join("segments.text", ""))
    )


def _validate_turn_order(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return `valid`, `fault_turn` and the row count `_rows` for each conversation.

    Each block of turns is evaluated from every possible state, and only those outcomes are chained,
    so a long conversation is processed in parallel. Each outcome is a (state, fault_turn) struct
    whose state becomes null after an invalid transition.
    """

    def to_map_column(pairs: Mapping[str, Column | str]) -> Column:
        return F.create_map(*(F.lit(item) for pair in pairs.items() for item in pair))

    def make_outcome(state: Column | str, fault_turn: Column | None = None) -> Column:
        return F.struct(F.lit(state), F.lit(fault_turn)).cast(
            "struct<state:string,fault_turn:long>"
        )

    transition_map = to_map_column(
        {state: to_map_column(roles) for state, roles in template.transitions.items()}
    )

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_state = transition_map[acc["state"]][turn["role"]]
        outcome = make_outcome(next_state, F.when(next_state.isNull(), turn["turn"]))
        return F.when(acc["state"].isNull(), acc).otherwise(outcome)

    def apply_block(acc: Column, block: Column) -> Column:
        state_indices = to_map_column(
            {state: i for i, state in enumerate(template.transitions)}
        )
        return F.coalesce(block["outcomes"][state_indices[acc["state"]]], acc)

    is_unique_turn = (F.count("*") == 1) & F.col("turn").isNotNull()
    steps_df = turns_df.groupBy("conv_id", "turn").agg(
        F.when(is_unique_turn, F.min("role")).alias("role"), F.count("*").alias("_rows")
    )
    blocks_df = steps_df.groupBy(
        "conv_id", int_div(F.col("turn"), TURNS_PER_BLOCK).alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role"))).alias("steps"),
        F.sum("_rows").alias("_rows"),
    )
    outcomes = F.array(
        *(
            F.aggregate("steps", make_outcome(state), apply_turn)
            for state in template.transitions
        )
    )
    sortable_block = F.struct(
        F.col("block").isNull(), "block", outcomes.alias("outcomes")
    )
    return (
        blocks_df.groupBy("conv_id")
        .agg(
            F.aggregate(
                F.sort_array(F.collect_list(sortable_block)),
                make_outcome(START_STATE),
                apply_block,
            ).alias("end"),
            F.sum("_rows").alias("_rows"),
        )
        .select(
            "conv_id",
            F.coalesce(
                F.col("end.state").isin(*template.final_states), F.lit(False)
            ).alias("valid"),
            "end.fault_turn",
            "_rows",
        )
    )
