"""Chat formatting: validate turn order with a role state machine and render turns with a template, all in the JVM."""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.llm.columns import text_or_empty

# Initial state of the state machine. Every other state is the role of the previous turn.
START = None
# Conversations are split into chunks of this many turn numbers, which are validated and rendered in parallel.
TURNS_PER_CHUNK = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, allowed role transitions and loss mask settings for a chat format.

    A turn is rendered as ``turn_start``, the role, ``role_end``, the text and ``turn_end``. Inside roles and texts,
    these delimiters, the ``reserved`` strings and ``escape`` itself are encoded as ``escape``, a number and a semicolon.

    Attributes:
        transitions: the roles allowed next in each state.
        final_states: the states in which a conversation is complete.
        trained_roles: the roles whose texts contribute to the loss.
        train_on_turn_end: whether the end delimiter of those texts also contributes to the loss.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]")
    escape: str = "␛"
    transitions: Mapping[str | None, Sequence[str]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final_states: Sequence[str] = ("assistant",)
    trained_roles: Sequence[str] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        controls = list(self._codes())
        if len(self.escape) != 1 or len(controls) != 4 + len(self.reserved):
            raise ValueError(
                "escape must be one character, and all control strings must differ"
            )
        if any(not control or control[0] in "0123456789;" for control in controls):
            raise ValueError(
                "a control string must not be empty or begin with a digit or a semicolon"
            )
        for a, b in itertools.product(controls, repeat=2):
            if (a != b and a in b) or any(
                b.startswith(a[offset:]) for offset in range(1, len(a))
            ):
                raise ValueError(
                    f"the control strings {a!r} and {b!r} can overlap, so texts could not be read back"
                )

    def escaped(self, text: Column) -> Column:
        for control, code in self._codes().items():
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescaped(self, text: Column) -> Column:
        for control, code in reversed(self._codes().items()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for from_state, next_roles in self.transitions.items():
            allowed |= state.eqNullSafe(from_state) & role.isin(*next_roles)
        return allowed

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as header, text and end delimiter segments, each with a ``loss`` flag."""
        is_trained = role.isin(list(self.trained_roles))
        parts = (
            (
                F.concat(
                    F.lit(self.turn_start), self.escaped(role), F.lit(self.role_end)
                ),
                F.lit(False),
            ),
            (self.escaped(text), is_trained),
            (F.lit(self.turn_end), is_trained & F.lit(self.train_on_turn_end)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = F.substring_index(turn, self.turn_end, 1)
            role, text = (
                self.unescaped(F.substring_index(body, self.role_end, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.filter(
                F.split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
            ),
            parse_turn,
        )

    def _codes(self) -> dict[str, str]:
        controls = (
            self.escape,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )
        return {
            control: f"{self.escape}{index};" for index, control in enumerate(controls)
        }


DEFAULT_TEMPLATE = ChatTemplate()


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Validate and render turns (``conv_id``, ``turn``, ``role``, ``text``) without collecting whole conversations.

    Returns one row per turn with ``conv_id``, a 0-based ``position``, ``role``, ``segments`` and whether the role
    transition is ``allowed``. An invalid turn is still rendered, and the state machine continues from its role.

    Turns are ordered by ``turn``, nulls last, then by role and text; duplicate rows are separate turns. A null role or
    text is treated as empty, and rows with a null id form one conversation. Texts are never truncated. Other columns
    are ignored, and empty input gives an empty result.
    """
    chunk_key = F.struct(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        F.floor(F.col("turn") / TURNS_PER_CHUNK).alias("number"),
    )
    chunked_df = turns_df.select(
        chunk_key.alias("stretch"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    chunk_starts_df = (
        chunked_df.groupBy("stretch")
        .agg(
            F.count("*").alias("size"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "stretch",
            (F.sum("size").over(conversation_window) - F.col("size")).alias("earlier"),
            F.lag("last_role").over(conversation_window).alias("entry_state"),
        )
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    with_state_df = chunked_df.join(chunk_starts_df, "stretch").withColumns(
        {
            "position": F.col("earlier") + F.row_number().over(chunk_window) - 1,
            "state": F.coalesce(F.lag("role").over(chunk_window), "entry_state"),
        }
    )
    return with_state_df.select(
        "stretch.conv_id",
        "position",
        "role",
        template.segments(F.col("role"), F.col("text")).alias("segments"),
        template.allows(F.col("state"), F.col("role")).alias("allowed"),
    )


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into one training example per conversation.

    Returns ``conv_id``, the formatted ``text``, its ``segments``, ``first_violation`` (position of the first invalid
    turn), ``valid`` (no invalid turns) and ``complete`` (ends in a final state). Each example is a single row, so use
    ``format_turns`` for conversations that are too large to fit in one.
    """
    chats_df = (
        format_turns(turns_df, template)
        .groupBy("conv_id")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("position", "segments")))[
                    "segments"
                ]
            ).alias("segments"),
            F.min(F.when(~F.col("allowed"), F.col("position"))).alias(
                "first_violation"
            ),
            F.max_by("role", "position")
            .isin(list(template.final_states))
            .alias("complete"),
        )
    )
    return chats_df.select(
        "conv_id",
        F.concat_ws("", F.col("segments.text")).alias("text"),
        "segments",
        "first_violation",
        F.isnull("first_violation").alias("valid"),
        "complete",
    )
