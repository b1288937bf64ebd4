"""Format conversations for supervised fine-tuning using only DataFrame operations.

A ``ChatTemplate`` defines the turn delimiters, the roles that contribute to the loss, and a finite-state machine
over roles that validates turn order. Each turn is rendered as text segments, each with a loss flag. Control
strings in roles and texts are escaped, so content cannot inject a turn.

``format_turns`` and ``check_turn_order`` scale to conversations of any length. Only ``format_conversations``,
which returns one row per conversation, requires a whole conversation to fit in a single task.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE_CHAR = "\\"
# The state machine runs on chunks of 2**TURN_CHUNK_BITS turn numbers, which may be processed by different tasks.
TURN_CHUNK_BITS = 10


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``, ``turn_gap``. Defaults to ChatML."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    turn_gap: str = "\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    start_state: str = "opening"
    # Allowed transitions as (state, role, next state).
    transitions: tuple[tuple[str, str, str], ...] = (
        ("opening", "system", "briefed"),
        ("opening", "user", "asked"),
        ("briefed", "user", "asked"),
        ("asked", "assistant", "answered"),
        ("answered", "user", "asked"),
        ("answered", "tool", "asked"),
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        if len(self.role_end) != 1 or min(map(len, self.controls)) < 2:
            raise ValueError(
                "role_end must be one character, and the turn markers at least two"
            )
        fixed_text = (
            self.role_end
            + self.turn_gap
            + "".join(control[1:] for control in self.controls)
        )
        if ESCAPE_CHAR in fixed_text or any(
            control[0] in fixed_text + ESCAPE_CHAR for control in self.controls
        ):
            raise ValueError(
                "a marker's first character must not recur in the template, nor a backslash occur"
            )
        if self.turn_start.startswith(self.turn_end) or self.turn_end.startswith(
            self.turn_start
        ):
            raise ValueError("neither turn marker may begin with the other")
        if any(self.role_end in control for control in self.controls):
            raise ValueError("role_end must not occur in a turn marker")

    @property
    def controls(self) -> tuple[str, str]:
        """The control strings reserved for the template, which must be escaped in content."""
        return self.turn_start, self.turn_end


CHATML = ChatTemplate()


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render each (``conv_id``, ``turn``, ``role``, ``text``) row as a ``segments`` array of (``text``, ``loss``).

    A null role or text is treated as empty. No shuffle is required.
    """
    role, text = (F.ifnull(name, F.lit("")) for name in ("role", "text"))
    is_loss_role = role.isin(*template.loss_roles)
    escaped_role = F.replace(
        _escape(role, template),
        F.lit(template.role_end),
        F.lit(ESCAPE_CHAR + template.role_end),
    )
    parts = [
        (
            F.concat(
                F.lit(template.turn_start), escaped_role, F.lit(template.role_end)
            ),
            F.lit(False),
        ),
        (_escape(text, template), is_loss_role),
        (F.lit(template.turn_end), is_loss_role & F.lit(template.loss_on_turn_end)),
        (F.lit(template.turn_gap), F.lit(False)),
    ]
    segments = F.array(
        *[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
    )
    return turns.select("conv_id", "turn", segments.alias("segments"))


def check_turn_order(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Validate the roles of each ``conv_id``, ordered by ``turn``, against the template's state machine.

    A conversation is ``valid`` if every turn is an allowed transition, and ``complete`` if it also ends in a final
    state. ``first_violation`` is the first invalid turn. A null role, or a null or duplicate turn number, is
    always invalid.

    Each chunk of turns is first reduced to its end state for every possible start state, and the per-chunk results
    are then composed in order.
    """
    states = F.lit(
        sorted({template.start_state, *(state for _, _, state in template.transitions)})
    )

    def make_accumulator(state: Column, turn: Column | None = None) -> Column:
        # F.aggregate infers the accumulator type from its initial value, so the cast is needed for nullable fields.
        return F.struct(state, F.lit(turn)).cast("struct<state: string, turn: long>")

    def apply_turn(acc: Column, turn: Column) -> Column:
        next_states = [
            F.when((acc["state"] == src) & (turn["role"] == role), dst)
            for src, role, dst in template.transitions
        ]
        return F.when(acc["state"].isNull(), acc).otherwise(
            make_accumulator(F.coalesce(*next_states), turn["turn"])
        )

    def apply_chunk(acc: Column, chunk: Column) -> Column:
        state_index = F.array_position(states, acc["state"]).cast("int")
        return F.when(acc["state"].isNull(), acc).otherwise(
            F.element_at(chunk["outcomes"], state_index)
        )

    unique_role = F.when(
        (F.count("*") == 1) & F.col("turn").isNotNull(), F.max("role")
    ).alias("role")
    run = F.aggregate(
        _collect_sorted("stretch", "outcomes"),
        make_accumulator(F.lit(template.start_state)),
        apply_chunk,
    ).alias("run")
    state = F.col("run.state")
    return (
        turns.groupBy("conv_id", "turn")
        .agg(unique_role)
        .groupBy("conv_id", F.shiftright("turn", TURN_CHUNK_BITS).alias("stretch"))
        .agg(_collect_sorted("turn", "role").alias("turns"))
        .withColumn(
            "outcomes",
            F.transform(
                states,
                lambda start: F.aggregate("turns", make_accumulator(start), apply_turn),
            ),
        )
        .groupBy("conv_id")
        .agg(run)
        .select(
            "conv_id",
            state.isNotNull().alias("valid"),
            F.when(state.isNull(), F.col("run.turn")).alias("first_violation"),
            F.ifnull(state.isin(*template.final_states), F.lit(False)).alias(
                "complete"
            ),
        )
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Build one training example per ``conv_id``, with all its ``segments`` and the ``check_turn_order`` result.

    Invalid conversations are still formatted; filtering them out is up to the caller. Turns are sorted by number,
    nulls last, with ties broken by role and text. Duplicate rows are kept as repeated turns, and rows with a null
    ``conv_id`` are dropped. Empty input gives an empty result.
    """
    segments = F.flatten(_collect_sorted("turn", "segments")["segments"]).alias(
        "segments"
    )
    examples = format_turns(turns, template).groupBy("conv_id").agg(segments)
    return examples.join(check_turn_order(turns, template), "conv_id")


def formatted_text(segments: Column) -> Column:
    """Concatenate an example's segments into its full text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    return _unescape(
        formatted_text(F.filter(segments, lambda segment: segment["loss"]))
    )


def parse_turns(text: Column, template: ChatTemplate = CHATML) -> Column:
    """Parse formatted text back into the exact original ``role`` and ``text`` of each turn."""
    start, role_end, end = map(
        re.escape, (template.turn_start, template.role_end, template.turn_end)
    )
    pattern = F.lit(rf"(?s){start}((?:[^\\{role_end}]++|\\.)*+){role_end}(.*?){end}")
    return F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.regexp_extract_all(text, pattern, 2),
        lambda role, content: F.struct(
            _unescape(role).alias("role"), _unescape(content).alias("text")
        ),
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    """Aggregate a group into an array of structs sorted by ``order_col`` (nulls last), then by ``value_col``."""
    return F.sort_array(
        F.collect_list(
            F.struct(
                F.col(order_col).isNull().alias("unnumbered"), order_col, value_col
            )
        )
    )


def _escape(text: Column, template: ChatTemplate) -> Column:
    """Double every backslash, then insert a backslash after the first character of each control string."""
    escaped = F.replace(text, F.lit(ESCAPE_CHAR), F.lit(ESCAPE_CHAR * 2))
    for control in template.controls:
        escaped = F.replace(
            escaped, F.lit(control), F.lit(control[0] + ESCAPE_CHAR + control[1:])
        )
    return escaped


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")
