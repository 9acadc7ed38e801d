"""Rendering conversations as training text with a loss mask, and reading them back, with SQL functions only."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.llm.corpus import eval_once, or_empty
from rarelens.llm.offsets import exclusive_prefix_sum

_ESCAPE = "&"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that begin a conversation and that open and close the turns of each role.

    A role that is not listed is written out between the first two ``other_role`` strings, and the third closes its
    turn. Within texts and role names, ``&`` and the first character of any control string become character references
    such as ``&#60;``. So no text can open or close a turn, and every text can be restored.
    """

    begin: str = "<s>"
    turns: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]&]+[>\]]", control)
            for control in self._controls
        ):
            raise ValueError(
                "A control string is one pair of <> or [] around other characters"
            )
        if not all([*self._closers, *self.other_role]) or len(
            set(self._controls)
        ) < len(self._controls):
            raise ValueError(
                "Control strings must differ, and every turn needs one that closes it"
            )

    @property
    def _closers(self) -> list[str]:
        return [closer for *_, closer in (*self.turns, self.other_role)]

    @property
    def _controls(self) -> list[str]:
        markers = [
            self.begin,
            *(marker for _, *pair in self.turns for marker in pair),
            *self.other_role,
        ]
        return [marker for marker in markers if marker]

    def escape(self, text: Column) -> Column:
        """Disarm the control strings in a text."""
        for plain in (_ESCAPE, *self._controls):
            text = F.replace(text, F.lit(plain), F.lit(_escape_control_string(plain)))
        return text

    def unescape(self, text: Column) -> Column:
        """Undo `escape`."""
        for plain in (*self._controls, _ESCAPE):
            text = F.replace(text, F.lit(_escape_control_string(plain)), F.lit(plain))
        return text

    def markers(self, role: Column) -> tuple[Column, Column]:
        """What stands before and after the text of a turn."""
        name_start, name_end, turn_end = map(F.lit, self.other_role)
        before = F.concat(name_start, self.escape(role), name_end)
        after = turn_end
        for name, opener, closer in self.turns:
            before = F.when(role == name, opener).otherwise(before)
            after = F.when(role == name, closer).otherwise(after)
        return before, after

    def parse(self, formatted: Column) -> Column:
        """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
        body = F.substr(formatted, F.lit(len(self.begin) + 1))
        up_to_closer = f"(?s).*?(?:{'|'.join(map(re.escape, self._closers))})"
        return F.transform(
            F.regexp_extract_all(body, F.lit(up_to_closer), 0),
            lambda turn: self._parse_turn(turn),
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing in between."""

        def masked(data: Column) -> Column:
            pieces = F.transform(
                loss_spans,
                lambda span: F.substr(
                    data, span["byte_start"] + 1, span["byte_length"]
                ),
            )
            return F.array_join(pieces.cast("array<string>"), "")

        return self.unescape(eval_once(formatted.cast("binary"), masked))

    def _parse_turn(self, turn: Column) -> Column:
        def between(opener: str, closer: str) -> Column:
            return F.substr(
                turn, F.lit(len(opener) + 1), F.length(turn) - len(opener) - len(closer)
            )

        def parsed(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        name_start, name_end, turn_end = self.other_role
        role, text = (
            F.substring_index(between(name_start, turn_end), name_end, side)
            for side in (1, -1)
        )
        result = parsed(self.unescape(role), text)
        for name, opener, closer in self.turns:
            result = F.when(
                turn.endswith(closer), parsed(F.lit(name), between(opener, closer))
            ).otherwise(result)
        return result


def render_messages(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each message of `fold_events` on its own: ``opener``, escaped ``body``, ``closer``, and ``trained``.

    Nothing is shuffled or gathered, so this serves conversations of any length. A null role or text is empty.
    """
    opener, closer = template.markers(or_empty("role"))
    return messages.select(
        "conv_id",
        "position",
        "message_id",
        opener.alias("opener"),
        template.escape(or_empty()).alias("body"),
        closer.alias("closer"),
        (or_empty("role") == template.trained_role).alias("trained"),
    )


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` text, and its ``loss_spans``.

    There is a span for the text of each assistant turn, even an empty one: ``start`` (from 0) and ``length`` in code
    points, and ``byte_start`` and ``byte_length`` in UTF-8. Messages stand by position, nulls last, then by id; those
    without a ``conv_id`` form one conversation. A conversation becomes a single value, which has to fit in one task's
    memory; write longer ones with `render_messages`.
    """
    in_order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("position"), "message_id"
    )
    turn = F.concat("opener", "body", "closer")
    span = []
    for unit, length in (("", F.length), ("byte_", F.octet_length)):
        start = (
            length(F.lit(template.begin))
            + exclusive_prefix_sum(length(turn), in_order)
            + length("opener")
        )
        span += [
            start.cast("int").alias(f"{unit}start"),
            length("body").alias(f"{unit}length"),
        ]

    placed = render_messages(messages, template).select(
        "conv_id",
        F.row_number().over(in_order).alias("number"),
        turn.alias("turn"),
        F.when(F.col("trained"), F.struct(*span)).alias("span"),
    )
    turns = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("number", "turn", "span"))).alias("all")
    )
    return turns.select(
        "conv_id",
        F.concat(F.lit(template.begin), F.array_join("all.turn", "")).alias(
            "formatted"
        ),
        F.array_compact("all.span").alias("loss_spans"),
    )


def digest_conversations(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit rendered conversations by what can be read back from their text and mask alone.

    ``turns_sha256`` digests each turn's role and text, with a line feed after each, and ``loss_sha256`` the trained
    text. Lengths are in code points.
    """
    formatted = F.col("formatted")
    read = rendered.withColumns(
        {
            "turns": template.parse(formatted),
            "trained": template.trained_text(formatted, F.col("loss_spans")),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _escape_control_string(control: str) -> str:
    return f"{_ESCAPE}#{ord(control[0])};{control[1:]}"
