"""Render conversations as training text, with spans for loss masking.

A template is compiled once and its closures are serialized with the tasks. Control strings inside a
message are escaped reversibly, so no message can end its turn early or inject another turn.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gleanhouse.llm.frames import null_to_empty, integer_divide, stage
from gleanhouse.llm.templates import LOOP_NAMES, RenderOutput, compile_template
from gleanhouse.operators.joins import skew_safe_join
from gleanhouse.operators.ordering import number_rows

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """A template's source, its reserved ``control`` strings and its constants."""

    source: str
    control: tuple[str, ...]
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self.control):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    def escaper(self) -> Callable[[str], str]:
        """Return a function that escapes message text.

        It doubles backslashes and inserts one after the first character of each control string.
        """
        control_patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})" for token in self.control
        ]
        escape_pattern = re.compile("|".join([r"\\", *control_patterns]))
        return lambda text: escape_pattern.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


INSTRUCT = ChatTemplate(
    "{{ bos }}{% for message in messages %}"
    "{% if message.role == 'user' %}[INST]{{ message.content }}[/INST]"
    "{% elif message.role == 'assistant' %}"
    "{% generation %}{{ message.content }}{% endgeneration %}{{ eos }}"
    "{% else %}[ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]"
    "{% endif %}{% endfor %}",
    control=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "[/TEXT]"),
    constants={"bos": "<s>", "eos": "</s>"},
)
CHATML = ChatTemplate(
    "{% for message in messages %}<|im_start|>{{ message.role }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.content }}<|im_end|>{% endgeneration %}"
    "{% else %}{{ message.content }}<|im_end|>{% endif %}\n{% endfor %}"
    "{% if add_generation_prompt %}<|im_start|>assistant\n{% endif %}",
    control=("<|im_start|>", "<|im_end|>"),
    constants={"add_generation_prompt": False},
)
_INSTRUCT_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[TEXT\](?P<other>.*?)\[/TEXT\]"
    r"|(?P<assistant>.*?)</s>",
    re.DOTALL,
)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = INSTRUCT, part_turns: int = 256
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has ``conv_id``, ``part``, ``parts``, ``text`` and ``loss_spans``, the code point
    ranges marked as generation. Conversations are split into parts of at most ``part_turns`` rows,
    so none has to fit in a single task. Concatenate the parts, starting at 0, for the full text.

    Null roles and texts become empty strings, null turns sort last, and null ids form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    if part_turns < 1:
        raise ValueError("A part must hold at least one turn.")
    compiled = compile_template(template.source, template.constants)
    escape = template.escaper()
    arrow_type = to_arrow_type(DataType.fromDDL(_RENDERED_SCHEMA))

    def render_part(messages: list[dict], offset: int, total: int) -> tuple[str, list]:
        output = RenderOutput()
        if offset == 0:
            compiled.opening({}, output)
        for index, row in enumerate(messages, offset):
            loop_values = (
                escape(row["role"]),
                escape(row["text"]),
                index,
                index == 0,
                index == total - 1,
            )
            compiled.message(dict(zip(LOOP_NAMES, loop_values)), output)
        if offset + len(messages) == total:
            compiled.closing({}, output)
        return "".join(output.pieces), output.marked

    @F.arrow_udf(_RENDERED_SCHEMA)
    def render_udf(messages: pa.Array, offsets: pa.Array, totals: pa.Array) -> pa.Array:
        rows = zip(messages, offsets.to_pylist(), totals.to_pylist())
        return pa.array(
            [render_part(part.as_py(), *position) for part, *position in rows],
            arrow_type,
        )

    return (
        _split_into_parts(turns_df, part_turns)
        .withColumn(
            "rendered", render_udf("messages", F.col("part") * part_turns, "total")
        )
        .select("key.conv_id", "part", "parts", "rendered.*")
    )


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` pairs from a conversation, or one part, in ``INSTRUCT`` format."""
    for turn in _INSTRUCT_TURN.finditer(text.removeprefix(INSTRUCT.constants["bos"])):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])


def _split_into_parts(turns_df: DataFrame, part_turns: int) -> DataFrame:
    """Return sorted ``messages`` per ``part``, with the conversation's ``parts`` and ``total`` rows.

    Parts are split by rank because turn numbers may be duplicated, null or sparse. Only long
    conversations need ranks, which are computed with a distributed sort.
    """
    role, text = (
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    message = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("key"), message.alias("message")
    )
    messages = F.sort_array(F.collect_list("message")).alias("messages")
    total = F.count("*").alias("total")
    long_keys_df = stage(
        keyed_df.groupBy("key").agg(total).where(F.col("total") > part_turns)
    )

    single_part_df = (
        skew_safe_join(keyed_df, long_keys_df, ["key"], "left_anti")
        .groupBy("key")
        .agg(messages, total)
    )
    ranked_df = number_rows(
        skew_safe_join(keyed_df, long_keys_df, ["key"], "inner"),
        ["key", "message"],
        "rank",
    )
    min_rank_df = ranked_df.groupBy("key").agg(F.min("rank").alias("start"))
    part = integer_divide(F.col("rank") - F.col("start"), part_turns).alias("part")
    parts_df = (
        skew_safe_join(ranked_df, min_rank_df, ["key"])
        .groupBy("key", "total", part)
        .agg(messages)
    )
    parts_df = parts_df.withColumn(
        "parts", integer_divide(F.col("total") + part_turns - 1, part_turns)
    )
    return single_part_df.withColumns(
        {"part": F.lit(0), "parts": F.lit(1)}
    ).unionByName(parts_df)
