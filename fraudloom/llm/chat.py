"""Format conversations with any chat template and derive the loss mask from its output.

A template is a black-box function from turns to text. It is applied to successively longer
prefixes of the conversation, and the text each output appends is that turn's span. If an output
doesn't start with the previous one, the template rewrites history, for example by dropping the
reasoning from earlier answers. A mask based on output lengths would then be incorrect.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.llm import chat_template
from fraudloom.llm.chat_template import Turn
from fraudloom.llm.corpus import text_or_empty
from fraudloom.llm.tasks import map_rows
from fraudloom.operators.joins import lookup
from fraudloom.operators.sequences import with_global_row_number
from fraudloom.storage.scratch import materialize

Template = Callable[[Sequence[Turn]], str]

_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)


class Span(NamedTuple):
    """Code point offsets of a turn and its text in the rendered output."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    spans: list[Span]
    rewrites_history: bool


def render_incrementally(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render the turns and compute each turn's span in the output.

    If the template rewrites history, each text is located in the final output instead, and its
    turn's span starts where the previous text ends. Text missing from the output has an empty span.
    """
    spans, output = [], ""
    for n_turns in range(1, len(turns) + 1):
        previous = output
        output = template(turns[:n_turns])
        if not output.startswith(previous):
            return _render_rewritten(template, turns)
        text_span = _locate_text(template, turns[:n_turns], n_turns - 1, output)
        spans.append(Span(len(previous), len(output), *text_span))
    return Rendering(output, spans, False)


def format_conversations(
    df: DataFrame,
    template: Template = chat_template.render,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Format the turns in `df` (conv_id, turn, role, text) as training examples.

    Returns conv_id, part, `formatted`, per-turn `spans`, `loss_spans` (text offsets of turns in
    `loss_roles`) and rewrites_history. Conversations longer than `max_turns` are flagged `is_split`
    and split into zero-indexed parts, so no task has to hold or re-render one in full.

    Turns are ordered by `turn` (nulls last), role and text, and duplicates are kept. A null role
    or text becomes an empty string. Rows with a null conv_id form one conversation. Text is never
    truncated, other columns are ignored, and empty input produces no rows.
    """

    def render_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
        for *keys, roles, texts in parts:
            text, spans, rewrites_history = render_incrementally(
                template, list(map(Turn, roles, texts))
            )
            loss_spans = [
                span[2:] for role, span in zip(roles, spans) if role in loss_roles
            ]
            yield *keys, text, spans, loss_spans, rewrites_history

    message = F.struct(
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    parts = _with_part_number(df.select("conv_id", message.alias("message")), max_turns)
    parts = parts.groupBy("conv_id", "part", "is_split")
    parts = parts.agg(F.sort_array(F.collect_list("message")).alias("turns"))
    return map_rows(
        parts.select("conv_id", "part", "is_split", "turns.role", "turns.text"),
        render_parts,
        "conv_id long, part long, is_split boolean, formatted string, "
        "spans array<struct<start: int, end: int, text_start: int, text_end: int>>, "
        "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean",
    )


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Parse the default template's output and compute checksums to reconcile with the source.

    Returns, per conv_id: n_turns; turns_sha256, over each turn's newline-terminated role and text;
    loss_chars and loss_sha256, over the unescaped text in the loss spans; formatted_chars; and
    rewrites_history. Only split conversations are shuffled. Hashing is sequential, so their parts
    are streamed through the hasher in order.
    """

    def audit_unsplit(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (None, part) if part["is_split"] else (_audit_conversation([part]), None)
            for (part,) in rows
        )

    def audit_split(rows: Iterator[tuple]) -> Iterator[tuple]:
        conversations = groupby((part for (part,) in rows), key=itemgetter("conv_id"))
        return (_audit_conversation(parts) for _, parts in conversations)

    parts = formatted.drop("spans").select(F.struct("*").alias("example"))
    schema = f"audit struct<{_AUDIT_SCHEMA}>, example {parts.dtypes[0][1]}"
    parts = materialize(map_rows(parts, audit_unsplit, schema))
    split_df = (
        parts.filter("audit IS NULL").select("example").repartition("example.conv_id")
    )
    split_df = split_df.sortWithinPartitions("example.conv_id", "example.part")
    unsplit_df = parts.filter("audit IS NOT NULL").select("audit.*")
    return unsplit_df.union(map_rows(split_df, audit_split, _AUDIT_SCHEMA))


def _audit_conversation(parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        conv_id, text = part["conv_id"], part["formatted"]
        for turn in chat_template.parse(text):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = chat_template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        rewrites_history |= part["rewrites_history"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )


def _with_part_number(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add `part` and `is_split`, running a distributed sort only on oversized conversations."""
    oversized = materialize(
        messages.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    unsplit_df = lookup(messages, oversized, ["conv_id"], "anti", match_nulls=True)
    split_df = lookup(messages, oversized, ["conv_id"], "semi", match_nulls=True)
    split_df = with_global_row_number(split_df, ["conv_id", "message"], "number")
    offsets = split_df.groupBy("conv_id").agg(F.min("number").alias("first"))
    part = F.expr(f"(number - first) div {max_turns}").alias("part")
    split_df = lookup(split_df, offsets, ["conv_id"], match_nulls=True).select(
        "conv_id", "message", part
    )
    unsplit_df = unsplit_df.withColumns({"part": F.lit(0), "is_split": F.lit(False)})
    return unsplit_df.unionByName(split_df.withColumn("is_split", F.lit(True)))


def _render_rewritten(template: Template, turns: Sequence[Turn]) -> Rendering:
    output = template(turns)
    spans = []
    previous_end = 0
    for index in range(len(turns)):
        start, end = _locate_text(template, turns, index, output)
        if start == end:
            start = end = previous_end
        spans.append(Span(min(previous_end, start), end, start, end))
        previous_end = end
    return Rendering(output, spans, True)


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Find the offsets of a turn's text by substituting probe strings and diffing the output."""
    before = turns[:index]
    role = turns[index].role
    after = turns[index + 1 :]
    probes = [template([*before, Turn(role, text), *after]) for text in ("a", "b")]
    start = min(_common_prefix_length(output, probe) for probe in probes)
    reversed_tail = output[start:][::-1]
    suffix_length = min(
        _common_prefix_length(reversed_tail, probe[start:][::-1]) for probe in probes
    )
    return start, len(output) - suffix_length


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left.startswith(right[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low
