"""Chat messages, template rendering and reply extraction as Column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatprep.functions.text import strip_space


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c)


def _lit_or_col(c) -> Column:
    """A Python string is a literal; a Column is used as is."""
    return c if isinstance(c, Column) else F.lit(c)


@dataclass(frozen=True)
class ChatTemplate:
    """Markers of a header-style chat template.

    The defaults are the markers of the Llama-3 family template: the text begins with ``bos``, and
    each turn is ``header_start + role + header_end + "\\n\\n" + content + turn_end``.
    """

    bos: str = "<|begin_of_text|>"
    header_start: str = "<|start_header_id|>"
    header_end: str = "<|end_header_id|>"
    turn_end: str = "<|eot_id|>"
    header_gap: str = "\n\n"
    system_prefix: str = ""  # stands before the system instruction, as the date lines of newer templates do

    def header(self, role: str) -> str:
        return f"{self.header_start}{role}{self.header_end}{self.header_gap}"

    def opening(self, role: str) -> str:
        """What precedes a turn's content."""
        return self.header(role) + (self.system_prefix if role == "system" else "")

    @property
    def specials(self) -> list[str]:
        return [self.bos, self.header_start, self.header_end, self.turn_end]


DEFAULT_TEMPLATE = ChatTemplate()


def to_messages(system, question, answer=None) -> Column:
    """``array<struct<role, content>>`` of system, user and (optional) assistant turns, verbatim.

    A null content gives a message whose content is null, never a missing message.
    """
    turns = [("system", system), ("user", question)]
    if answer is not None:
        turns.append(("assistant", answer))
    return F.array(*[
        F.struct(F.lit(role).alias("role"), _lit_or_col(c).cast("string").alias("content"))
        for role, c in turns
    ])


def render_turn(role: str, content, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """One rendered turn: header, trimmed content, end of turn. Null content gives null."""
    return F.concat(F.lit(template.opening(role)), strip_space(_lit_or_col(content)), F.lit(template.turn_end))


def render_chat(turns: list[tuple[str, object]], template: ChatTemplate = DEFAULT_TEMPLATE,
                generation_prompt: bool = False) -> Column:
    """Render (role, content) turns as training text; any null content makes the text null.

    With ``generation_prompt`` an open assistant header is appended, as a prompt for sampling.
    """
    parts = [F.lit(template.bos)] + [render_turn(role, c, template) for role, c in turns]
    if generation_prompt:
        parts.append(F.lit(template.header("assistant")))
    return F.concat(*parts)


def render_prompt(system, user, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """System and user turns followed by an open assistant header: the prompt for sampling a reply."""
    return render_chat([("system", system), ("user", user)], template, generation_prompt=True)


def render_messages(messages, template: ChatTemplate = DEFAULT_TEMPLATE, generation_prompt: bool = False) -> Column:
    """Render an ``array<struct<role, content>>`` column of any length; a null content gives null."""
    body = F.aggregate(
        _col(messages),
        F.lit(template.bos),
        lambda acc, m: F.concat(acc, F.lit(template.header_start), m["role"], F.lit(template.header_end),
                                F.lit(template.header_gap), F.when(m["role"] == "system", template.system_prefix).otherwise(""),
                                strip_space(m["content"]), F.lit(template.turn_end)),
    )
    if generation_prompt:
        body = F.concat(body, F.lit(template.header("assistant")))
    return body


def extract_reply_last(c, marker: str = "assistant") -> Column:
    """Trimmed text after the last ``marker``, or the whole trimmed text when it is absent."""
    return strip_space(F.substring_index(_col(c), marker, -1))


def decoded_prompt(system, user, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The prompt as it reads when a model's output is decoded without special tokens. A missing system
    instruction or user input leaves its turn empty."""
    turns = [F.concat(F.lit(role + template.header_gap), F.coalesce(strip_space(_lit_or_col(content)), F.lit("")))
             for role, content in (("system", system), ("user", user))]
    return F.concat(*turns, F.lit("assistant" + template.header_gap))


def whole_reply(c, prompt: Column) -> Column:
    """Trimmed text after ``prompt`` where the text starts with exactly that, else the whole trimmed text.

    Unlike cutting at a marker, this keeps replies that contain the word 'assistant' whole.
    """
    text = _col(c)
    return strip_space(F.when(F.startswith(text, prompt), F.substr(text, F.length(prompt) + 1)).otherwise(text))


def _quote_regex(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def extract_reply_second(c, marker: str = "assistant") -> Column:
    """The untrimmed piece between the first and second ``marker``; null when the marker is absent."""
    return F.get(F.split(_col(c), _quote_regex(marker), -1), 1)


def marker_count(c, marker: str = "assistant") -> Column:
    """Non-overlapping, case-sensitive occurrences of ``marker``."""
    return (F.size(F.split(_col(c), _quote_regex(marker), -1)) - 1).cast("int")


def extract_reply(c, marker: str = "assistant", mode: str = "last") -> Column:
    """``mode='last'``: trimmed text after the last marker (all text without one);
    ``mode='second'``: the untrimmed piece between the first and second marker (null without one)."""
    if mode == "last":
        return extract_reply_last(c, marker)
    if mode == "second":
        return extract_reply_second(c, marker)
    raise ValueError("mode is 'last' or 'second'")
