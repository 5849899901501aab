"""Formats conversations whose turns hold text, images, audio and documents.

A visitor walks the typed parts of each turn. Text goes into the output, escaped; every other
part leaves a numbered placeholder there, and an attachment record with its reference and
the number of tokens the placeholder expands to. A turn is written as

    <turn role>text and placeholders</turn>

with a backslash before every backslash and angle bracket of roles and texts, so the output
can be read back without loss whatever they contain.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candyflow.llm.texts import text_function

PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\]|\\.)*?)</turn>\n", re.DOTALL)
SPECIAL, ESCAPED = re.compile(r"[\\<>]"), re.compile(r"\\(.)", re.DOTALL)
#: Image pixels per side of a token's patch, audio tokens per second, tokens per document page.
PATCH, PER_SECOND, PER_PAGE = 28, 25, 1_000


def escape(text: str) -> str:
    return SPECIAL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


@dataclass
class PartVisitor:
    """Collects the output pieces and the attachments of one conversation, in order."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    attachments: list[dict] = field(default_factory=list)

    def write(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.visit_other)(part)

    def visit_text(self, part: dict) -> None:
        self.write(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        across, down = (-(-(part[side] or 0) // PATCH) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, int(-(-(part["seconds"] or 0) * PER_SECOND // 1)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 0) * PER_PAGE)

    def visit_other(self, part: dict) -> None:
        self.attach(part, 0)

    def attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.attachments.append(
            {"number": number, "kind": part["kind"], "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.write(f"<part {number}>")


def format_turns(turns: list[dict]) -> tuple:
    """The formatted text, its spans under the loss mask (assistant texts), and the attachments."""
    visitor, spans = PartVisitor(), []
    for turn in turns:
        visitor.write(f"<turn {escape(turn['role'] or '')}>")
        start = visitor.length
        for part in turn["parts"] or []:
            if part:
                visitor.visit(part)
        if turn["role"] == "assistant":
            spans.append({"start": start, "end": visitor.length})
        visitor.write("</turn>\n")
    return "".join(visitor.pieces), spans, visitor.attachments


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn, as they were before formatting; placeholders stay in the text."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def text_part(text: Column) -> Column:
    """``text`` as the only part of a turn; null counts as the empty text."""
    names = PART.removeprefix("struct<").removesuffix(">").split(", ")
    fields = [F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text")]
    fields += [F.lit(None).cast(n.split(": ")[1]).alias(n.split(": ")[0]) for n in names[2:]]
    return F.array(F.struct(*fields))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, parts)``.

    Returns ``(conv_id, text, loss_spans, attachments)``. Turns are put in order of ``turn``,
    null first, and equal turns in order of role and parts; repeated rows are all kept. A null
    role is written as the empty role, null parts are left out, and a part of an unknown kind is
    an attachment without tokens. Other columns are not read.
    """
    write = text_function(
        "text string, loss_spans array<struct<start: bigint, end: bigint>>, "
        "attachments array<struct<number: int, kind: string, ref: string, at: bigint, tokens: bigint>>",
        lambda: lambda _, turns: format_turns(turns))
    gathered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return gathered.select("conv_id", write(F.lit(""), F.col("turns")).alias("f")).select("conv_id", "f.*")


def _read_back(text: bytes, spans: list[dict]) -> tuple:
    text = text.decode()
    turns = read_turns(text)
    learned = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
    return len(turns), "".join(f"{role}\n{said}\n" for role, said in turns), learned


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation of ``(conv_id, turn, role, text)``: digests of what its formatted text holds."""
    turns = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = text_function("n_turns bigint, turns string, learned string", lambda: _read_back)
    formatted = format_conversations(turns)
    return formatted.withColumn("back", read(F.col("text"), F.col("loss_spans"))).select(
        "conv_id", "back.n_turns", F.sha2(F.col("back.turns").cast("binary"), 256).alias("turns_sha256"),
        F.length("back.learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("back.learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
