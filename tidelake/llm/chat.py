r"""Format conversations for training, with typed content parts and a mask for the loss.

A turn becomes ``<|turn|>role<|says|>content<|end|>``. Control strings inside texts and roles
get a backslash after their first character (and one more if there are some), so the format's
own marks stay unique and the texts can be had back exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.tokens import rows

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: What follows the first character, < or [, of control strings of common chat templates.
CONTROL = r"(?=\\*(?:\||/?s>|/?INST\]|/?SYS\]|</?SYS>))"
PART = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])" + CONTROL, r"$1\\")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\" + CONTROL, r"\1", text)


class PartVisitor:
    """Flatten content parts: what stands in the text, and how many tokens it expands to.

    Subclass it to change a model's token counts. A part of unknown type, or a null one, is
    shown as its text and expands to nothing.
    """

    patch, tokens_a_second, tokens_a_page = 28, 25, 1024

    def image(self, part: Column) -> Column:
        across, down = (F.ceil(F.coalesce(part[x], F.lit(0)) / self.patch) for x in ("width", "height"))
        return across * down

    def audio(self, part: Column) -> Column:
        return F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * self.tokens_a_second)

    def document(self, part: Column) -> Column:
        return F.coalesce(part["pages"], F.lit(0)) * self.tokens_a_page

    def visit(self, part: Column, place: Column) -> Column:
        """shown; attachment: null for text, else type, place among the parts, uri and tokens."""
        kind = part["type"]
        tokens = F.when(kind == "image", self.image(part)).when(kind == "audio", self.audio(part)).when(kind == "document", self.document(part)).cast("long")
        mark = F.concat(F.lit("<|"), kind, F.lit(":"), place.cast("string"), F.lit("|>"))
        attachment = F.struct(kind.alias("type"), place.alias("place"), part["uri"].alias("uri"), tokens.alias("tokens"))
        return F.struct(F.when(tokens.isNull(), escape(part["text"])).otherwise(mark).alias("shown"), F.when(tokens.isNotNull(), attachment).alias("attachment"))


def _text_part() -> list[tuple[str, str, Column]]:
    """The fields of a part that holds the column ``text``, null as empty."""
    fields = [x.split(":") for x in PART.removeprefix("array<struct<").removesuffix(">>").split(",")]
    known = {"type": F.lit("text"), "text": F.coalesce("text", F.lit(""))}
    return [(name, kind, known.get(name, F.lit(None))) for name, kind in fields]


def format_turns(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Format turns of (conv_id, turn, role, and ``parts`` or else ``text``), one row each.

    A conversation is its rows' ``formatted`` in the order of ``turn``, null first, then of
    ``formatted`` itself. Parts stand on lines of their own. ``loss_start`` and ``loss_length`` give the
    characters that an assistant's turn is trained on; they are null for other roles. A null text or
    role is an empty one.
    """
    visitor = visitor or PartVisitor()
    parts = F.col("parts") if "parts" in turns.columns else F.array(F.struct(*[c.cast(kind).alias(name) for name, kind, c in _text_part()]))
    flat = turns.select("conv_id", "turn", "role", F.transform(parts, visitor.visit).alias("flat"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    content = F.coalesce(F.array_join("flat.shown", "\n"), F.lit(""))
    shown = flat.select("conv_id", "turn", "role", head.alias("head"), content.alias("content"), F.array_compact(F.coalesce("flat.attachment", F.array())).alias("attachments"))
    learnt = F.col("role") == "assistant"
    return shown.select(
        "conv_id", "turn", F.concat("head", "content", F.lit(END)).alias("formatted"),
        F.when(learnt, F.char_length("head")).alias("loss_start"), F.when(learnt, F.char_length("content")).alias("loss_length"),
        "attachments", F.coalesce(F.aggregate("attachments", F.lit(0).cast("long"), lambda n, x: n + x["tokens"]), F.lit(0)).alias("attachment_tokens"),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation's turns and trained text.

    Turns stream through in order with two running hashes as the only state, so a
    conversation of any length fits.
    """

    def digest(batches):
        now, found, begun = None, [], False

        def close():
            found.append((now, n, turns.hexdigest(), chars, loss.hexdigest(), length))

        for conv_id, text, start, count in rows(batches, "conv_id", "formatted", "loss_start", "loss_length"):
            if not begun or conv_id != now:
                if begun:
                    close()
                now, begun, n, chars, length, turns, loss = conv_id, True, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            role, content = text[len(TURN) : -len(END)].split(SAYS, 1)
            turns.update(f"{unescape(role)}\n{unescape(content)}\n".encode())
            if start is not None:
                learnt = unescape(text[start : start + count])
                loss.update(learnt.encode())
                chars += len(learnt)
            n, length = n + 1, length + len(text)
            if len(found) >= 10_000:
                yield _digests(found)
                found.clear()
        if begun:
            close()
            yield _digests(found)

    columns = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length")
    return columns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, DIGEST)


def _digests(found: list[tuple]) -> pa.RecordBatch:
    names = [x.split() for x in DIGEST.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k == "string" else pa.int64()) for c, (_, k) in zip(zip(*found), names)], [n for n, _ in names])


def write_and_digest(turns: DataFrame, folder: str) -> DataFrame:
    """Write ``turns`` in the chat format to ``folder`` and digest what was written."""
    format_turns(turns).write.parquet(folder)
    return conversation_digests(turns.sparkSession.read.parquet(folder))
