"""Training conversations from the event log of a chat service.

The log tells what happened, in the order of ``seq`` within a conversation:

* ``delta``       the text streamed so far goes on with ``text``,
* ``edit``        the whole message was replaced by ``text``,
* ``regenerate``  the message was thrown away with all messages after it; deltas of the
  new version follow.

The log is dealt by conversation once. Within it, events that a later edit or
regeneration made void are left out and the rest is joined, so a message of many
deltas costs no more than its length. Messages are then rendered by a template
that marks turns, and texts are escaped so that none can pass for a mark.
Everything is a native expression. A conversation has to fit into one row, as its
rendered text does.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``start role middle text end``. Only texts of ``learned`` are trained on.

    ``controls`` are strings that some tokenizer reads as a command. They begin with
    '<' or '[', and so do ``start`` and ``end``, which must be among them.
    """

    start: str = "<|im_start|>"
    middle: str = "\n"
    end: str = "<|im_end|>"
    learned: str = "assistant"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                                 "<<SYS>>", "<</SYS>>")

    def _marks(self, backslashes: str) -> str:
        rest = "|".join(r"\Q" + c[1:] + r"\E" for c in self.controls)
        return rf"([<\[]){backslashes}(?={rest})"

    def escape(self, text: Column) -> Column:
        """A backslash goes into every control string, and one more where there are some already."""
        return F.regexp_replace(text, self._marks(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marks(r"\\(\\*)"), "$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, message, role, text`` as the conversations stand at the end of the log.

    ``events`` has ``conv_id, seq, message, role, kind, text``; ``message`` numbers the
    messages of a conversation. Events of a conversation with the same ``seq`` and text
    are one that was delivered twice. A null text is empty, a null kind a delta. The
    role is that of the message's last event. Conversations without an id are one.
    """
    own = W.partitionBy("conv_id", "message")
    upto = W.partitionBy("conv_id").orderBy("message").rangeBetween(W.unboundedPreceding, W.currentRow)
    void = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(upto)
    edited = F.max(F.when(F.col("kind") == "edit", F.col("seq"))).over(own)
    valid = events.withColumn("_void", void).withColumn("_edited", edited).where(
        F.col("seq") >= F.coalesce(F.greatest("_void", "_edited"), F.col("seq")))
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"), "role")
    return (valid.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))
            .select("conv_id", "message", F.element_at("events", -1)["role"].alias("role"),
                    F.array_join("events.text", "").alias("text")))


def render(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, parts``: each conversation as parts of text, in order, with whether they are trained on.

    The formatted conversation is all parts joined. A null role is written as an empty one.
    """
    text = template.escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(template.start), template.escape(F.coalesce("role", F.lit(""))), F.lit(template.middle))
    turn = F.struct("message", F.array(
        F.struct(head.alias("text"), F.lit(False).alias("learned")),
        F.struct(text.alias("text"), F.coalesce(F.col("role") == template.learned, F.lit(False)).alias("learned")),
        F.struct(F.lit(template.end + "\n").alias("text"), F.lit(False).alias("learned"))).alias("parts"))
    return messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.flatten("turns.parts").alias("parts"))


def formatted(parts: str = "parts") -> Column:
    """The text of a rendered conversation."""
    return F.array_join(F.col(parts)["text"], "")


def learned_text(parts: str = "parts", template: Template = Template()) -> Column:
    """All text under the loss mask as it was said, one message after the other."""
    own = F.filter(parts, lambda p: p["learned"])
    return F.array_join(F.transform(own, lambda p: template.unescape(p["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """``role, text`` of every turn, read back from a formatted conversation."""
    turns = F.split(text, r"\Q" + template.end + "\n" + r"\E")
    # The last piece is what follows the last turn: nothing.
    bodies = F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.substring(t, len(template.start) + 1, 1 << 30))

    def turn(body: Column) -> Column:
        role = F.substring_index(body, template.middle, 1)
        said = F.substring(body, F.length(role) + len(template.middle) + 1, F.lit(1 << 30))
        return F.struct(template.unescape(role).alias("role"), template.unescape(said).alias("text"))

    return F.transform(bodies, turn)
