"""Chat transcripts as training text: a template writes the turns and says which of them are learned."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, in which order they may come, and whose text counts in the loss.

    A turn is ``opening``, the role, a line break, the text, ``closing`` and a line break. ``order``
    names for each role, and for the ``start``, the roles that may follow; a conversation may end
    after the roles of ``last``. Both marks must begin with ``<|``: texts are escaped so that they
    never hold these two characters.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    last: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if not (self.opening.startswith("<|") and self.closing.startswith("<|")):
            raise ValueError("marks must begin with <|")


def escape(text: Column) -> Column:
    r"""Put a backslash into every ``<|``; where backslashes already stand there, add one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _next_state(state: Column, role: Column, template: ChatTemplate) -> Column:
    """``state`` and the number of turns accepted so far; a forbidden turn ends in ``invalid`` for good."""
    allowed = F.lit(False)
    for name, followers in template.order.items():
        allowed = F.when(state["name"] == name, role.isin(*followers)).otherwise(allowed)
    return F.when(
        allowed, F.struct(role.alias("name"), (state["accepted"] + 1).alias("accepted"))
    ).otherwise(F.struct(F.lit("invalid").alias("name"), state["accepted"].alias("accepted")))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, segments, is_valid, accepted_turns``: one row per conversation.

    ``segments`` are the pieces of the training text in order, each with ``in_loss``. A machine
    over the roles checks the order of the turns: ``accepted_turns`` counts those before the first
    that may not stand where it does. Invalid conversations are written too, so that a caller
    can look at them, or drop them by ``is_valid``.

    Turns are put in the order of ``turn``, nulls first, then of role and text. Null texts and
    roles are written as empty. Rows without ``conv_id`` belong to nothing known, so each is a
    conversation of its own. Columns other than ``conv_id, turn, role, text`` are ignored.
    A conversation is one training example and has to fit in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    known = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    stray = turns.filter("conv_id IS NULL").select("conv_id", F.array(turn).alias("turns"))

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(template.opening), F.url_encode(t["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escape(t["text"]), t["role"].isin(*template.learned)), (F.lit(f"{template.closing}\n"), F.lit(False))]
        return F.array(*(F.struct(text.alias("text"), learned.alias("in_loss")) for text, learned in parts))

    start = F.struct(F.lit("start").alias("name"), F.lit(0).alias("accepted"))
    state = F.aggregate("turns", start, lambda state, t: _next_state(state, t["role"], template))
    return (
        known.unionByName(stray)
        .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("segments"), state.alias("state"))
        .select(
            "conv_id",
            "segments",
            F.col("state.name").isin(*template.last).alias("is_valid"),
            F.col("state.accepted").alias("accepted_turns"),
        )
    )


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """What the model learns to say, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``text`` of each turn, taken back out of a training text."""
    parts = F.split(text, rf"\Q{template.opening}\E")
    written = F.slice(parts, F.lit(2), F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        begin = F.length(role) + 2
        size = F.length(part) - begin - len(template.closing)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substring(part, begin, size)).alias("text"))

    return F.transform(written, turn)


def format_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Lengths and hashes of what can be read back from each formatted conversation.

    They tell whether two corpora hold the same turns, and learn from the same text, without
    comparing the texts.
    """
    texts = formatted.select("*", training_text(F.col("segments")).alias("_text"), loss_text(F.col("segments")).alias("_loss"))
    turns = texts.withColumn("_turns", read_turns(F.col("_text"), template))
    spoken = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"),
        "is_valid",
        "accepted_turns",
    )
