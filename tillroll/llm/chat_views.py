"""Dialogues seen through the eyes of each speaker, as training text.

For every speaker the dialogue is written with that speaker as the assistant and
all others as named users.  Only the assistant's words are to be learned; their
places are listed as spans.  All work is done by DataFrame functions.

A very long dialogue comes in parts by turn number, and every speaker gets all of
them, also those where they are silent.  A later part opens with what it needs
to be understood: the system turns so far and the turn just before it.  Its own
turns start at ``begin``; from there on, a speaker's parts in order make up the
whole dialogue.  System turns set the scene and have no view of their own.  A turn
that landed more than once counts once.  Turns without a number come last in
the first part, turns with the same number in order of speaker and text; a
missing speaker is called unknown and has no view; a missing text is empty.

Marks such as ``<|end|>`` cannot be forged: where a text or name holds ``<|``, it is
written ``<||``, which no mark starts with.  Line breaks in names become spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 512
SYSTEM = "system"
END_OF_TURN = "<|end|>\n"


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _header(speaker: Column, viewer: Column) -> Column:
    name = F.translate(_plain(speaker), "\r\n", "  ")
    return (F.when(speaker == viewer, "<|assistant|>\n").when(speaker == SYSTEM, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user|>"), name, F.lit("\n"))))


def _written(turns: Column, viewer: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        _header(t["speaker"], viewer), t["text"], F.lit(END_OF_TURN))), "")


def _spans(turns: Column, viewer: Column, begin: Column) -> Column:
    """Start and end, in characters, of all that the viewer says in turns written from ``begin`` on."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn["speaker"], viewer))
        end = start + F.length(turn["text"]) + len(END_OF_TURN)
        said = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["speaker"] == viewer, F.concat(state["spans"], F.array(said)))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.struct(begin.alias("at"), F.from_json(
        F.lit("[]"), "array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def _openings(parts: DataFrame) -> DataFrame:
    """For each later part the system turns so far and the turn just before it."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    is_system = lambda t: t["speaker"] == SYSTEM
    ends = parts.select("conv_id", "part", F.filter("turns", is_system).alias("system"),
                        F.slice("turns", -1, 1).alias("last"))
    before = F.filter(F.last("last").over(earlier), lambda t: ~is_system(t))
    return (ends.select("conv_id", "part", F.concat(F.flatten(F.collect_list("system").over(earlier)), before)
                        .alias("opening")).where("opening is not null"))


def speaker_views(conversations: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per dialogue, speaker and part: conv_id, assistant, part, text, learn, begin.

    ``conversations`` has conv_id, turn, role (the speaker) and text.  ``learn``
    lists the spans of ``text`` that count for training.
    """
    turn = F.struct(F.coalesce("turn", F.lit(2**63 - 1)).alias("turn"),
                    F.coalesce("role", F.lit("unknown")).alias("speaker"), _plain(F.coalesce("text", F.lit(""))).alias("text"))
    parts = (conversations.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))
                                   .alias("part"))
             .agg(F.sort_array(F.collect_set(turn)).alias("turns"), F.collect_set("role").alias("speakers")))
    viewer, own, other = F.col("assistant"), F.col("own.conv_id"), F.col("other.conv_id")
    speakers = parts.select("conv_id", F.explode("speakers").alias("assistant")).where(viewer != SYSTEM).distinct()
    # Dialogues without an id are one dialogue, as in grouping.
    opened = (parts.alias("own").join(_openings(parts).alias("other"), own.eqNullSafe(other) & (
        F.col("own.part") == F.col("other.part")), "left").select("own.*", "opening"))
    seen = (opened.alias("own").join(speakers.alias("other"), own.eqNullSafe(other))
            .select("own.*", "assistant", F.coalesce(_written(F.col("opening"), viewer), F.lit("")).alias("before")))
    begin = F.length("before")
    return seen.select("conv_id", "assistant", "part", F.concat("before", _written(F.col("turns"), viewer)).alias("text"),
                       _spans(F.col("turns"), viewer, begin).alias("learn"), begin.alias("begin"))
