"""Render each dialogue once for every participant's point of view.

From a participant's perspective their own turns are the assistant's, which a
model learns to write, and everybody else is a named user. Instructions (system
turns) stay what they are. Next to the rendered text stand the spans that count
for the loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSTRUCTION_ROLES = ("system",)
SEGMENT_TURNS = 256
START, END = "<|im_start|>", "<|im_end|>"


def render_perspectives(
    turns: DataFrame,
    instruction_roles: tuple[str, ...] = INSTRUCTION_ROLES,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row for each conversation, participant and segment of
    ``segment_turns`` turn numbers: ``conv_id``, ``perspective``, ``segment``
    (from 0), ``n_turns``, ``rendered``, ``target_spans`` (array of ``start,
    length`` in characters of ``rendered``) and ``target_chars``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Joined in order, the segments of a perspective are the whole dialogue, so a
    conversation of any length never forms one row. A span covers what the
    assistant says and the end mark. A null role is a participant named
    ``unknown``, a null text is empty, turns without a number come first, and
    turns with equal numbers follow each other by role and text. Marks inside a
    text are broken up by a space. Conversations with instructions only have
    no perspective and no row.
    """
    broken = F.replace(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    said = turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        broken.alias("text"),
    )
    speakers = said.where(~F.col("role").isin(*instruction_roles)).select("conv_id", F.col("role").alias("perspective")).distinct()
    segments = said.groupBy("conv_id", F.floor(F.col("turn") / segment_turns).alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct("numbered", "turn", "role", "text"))).alias("turns")
    )
    views = segments.join(speakers.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv")))

    def part(turn):
        """Head, body and whether the body counts, of one turn."""
        own = turn["role"] == F.col("perspective")
        head = (
            F.when(own, F.lit(f"{START}assistant\n"))
            .when(turn["role"].isin(*instruction_roles), F.concat(F.lit(START), turn["role"], F.lit("\n")))
            .otherwise(F.concat(F.lit(f"{START}user name="), turn["role"], F.lit("\n")))
        )
        return F.struct(head.alias("head"), F.concat(turn["text"], F.lit(END)).alias("body"), own.alias("own"))

    def place(state, one):
        """Move on by one turn, and note the span of an own one."""
        start = state["at"] + F.length(one["head"])
        span = F.struct(start.cast("long").alias("start"), F.length(one["body"]).cast("long").alias("length"))
        return F.struct(
            (start + F.length(one["body"]) + 1).cast("long").alias("at"),
            F.when(one["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    nothing = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"),
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "")
    return (
        views.withColumn("parts", F.transform("turns", part))
        .withColumn("target_spans", F.aggregate("parts", nothing, place, lambda state: state["spans"]))
        .select(
            "conv_id",
            "perspective",
            "segment",
            F.size("parts").alias("n_turns"),
            text.alias("rendered"),
            "target_spans",
            F.aggregate("target_spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("target_chars"),
        )
    )
