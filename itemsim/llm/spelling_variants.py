"""Spelling variants: words of a corpus that are one letter apart, and the form most write.

Two words that differ by one inserted, deleted or replaced letter have almost the
same letters: counted by groups of letters, one has at most one more in one group
and at most one fewer in another. So words are arranged in a trie by their counts
of LETTER_GROUPS, one group for each level. A depth-first search takes all asked
words down together and drops a word where its surplus or deficit exceeds one.
What reaches a leaf is verified letter by letter.

The trie is cut below its first KEY_GROUPS levels into subtrees, and large ones
into blocks, so a task holds two blocks at most. Only subtrees that the budget
allows meet each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemsim.llm.small_sides import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters counted together, by level of the trie; all others form the last group.
LETTER_GROUPS = ("eis", "nta", "rol", "hu", "dc", "mp", "gb", "fv", "wyk")
KEY_GROUPS = 3
BLOCK_WORDS = 20_000
#: Pairs that are compared at once instead of descending further.
LEAF_PAIRS = 32_768
#: One change can't touch both the first three and the last three letters of a word this long.
SHORTEST = 7


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters of at least ``shortest`` letters that occur
    at least ``fewest`` times in ``text``. Only A-Z are lowered."""
    run = F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}")
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), run, F.lit(0))).alias("run"))
    # Spellings are counted before they are lowered, so that is done once for each.
    raw = runs.groupBy("run").agg(F.count("*").alias("n"))
    words = raw.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= fewest)


def subtree() -> Column:
    """A word's counts of the first KEY_GROUPS groups of letters."""
    return F.array(*[F.length("word") - F.length(F.translate("word", g, "")) for g in LETTER_GROUPS[:KEY_GROUPS]])


def allowed_steps() -> list[list[int]]:
    """Differences between subtrees within the budget, each pair of subtrees in one direction."""
    steps = product((-1, 0, 1), repeat=KEY_GROUPS)
    return [list(s) for s in steps if s >= (0,) * KEY_GROUPS and s.count(1) <= 1 and s.count(-1) <= 1]


def letter_counts(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's counts of all groups, and its first and its last sixteen letters as
    two numbers each, whose highest byte is the outermost letter."""
    group = np.full(256, len(LETTER_GROUPS))
    for i, letters in enumerate(LETTER_GROUPS):
        group[[ord(x) for x in letters]] = i
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = len(LETTER_GROUPS) + 1
    row = np.repeat(np.arange(len(words)) * width, sizes)
    counts = np.bincount(row + group[codes], minlength=len(words) * width).reshape(-1, width)
    ends = ([w[:16] for w in words], [w[:-17:-1] for w in words])
    first, last = (np.array([w.encode("latin-1") for w in e], "S16").view(">u8").astype(np.uint64) for e in ends)
    return counts.astype(np.int32), first.reshape(-1, 2), last.reshape(-1, 2)


def shared_letters(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of sixteen letters are equal before the first difference."""
    steps = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    differ = a ^ b
    equal = 8 - np.searchsorted(steps, differ[:, 0], side="right")
    on = np.flatnonzero(equal == 8)
    equal[on] += 8 - np.searchsorted(steps, differ[on, 1], side="right")
    return equal


def close_pairs(asked: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (in ``asked`` and in ``words``) of all pairs that may be one letter
    apart: counts within the budget, and all letters but one shared from either end."""
    (a, a_first, a_last), (b, b_first, b_last) = letter_counts(asked), letter_counts(words)
    order = np.lexsort(b.T[::-1])
    a_size, b_size = a.sum(axis=1), b.sum(axis=1)[order]
    outer = np.uint64(40)  # leaves three letters
    b, b_first, b_last = b[order], b_first[order], b_last[order]

    def descend(level: int, lo: int, hi: int, q: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        if level == b.shape[1] or (hi - lo) * len(q) <= LEAF_PAIRS:
            near = a_first[q, :1] >> outer == b_first[lo:hi, 0] >> outer
            near |= a_last[q, :1] >> outer == b_last[lo:hi, 0] >> outer
            i, j = np.nonzero(near)
            left = shared_letters(a_first[q[i]], b_first[lo + j])
            right = shared_letters(a_last[q[i]], b_last[lo + j])
            whole = (left + right >= np.maximum(a_size[q[i]], b_size[lo + j]) - 1) | (left == 16) | (right == 16)
            i, j = i[whole], j[whole]
            more = a[q[i], level:] - b[lo + j, level:]
            fits = (np.maximum(more, 0).sum(axis=1) <= surplus[i]) & (np.maximum(-more, 0).sum(axis=1) <= deficit[i])
            if fits.any():
                yield q[i[fits]], order[lo + j[fits]]
            return
        counts = b[lo:hi, level]
        cuts = [lo, *(lo + 1 + np.flatnonzero(np.diff(counts))).tolist(), hi]
        for start, stop in zip(cuts, cuts[1:]):
            more = a[q, level] - b[start, level]
            left, lack = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
            on = (left >= 0) & (lack >= 0)
            if on.any():
                yield from descend(level + 1, start, stop, q[on], left[on], lack[on])

    one = np.ones(len(asked), np.int8)
    yield from descend(0, 0, len(words), np.arange(len(asked)), one, one)


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Candidate pairs between the two blocks of a group (side 0 and 1), or within one (side 2)."""
    sides = [rows[rows["side"] == s] for s in (0, 1, 2)]
    left, right = (sides[2], sides[2]) if len(sides[2]) else sides[:2]
    empty = pd.DataFrame({"a": pd.Series([], dtype=str), "n_a": [], "b": pd.Series([], dtype=str), "n_b": []})
    if not len(left) or not len(right):
        return empty
    found = list(close_pairs(left["word"].tolist(), right["word"].tolist()))
    if not found:
        return empty
    i, j = (np.concatenate(x) for x in zip(*found))
    if len(sides[2]):
        i, j = i[i < j], j[i < j]
    a, b = left.iloc[i], right.iloc[j]
    return pd.DataFrame({"a": a["word"].array, "n_a": a["n"].array, "b": b["word"].array, "n_b": b["n"].array})


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``a, n_a, b, n_b``: each pair of ``words`` (``word, n``; no word twice, none
    shorter than SHORTEST) that differ by exactly one letter, in one direction."""
    keyed = words.select("word", "n", subtree().alias("key"))
    sizes = keyed.groupBy("key").agg(F.ceil(F.count("*") / block_words).alias("blocks"))
    blocks = sizes.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    steps = F.array(*[F.array(*map(F.lit, s)) for s in allowed_steps()])
    reached = blocks.select("key", "block", F.explode(steps).alias("step")).withColumn(
        "to_key", F.zip_with("key", "step", lambda x, y: x + y)
    )
    to = blocks.select(F.col("key").alias("to_key"), F.col("block").alias("to_block"))
    pairs = reached.join(to, "to_key").where((F.col("key") != F.col("to_key")) | (F.col("block") <= F.col("to_block")))
    same = (F.col("key") == F.col("to_key")) & (F.col("block") == F.col("to_block"))
    meeting = pairs.select("key", "block", "to_key", "to_block", F.struct("key", "block", "to_key", "to_block").alias("pair"))
    sides = meeting.select("key", "block", "pair", F.when(same, 2).otherwise(0).alias("side")).unionByName(
        meeting.where(~same).select(F.col("to_key").alias("key"), F.col("to_block").alias("block"), "pair", F.lit(1).alias("side"))
    )
    placed = keyed.join(broadcast_if_small(sizes), "key").select(
        "word", "n", "key", F.pmod(F.xxhash64("word"), F.col("blocks")).alias("block")
    )
    met = placed.join(broadcast_if_small(sides), ["key", "block"]).select("pair", "side", "word", "n")
    found = met.groupBy("pair").applyInPandas(_search, "a string, n_a long, b string, n_b long")
    return found.where(F.levenshtein("a", "b", 1) == 1)


def last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``word, root``: where the chain of forms (``word, form, form_n``) of each word ends.

    A form is at least ten times as frequent as its word, so a chain has at most as
    many steps as the largest count has digits, and each round doubles the steps taken.
    """
    digits = len(str(forms.agg(F.max("form_n")).first()[0] or 0))
    roots = forms.select("word", F.col("form").alias("root"))
    for i in range((digits - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(
            f"{folder}/roots-{i}"
        )
        roots = forms.sparkSession.read.parquet(f"{folder}/roots-{i}")
    return roots


def group_variants(docs: DataFrame, folder: str, dominance: int = 10) -> DataFrame:
    """Every word of at least SHORTEST letters that ``text`` holds twice or more, with the
    form it is probably a variant of.

    Returns ``word``; ``form``, the most frequent word one letter away (ties: the
    first in code-point order), if it is at least ``dominance`` (10 or more) times as
    frequent; ``root``, where following forms ends (the word itself without a form);
    ``n``, how often the word occurs; ``n_near``, how many words are one letter
    away; and ``form_n``, the form's count. Null texts have no words, repeated rows
    count each time, an empty table gives no rows, and other columns are ignored.
    Intermediate tables are stored under ``folder``.
    """
    spark = docs.sparkSession
    word_counts(docs, SHORTEST).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("form"), F.col("n_b").alias("form_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("form"), F.col("n_a").alias("form_n")),
    )).alias("x")).select("x.*")
    first = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    both.groupBy("word").agg(F.count("*").alias("n_near"), first.alias("best")).write.parquet(f"{folder}/near")
    near = words.join(spark.read.parquet(f"{folder}/near"), "word", "left")
    clear = -F.col("best.less") >= dominance * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("best.form")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n"),
    )
    forms = near.where(F.col("form").isNotNull()).select("word", "form", "form_n")
    grouped = near.join(last_forms(forms, folder), "word", "left")
    return grouped.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
