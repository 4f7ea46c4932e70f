"""Weakly supervised quality filter: rules vote, a label model weighs them.

Each rule looks at simple counts of a text and votes good (1), bad (-1) or
abstains (0). Nobody labels anything: expectation-maximisation estimates how
often each rule is right, on bad texts and on good ones, from how the rules
agree over the whole corpus. A text is kept when its posterior probability of
being good is high enough.
Counts, votes and posterior are column expressions. Only the table of distinct
vote patterns, which the number of rules bounds, reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_POSTERIOR = 0.5
# Bounds of a rule's accuracy on bad and on good texts. Rules look for one fault
# each, so they may miss most bad texts but must rarely accuse a good one.
BAD_RANGE = (0.1, 0.95)
GOOD_RANGE = (0.995, 0.9995)
PRIOR_RANGE = (0.05, 0.9)

# The places of 8-word windows that occur twice or more in a text, and how many
# words they cover. The outer transform binds the word list once.
REPEATED_WORDS = f"""
element_at(transform(array(_words), w -> CASE WHEN size(w) <= {WINDOW} THEN 0L ELSE
  element_at(transform(
    array(transform(sequence(1, size(w) - {WINDOW - 1}), i -> xxhash64(slice(w, i, {WINDOW})))),
    h -> CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE
      element_at(transform(
        array(array_sort(transform(h, (x, i) -> struct(x AS h, i AS i)))),
        s -> aggregate(
          array_sort(transform(
            filter(s, (x, i) -> coalesce(x.h = get(s, i - 1).h, false) OR coalesce(x.h = get(s, i + 1).h, false)),
            x -> x.i)),
          struct(0L AS n, -{WINDOW} AS last),
          (a, i) -> struct(a.n + least({WINDOW}, i - a.last) AS n, i AS last),
          a -> a.n)), 1)
      END), 1)
  END), 1)
"""


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read. A null text counts as one without words.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_lines`` (lines with a word);
    ``n_dup_lines`` (those equal to an earlier one); ``n_repeat_words`` (words
    in 8-word windows that the text holds twice or more); ``n_capitals``;
    ``n_marks`` (exclamation marks); ``n_ends`` (words that end a sentence).
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    size = lambda array: F.size(array).cast("long")
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns(
            {
                "n_words": size("_words"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": count(r"[#*$%&|<>]"),
                "n_lines": size("_lines"),
                "n_dup_lines": size("_lines") - size(F.array_distinct("_lines")),
                "n_repeat_words": F.expr(REPEATED_WORDS),
                "n_capitals": count(r"\p{Lu}"),
                "n_marks": count("!"),
                "n_ends": count(r"[.?!](?:\s|$)"),
            }
        )
        .drop("_words", "_lines")
    )


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else
    abstains. Both are SQL conditions over the text counts."""

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("symbols", "100 * n_symbols > 3 * word_chars", "1000 * n_symbols <= word_chars"),
    Rule("capitals", "100 * n_capitals > 30 * word_chars", "100 * n_capitals < 10 * word_chars"),
    Rule("exclamations", "100 * n_marks > 15 * n_words", "100 * n_marks <= n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines", "100 * n_dup_lines <= 10 * n_lines"),
    Rule("repeated_words", "100 * n_repeat_words > 25 * n_words", "100 * n_repeat_words <= 10 * n_words"),
    Rule("word_length", "word_chars > 12 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    Rule("sentences", "n_words >= 40 and 100 * n_ends < n_words", "n_ends * 50 >= n_words and n_ends * 3 <= n_words"),
)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules' votes, in order."""
    return F.array(
        *[F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0).cast("int") for r in rules]
    )


@dataclass(frozen=True)
class LabelModel:
    """Share of good texts, and for each rule how often its votes are right on
    bad texts and on good texts."""

    prior: float
    on_bad: tuple[float, ...]
    on_good: tuple[float, ...]

    def weights(self) -> list[tuple[float, float]]:
        """What a bad and a good vote of each rule add to the log odds of a good text."""
        return [
            (min(0.0, math.log((1 - g) / b)), max(0.0, math.log(g / (1 - b))))
            for b, g in zip(self.on_bad, self.on_good, strict=True)
        ]

    def log_odds(self, pattern: list[int]) -> float:
        cast = (w[v > 0] for v, w in zip(pattern, self.weights(), strict=True) if v)
        return math.log(self.prior / (1 - self.prior)) + sum(cast)

    def posterior(self, votes: Column) -> Column:
        """Probability that a text with these votes is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for i, (bad, good) in enumerate(self.weights()):
            odds = odds + F.when(votes[i] < 0, bad).when(votes[i] > 0, good).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_label_model(voted: DataFrame, n_rules: int, steps: int = 100) -> LabelModel:
    """Expectation-maximisation over the counts of vote patterns of all rows of
    ``voted`` (column ``votes``), begun by suspecting every accused text.
    Without rows the starting values stay."""
    patterns = [(r["votes"], r["count"]) for r in voted.groupBy("votes").count().orderBy("votes").collect()]
    model = LabelModel(0.8, (0.5,) * n_rules, (0.99,) * n_rules)
    total = sum(n for _, n in patterns)
    good = [0.1 if min(p) < 0 else 0.9 for p, _ in patterns]
    for _ in range(steps if total else 0):
        mass = {
            (j, vote, side): sum(
                n * (g if side else 1 - g) for (p, n), g in zip(patterns, good, strict=True) if p[j] == vote
            )
            for j in range(n_rules)
            for vote in (-1, 1)
            for side in (0, 1)
        }
        # One more text of each kind keeps rare votes from counting as certain.
        right = lambda j, vote, side: (mass[j, vote, side] + 1) / (mass[j, -1, side] + mass[j, 1, side] + 2)
        clip = lambda x, limits: min(limits[1], max(limits[0], x))
        model = LabelModel(
            clip(sum(n * g for (_, n), g in zip(patterns, good, strict=True)) / total, PRIOR_RANGE),
            tuple(clip(right(j, -1, 0), BAD_RANGE) for j in range(n_rules)),
            tuple(clip(right(j, 1, 1), GOOD_RANGE) for j in range(n_rules)),
        )
        good = [1 / (1 + math.exp(-model.log_odds(p))) for p, _ in patterns]
    return model


def judge(counted: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``base_failed``, ``votes``, ``p_good`` and ``kept`` to rows with text counts.

    ``counted`` is read twice, to fit the label model and to apply it. A text
    is kept if it passes the base conditions and its posterior reaches
    MIN_POSTERIOR. An empty table gives an empty result.
    """
    voted = counted.withColumns({"base_failed": base_failed(), "votes": votes(rules)})
    model = fit_label_model(voted.where("not base_failed"), len(rules))
    return voted.withColumn("p_good", model.posterior(F.col("votes"))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_POSTERIOR)
    )


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns,
    whatever their names. Texts are counted twice rather than stored again."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return judge(text_counts(rows)).where("kept").select("row.*")
