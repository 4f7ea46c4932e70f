"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed rules find the plain cases. They read a text once from left to right, so a
number that runs into its neighbour or goes on in the next line escapes them. A
semi-Markov conditional random field adds those: it scores whole candidate spans
by features of the span (how many digits, a valid check digit, cut-off words at
its edges) and picks the best split of a passage into spans and other text, which
settles boundaries and kinds together. A span has a bounded length, so the
dynamic program is linear in the passage.

Only passages of words with a digit or an @ can hold personal data, and nothing
else is scored. The field learns from such passages, marked by the rules with
line breaks read as spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# A match can only begin where a run of its characters begins, or where the last
# match ended; the guards in front keep the search linear in long runs.
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PASSAGE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s++[^\s0-9@]*+[0-9@]\S*+)*+")
TOKEN = re.compile(r"[^\W_]+|\s+|.", re.DOTALL)
MAX_TOKENS, MAX_CHARS = 16, 100
# Ends of candidate spans that are scored at once, which bounds memory in long passages.
SCORED_ENDS = 1000
# Passages that the field is fitted on: so many with marked spans and so many without.
FIT_PASSAGES = 1500
FIT_CHARS = 120
SPANS = "array<struct<kind:int,start:int,stop:int>>"
FOUND_SCHEMA = f"doc_id long, rules {SPANS}, passages array<struct<start:int,text:string,marked:boolean>>"


def check_digit_fits(digits: str) -> bool:
    """The Luhn test of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def small_parts(address: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in address.split("."))


def only_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def email_matches(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses: each @ with the run of characters before it and a host after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        host = HOST.match(text, at + 1)
        if host:
            start = at
            while start > end and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, host.end()
                end = host.end()
        at = text.find("@", max(at + 1, end))


def rule_matches(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """Kind, start, stop and validity of every match of the rules, kind by kind."""
    for start, stop in email_matches(text):
        yield 0, start, stop, True
    for m in IP.finditer(text):
        yield 1, *m.span(), small_parts(m[0])
    for m in CARD.finditer(text):
        yield 2, *m.span(), m.end() - m.start() >= 14 and 14 <= len(d := only_digits(m[0])) <= 19 and check_digit_fits(d)
    for m in PHONE.finditer(text) if "+" in text else ():
        yield 3, *m.span(), 10 <= len(only_digits(m[0])) <= 15


def marked_spans(passage: str) -> list[tuple[int, int, int]] | None:
    """What the rules find in a passage when line breaks are read as spaces. None if
    that is no safe example: spans overlap, or a failed phone number may have run
    into its neighbour."""
    found = list(rule_matches(re.sub(r"\s", " ", passage)))
    spans = sorted((a, b, k) for k, a, b, valid in found if valid)
    if any(k == 3 and not valid for k, _, _, valid in found) or any(x[1] > y[0] for x, y in zip(spans, spans[1:])):
        return None
    return spans


def span_features(text: str, start: int, stop: int) -> list[bool]:
    """What a whole candidate span looks like."""
    span, before, after = text[start:stop], text[start - 1 : start] if start else "", text[stop : stop + 2]
    digits = only_digits(span)
    n, letters, ats = len(digits), any(map(str.isalpha, span)), span.count("@")
    return [
        True, n == 0, 1 <= n <= 3, 4 <= n <= 9, 10 <= n <= 13, n in (14, 15), 16 <= n <= 19, n > 19,
        letters, ats > 0, span[0] == "+" and span[1:2].isdigit(), any(map(str.isspace, span)),
        14 <= n <= 19 and check_digit_fits(digits),
        IP.fullmatch(span) is not None and small_parts(span),
        ats == 1 and next(email_matches(span), None) == (0, len(span)),
        re.fullmatch(r"[\s0-9-]+", span) is not None,
        re.fullmatch(r"\+?[\s().0-9-]+", span) is not None,
        before.isalnum() or before in tuple("._%+-@"),
        after[:1].isalnum() or after[:1] == "@" or (after[:1] in tuple(".-") and after[1:].isalnum()),
        not (span[0].isalnum() or span[0] in "+("), not span[-1].isalnum(),
    ]


N_FEATURES = len(span_features("0", 0, 1))


def token_borders(text: str) -> list[int]:
    return [0, *accumulate(map(len, TOKEN.findall(text)))]


def candidate_spans(text: str, borders: list[int], ends: range) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The candidate spans (first and last border) that end at the borders ``ends``,
    in order of their ends, and a row of features for each."""
    spans = [
        (i, j)
        for j in ends
        if not text[borders[j] - 1].isspace()
        for i in range(max(0, j - MAX_TOKENS), j)
        if not text[borders[i]].isspace() and borders[j] - borders[i] <= MAX_CHARS
    ]
    rows = [span_features(text, borders[i], borders[j]) for i, j in spans]
    return spans, np.array(rows, np.float64).reshape(-1, N_FEATURES)


def best_split(n_tokens: int, scored: Iterable[tuple[int, int, int, float]]) -> list[tuple[int, int, int]]:
    """The spans without overlap whose scores add up to most, as (first border, last
    border, kind). ``scored`` adds each span's score and ascends by last border;
    tokens outside spans score 0."""
    best, choice, done = [0.0] * (n_tokens + 1), [None] * (n_tokens + 1), 0
    for first, last, kind, score in scored:
        for j in range(done + 1, last + 1):
            best[j] = best[j - 1]
        done = last
        if best[first] + score > best[last]:
            best[last], choice[last] = best[first] + score, (first, last, kind)
    found, end = [], done
    while end:
        if choice[end] is None:
            end -= 1
        else:
            found.append(choice[end])
            end = choice[end][0]
    return found[::-1]


def fit_field(passages: list[str], steps: int = 150, penalty: float = 1e-3) -> np.ndarray | None:
    """Weights (features by kinds) with the highest likelihood of the marked spans.

    All passages go through the forward and backward sums together. None without an example.
    """
    examples = [(p, marks) for p in passages if (marks := marked_spans(p)) is not None]
    where, rows, gold, sizes = [], [], [], []
    for text, marks in examples:
        borders = token_borders(text)
        spans, features = candidate_spans(text, borders, range(1, len(borders)))
        place = {b: i for i, b in enumerate(borders)}
        wanted = {(place.get(a), place.get(b)): k for a, b, k in marks}
        if not wanted.keys() <= set(spans):
            continue
        where += [(len(sizes), i, j) for i, j in spans]
        gold += [[wanted.get(s) == k for k in range(len(KINDS))] for s in spans]
        rows.append(features)
        sizes.append(len(borders) - 1)
    if not rows:
        return None
    x, y, size = np.concatenate(rows), np.array(gold, np.float64).reshape(-1, len(KINDS)), np.array(sizes)
    text, first, last = np.array(where).reshape(-1, 3).T
    n, length = len(sizes), int(size.max())
    by_end = [np.flatnonzero(last == j) for j in range(length + 1)]
    by_start = [np.flatnonzero(first == i) for i in range(length + 1)]
    weights, mean, square = (np.zeros((N_FEATURES, len(KINDS))) for _ in range(3))
    for step in range(1, steps + 1):
        score = x @ weights
        total = np.logaddexp.reduce(score, axis=1)
        ahead, behind = np.zeros((length + 1, n)), np.full((length + 1, n), -np.inf)
        for j in range(1, length + 1):
            ahead[j] = ahead[j - 1]
            at = by_end[j]
            np.logaddexp.at(ahead[j], text[at], ahead[first[at], text[at]] + total[at])
        behind[size, np.arange(n)] = 0
        for i in range(length - 1, -1, -1):
            behind[i] = np.logaddexp(behind[i], behind[i + 1])
            at = by_start[i]
            np.logaddexp.at(behind[i], text[at], behind[last[at], text[at]] + total[at])
        outside = ahead[first, text] + behind[last, text] - behind[0, text]
        slope = x.T @ (y - np.exp(score + outside[:, None])) / n - penalty * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def label_passage(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """Kind, start and stop of the spans that the field finds in a passage."""
    borders = token_borders(text)

    def scored() -> Iterator[tuple[int, int, int, float]]:
        for first in range(1, len(borders), SCORED_ENDS):
            spans, features = candidate_spans(text, borders, range(first, min(first + SCORED_ENDS, len(borders))))
            scores = features @ weights
            for (i, j), kind, value in zip(spans, scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist(), strict=True):
                yield i, j, kind, value

    return [(k, borders[i], borders[j]) for i, j, k in best_split(len(borders) - 1, scored())]


def _spans(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    named = [[dict(zip(("kind", "start", "stop"), s)) for s in sorted(r, key=lambda s: (s[1], s[0]))] for r in rows]
    return pa.array(named, pa.list_(kind))


def find_by_rules(docs: DataFrame) -> DataFrame:
    """``doc_id``, spans that the ``rules`` find, and ``passages`` for the field."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.struct([("start", pa.int32()), ("text", pa.string()), ("marked", pa.bool_())])
        for batch in batches:
            rules, passages = [], []
            for text in batch.column("text").to_pylist():
                found = [(m.start(), m[0]) for m in PASSAGE.finditer(text or "")]
                # All rules need a digit or an @, and all that they take lies in passages or touches them.
                rules.append([m[:3] for m in rule_matches(text) if m[3]] if found else [])
                passages.append([{"start": a, "text": p, "marked": bool(marked_spans(p))} for a, p in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _spans(rules), pa.array(passages, pa.list_(part))], ["doc_id", "rules", "passages"]
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(find, FOUND_SCHEMA)


def example_passages(found: DataFrame, most: int = FIT_PASSAGES) -> list[str]:
    """At most ``most`` different short passages with marked spans, and as many without."""
    passages = found.select(F.explode("passages").alias("p")).select("p.text", "p.marked")
    short = passages.where(F.length("text") <= FIT_CHARS).distinct()
    drawn = lambda kind: short.where(kind).orderBy(F.xxhash64("text"), "text").limit(most).select("text")
    return [r.text for r in drawn(F.col("marked")).unionByName(drawn(~F.col("marked"))).collect()]


def find_private_spans(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``rules`` and ``added``: spans (``kind`` as a place in KINDS, ``start``
    and ``stop`` in code points) that the rules find and that the field adds.

    ``added`` never overlaps ``rules``; both are ordered by start, then kind. Null and
    empty texts have no spans. Repeated rows and null ids are handled row by row. An
    empty table gives no rows, and a table without any span to learn from none in
    ``added``. Other columns are ignored. What the rules find is stored under
    ``folder``, so each text is read once.
    """
    spark = docs.sparkSession
    find_by_rules(docs).write.parquet(f"{folder}/rules")
    found = spark.read.schema(FOUND_SCHEMA).parquet(f"{folder}/rules")
    shared = spark.sparkContext.broadcast(fit_field(example_passages(found)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        label = lru_cache(10_000)(lambda text: label_passage(text, weights))
        for batch in batches:
            added = []
            for rules, passages in zip(*(batch.column(c).to_pylist() for c in ("rules", "passages")), strict=True):
                spans = [(k, p["start"] + a, p["start"] + b) for p in passages if weights is not None for k, a, b in label(p["text"])]
                added.append(without_overlap(spans, rules))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("rules"), _spans(added)], ["doc_id", "rules", "added"])

    return found.mapInArrow(add, f"doc_id long, rules {SPANS}, added {SPANS}")


def without_overlap(spans: list[tuple[int, int, int]], taken: list[dict]) -> list[tuple[int, int, int]]:
    """The ``spans`` that touch none of ``taken``; both ascend by start."""
    kept, at = [], 0
    reach = list(accumulate((t["stop"] for t in taken), max))
    for kind, start, stop in spans:
        while at < len(taken) and taken[at]["start"] < stop:
            at += 1
        if not at or reach[at - 1] <= start:
            kept.append((kind, start, stop))
    return kept


def as_text(spans) -> F.Column:
    """A column of spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.stop)), ",")
