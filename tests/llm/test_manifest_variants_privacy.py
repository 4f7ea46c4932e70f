"""Hash manifests, spelling variants and personal data on small made-up rows, against plain Python."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemsim.llm import hash_manifest, private_spans, queries, spelling_variants

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(digests, fanout):
    """The last node, and each leaf's siblings as (before, after) by level."""
    proofs, nodes, under = [[] for _ in digests], list(digests), [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        nodes, under = [sha(*(nodes[i] for i in r)) for r in runs], [sum((under[i] for i in r), []) for r in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_a_tree_built_in_memory(spark, tmp_path, monkeypatch, fanout):
    monkeypatch.setattr(hash_manifest, "BLOCK_RUNS", 2)  # several windows for each group
    rows = [(i, f"s{i % 3}", "en" if i % 4 else "é", i, f"Text {i}") for i in range(150)]
    rows += [(500, None, None, None, None), (501, "", None, 0, ""), (7, "again", "en", 7, "Text"), (502, "s", "alone", 1, "A\n")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCUMENTS + ", tree string")
    copies = docs.withColumn("received", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = hash_manifest.audit_copies(copies, str(tmp_path), "received", fanout=fanout).collect()
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, want = [], {}
    for lang in langs:
        leaves = sorted((r[0], plain_leaf(r), r) for r in rows if r[2] == lang)
        trees.append((leaves, *plain_tree([x[1] for x in leaves], fanout)))
    root, upper = plain_tree([t[1] for t in trees], fanout)
    for (leaves, top, proofs), rest in zip(trees, upper):
        for (doc, leaf, row), proof in zip(leaves, proofs):
            changed = doc % 2 == 0 and row[4] != (row[4] or "").lower() and row[4] is not None
            want[leaf] = (doc, top, root, proof + rest, not changed)
    assert {r.leaf: (r.doc_id, r.subroot, r.root, [tuple(p) for p in r.proof], r.verified) for r in got} == want
    assert len(got) == len(rows) and all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_no_documents_and_of_one(spark, tmp_path):
    one = spark.createDataFrame([(1, "s", "en", 2, "hi")], DOCUMENTS)
    assert hash_manifest.audit_copies(one.limit(0), str(tmp_path / "none")).count() == 0
    row = hash_manifest.audit_copies(one, str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == [] and row.verified


def one_letter_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_variants_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spelling_variants, "LEAF_PAIRS", 8)
    rng = np.random.RandomState(4)
    parts = ["tion", "ing", "the", "er", "ß", "é", "an", "xo"]
    stems = ["".join(rng.choice(parts, 4)) for _ in range(60)]
    words = [s for s in stems for _ in range(rng.randint(2, 60))]
    for s in stems * 3:  # made-up misspellings
        i = rng.randint(len(s))
        words += [s[:i] + s[i + 1 :], s[:i] + "Z" + s[i:], s[:i] + "q" + s[i + 1 :]] * 2
    words += ["abcdefgh"] * 2000 + ["abcdefg"] * 200 + ["abcdeg"] * 9 + ["abcdezg"] * 20 + ["abcdezzg"] * 2 + ["x" * 5000] * 2
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "12 _ 7", "Ünterwegs×mal÷x Ünterwegs×mal÷x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_letter_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    rows = spelling_variants.group_variants(docs, str(tmp_path / "all")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert root("abcdezzg") == "abcdefgh" and sum(map(len, near.values())) > 300
    assert spelling_variants.group_variants(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_blocks_of_a_crowded_subtree_lose_no_pair(spark):
    words = ["".join(p) for p in itertools.permutations("abcdefg", 7)][:400] + ["abcdefgh", "abcdef" + "z"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [frozenset((r.a, r.b)) for r in spelling_variants.near_words(table, block_words=50).collect()]
    want = {frozenset(p) for p in itertools.combinations(words, 2) if one_letter_apart(*p)}
    assert set(got) == want and len(got) == len(want)


# Made-up addresses and numbers.
CARDS = ["4539578763621486", "4111 1111 1111 1111", "378282246310005"]
PERSONAL = [
    lambda r: f"x{r.randint(99)}.y@mail{r.randint(9)}.example.com",
    lambda r: ".".join(str(r.randint(256)) for _ in range(4)),
    lambda r: CARDS[r.randint(3)],
    lambda r: f"+1 ({r.randint(100, 999)}) 555-{r.randint(1000, 9999)}",
]
OTHER = [lambda r: str(r.randint(3000)), lambda r: f"{r.randint(99)}.{r.randint(99)}%", lambda r: f"{r.randint(10**9):016d}", lambda r: "a1b2c3" * 6]


def test_rules_equal_plain_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    rng = np.random.RandomState(5)
    for _ in range(5000):
        text = "".join(rng.choice(list("12 +a@.-("), rng.randint(25)))
        want = [(k, *m.span()) for k, p in enumerate(patterns) for m in re.finditer(p, text)]
        assert [m[:3] for m in private_spans.rule_matches(text)] == want
    assert not list(private_spans.rule_matches("a" * 10**6 + "@" + " @b.c" * 10**5))


def test_best_split_equals_all_splits():
    rng = np.random.RandomState(6)
    for _ in range(100):
        spans = [(i, j) for j in range(1, 7) for i in range(j) if rng.rand() < 0.5]
        scored = [(i, j, 0, float(s)) for (i, j), s in zip(spans, rng.normal(size=len(spans)))]
        apart = lambda c: all(x[1] <= y[0] for x, y in itertools.pairwise(sorted(c)))
        totals = [sum(s[3] for s in c) for n in range(7) for c in itertools.combinations(scored, n) if apart(c)]
        values = {s[:2]: s[3] for s in scored}
        assert np.isclose(max(totals), sum(values[s[:2]] for s in private_spans.best_split(6, scored)))


def test_field_adds_what_the_rules_miss_and_nothing_else(spark, tmp_path):
    rng = np.random.RandomState(7)
    texts = [f"word {rng.choice(PERSONAL + OTHER)(rng)} more" for _ in range(600)]
    hidden = {
        "call +1 (900) 555-2077 52.100.162.174 now": ["phone:5:22", "ip:23:37"],
        "🙂 +1 (900)\n555-2077 x": ["phone:2:19"],
        "pay 4539578763621486 4111111111111111 x": ["card:4:20", "card:21:37"],
    }
    clean = ["in 1999 and 2001, 35 of 120", None, "", "@ 7", "1 " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, *hidden, *clean])], "doc_id long, text string, rules int")
    found = private_spans.find_private_spans(docs, str(tmp_path / "all"))
    rows = {r.doc_id: r for r in found.select("doc_id", *(private_spans.as_text(F.col(c)).alias(c) for c in ("rules", "added"))).collect()}
    for i, want in enumerate(hidden.values(), len(texts)):
        assert rows[i].added
        assert sorted(filter(None, f"{rows[i].rules},{rows[i].added}".split(","))) == sorted(want)
    assert all(rows[len(texts) + len(hidden) + i][1:] == ("", "") for i in range(len(clean)))
    assert not any(rows[i].added for i in range(len(texts)))
    assert private_spans.find_private_spans(docs.limit(0), str(tmp_path / "none")).count() == 0


def test_report_counts_the_rules_by_kind(spark, tmp_path):
    texts = ["a@b.example c@d.example 1.2.3.4", "+1 (900) 555-2077 🙂 a@b.example", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.personal_data(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:5] for r in rows] == [(2, 1, 0, 0), (1, 0, 0, 1), (0, 0, 0, 0)]
    first = "email:0:11,email:12:23,ip:24:31"
    assert (rows[0].base_sha256, rows[0].spans) == (sha(first), first)
    assert rows[1].spans == "phone:0:17,email:20:31" and rows[2].base_sha256 == sha("")
