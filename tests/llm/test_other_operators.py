"""Vector search, web archives and chat rendering on small made-up rows."""

import base64
import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from itemsim.llm import chat_perspectives, cover_tree, web_archive


def test_top_k_equals_brute_force(spark):
    rng = np.random.RandomState(1)
    vectors = [(i, rng.normal(size=4).tolist()) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 360)]  # many equal vectors, so many ties
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    codes = cover_tree.whole_numbers(table, 64.0)
    got = {tuple(r) for r in cover_tree.exact_top_k(codes, F.col("vec_id") % 20 == 0, k=5).collect()}
    ids, rows = np.array([i for i, _ in vectors]), np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    want = set()
    for q in np.flatnonzero(ids % 20 == 0):
        scores, others = rows @ rows[q], ids != ids[q]
        best = np.lexsort((ids[others], -scores[others]))[:5]
        want |= {(ids[q], r + 1, ids[others][b], scores[others][b]) for r, b in enumerate(best)}
    assert got == want
    assert cover_tree.exact_top_k(codes.where(F.lit(False)), F.lit(True), k=5).count() == 0


def test_vectors_are_assigned_once_and_searched_from_storage(spark, tmp_path, monkeypatch):
    """Several regions and blocks meet; the search itself no longer reads the vectors' table."""
    monkeypatch.setattr(cover_tree, "DATA_BLOCK", 60)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 20)
    rows = np.random.RandomState(2).randint(-9, 10, size=(300, 3))
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    spark.createDataFrame(table, "vec_id long, code array<long>").write.parquet(str(tmp_path / "vectors"))
    found = cover_tree.exact_top_k(spark.read.parquet(str(tmp_path / "vectors")), F.col("vec_id") % 10 == 0, k=4)
    assert not [path for path in found.inputFiles() if str(tmp_path) in path]
    want = set()
    for q in range(0, 300, 10):
        scores = rows @ rows[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        want |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_few_queries_get_few_copies_of_the_data(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "DATA_BLOCK", 30)
    rows = np.random.RandomState(4).randint(-9, 10, size=(300, 3)).tolist()
    codes = spark.createDataFrame(list(enumerate(rows)), "vec_id long, code array<long>")
    found = cover_tree.exact_top_k(codes, F.col("vec_id") % 10 == 0, k=4)
    stored = spark.read.parquet(*[path for path in found.inputFiles() if "/queries/" in path])
    assert stored.count() == 30 and stored.select("region").distinct().count() == 1


def test_both_trees_split_and_prune_clustered_rows(monkeypatch):
    rng = np.random.RandomState(3)
    rows = np.floor(np.repeat(rng.normal(size=(12, 6)) * 500, 50, axis=0) + rng.normal(size=(600, 6)) * 4)
    ids, asked = np.arange(600), np.arange(0, 600, 3)
    assert all(cover_tree.cover_tree(x, leaf=16)[0].children for x in (rows, rows[asked]))
    bounds, highest = [], cover_tree.highest_product
    monkeypatch.setattr(cover_tree, "highest_product", lambda a, b: bounds.append(highest(a, b)) or bounds[-1])
    scores = (rows[asked] @ rows.T).astype(int)
    scores[np.arange(len(asked)), asked] = np.iinfo(int).min + 1
    want = {(asked[q], i, s[i]) for q, s in enumerate(scores) for i in np.lexsort((ids, -s))[:5]}
    found = cover_tree.search_block(asked, rows[asked], np.full(len(asked), -np.inf), ids, rows, 5, leaf=16)
    assert set(found.itertuples(index=False, name=None)) == want
    fifth = np.sort(scores, axis=1)[:, -5]
    assert any(bound < fifth.min() for bound in bounds)


@pytest.mark.parametrize("size", [1, 2**24])  # products of the larger numbers are beyond exact doubles
def test_only_scores_over_the_floors_are_ranked(monkeypatch, size):
    rng = np.random.RandomState(5)
    rows = rng.randint(-3, 4, size=(900, 8)) * size  # small numbers, so many ties
    ids, k = rng.permutation(900), 5
    ids[:20] = ids[20:40]  # repeated ids
    asked = np.arange(0, 900, 18)
    scores = rows[asked] @ rows.T
    want, floors = set(), []
    for q, own in zip(scores, ids[asked]):
        others = np.flatnonzero(ids != own)
        best = others[np.lexsort((ids[others], -q[others]))[:k]]
        want |= {(own, ids[b], q[b]) for b in best}
        floors.append(q[best[-1]] - 0.5)
    floors[0] = -np.inf  # one query without a floor

    def found():
        block = cover_tree.search_block(ids[asked], rows[asked].astype(float), np.array(floors), ids, rows.astype(float), k)
        return set(block.itertuples(index=False, name=None))

    with monkeypatch.context() as patched:
        patched.setattr(np, "partition", lambda *_, **__: pytest.fail("looked for the highest of all scores"))
        assert found() == want
    floors = [-np.inf] * len(asked)
    assert found() == want


def test_archives_round_trip_and_stay_plain_zstandard(spark, tmp_path):
    pages = [(1, "http://a/x y", "<p>é</p>"), (2, None, None), (3, "u", ""), (7, "u", "<p>é</p>"), (5, "u", "<p>é</p>")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, refers_to int")
    folder = str(tmp_path / "bundles")
    index = web_archive.write_bundles(table, folder, frame_bytes=900)
    rows = {r.page_id: r for r in web_archive.read_records(spark, index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 5: ("revisit", 1), 7: ("revisit", 1),
    }
    assert rows[7].payload_bytes == len("<p>é</p>".encode()) and rows[3].payload_bytes == 0
    assert hashlib.sha1(b"").hexdigest() and rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    for path in (tmp_path / "bundles").glob("*.zst"):
        with path.open("rb") as f:
            text = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n")


def test_archives_keep_every_payload_of_a_repeated_id(spark, tmp_path):
    pages = [(1, "u", "old"), (5, "u", "old"), (5, "u", "new"), (7, "u", "new")]
    index = web_archive.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "b"))
    rows = web_archive.read_records(spark, index, str(tmp_path / "b")).collect()
    digest = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in ("old", "new")}
    assert {(r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        (1, digest["old"], "response", None), (5, digest["old"], "revisit", 1),
        (5, digest["new"], "response", None), (7, digest["new"], "revisit", 5),
    }


def test_every_participant_speaks_as_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Yo"),
        (1, 300, "ann", "Later"), (2, 0, "system", "Alone"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, turns string")
    rows = {(r.perspective, r.segment): r for r in chat_perspectives.render_perspectives(table).collect()}
    assert set(rows) == {(p, s) for p in ("ann", "bob", "unknown") for s in (0, 1)}
    ann = rows["ann", 0]
    assert ann.rendered == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi <| im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>user name=unknown\nYo<|im_end|>\n"
    )
    assert [ann.rendered[a : a + n] for a, n in ann.target_spans] == ["Hi <| im_end|><|im_end|>"]
    assert rows["bob", 1].target_chars == 0 and rows["ann", 1].target_chars == len("Later<|im_end|>")
