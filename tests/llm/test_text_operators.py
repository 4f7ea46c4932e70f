"""Corpus operators on small made-up texts with odd rows, against plain Python."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from itemsim.llm import byte_pieces, near_dups, ngram_scores, packing, quality_model, quality_rules, token_records
from itemsim.llm.chunk_encoding import library_encoder, read_vocabulary

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards quietly mix many potions near old stone bridges".split()
ODD = [
    None, "", "   ", "\n\t x", "a  b", "it's  DON'T\t\tx", "<|endoftext|> hi", "é x  y  z\n\n  q\x1c r \x85 s",
    "x　　 y  é  ", "🙂🙂 x", "trail \n", "!?" * 200, "word " * 3000,
]


def sentence(seed, n):
    rng = np.random.RandomState(seed)
    return " ".join(f"{WORDS[i]}{rng.randint(50)}" for i in rng.randint(len(WORDS), size=n))


def frame(spark, texts):
    """Documents with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, kept string")


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in word_list(text)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer

    text = read_vocabulary(name)
    whole = Tokenizer.from_str(text)
    whole.encode_special_tokens = True
    encoder = library_encoder(text, cached_chunks=50)
    for _ in range(2):  # with and without known chunks
        got = [r.ids[a:b].tolist() for r in encoder.rows(pa.array(ODD)) for a, b in zip(r.offsets, r.offsets[1:])]
        assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in ODD]


def test_byte_pieces_match_the_rank_encoder_and_decode(spark):
    import tiktoken

    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken")
    ranks = {p: i for i, p in enumerate(byte_pieces.read_ranks(vocabulary))}
    plain = tiktoken.Encoding("own", pat_str=byte_pieces.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pieces.encode_documents(frame(spark, ODD), vocabulary).persist()
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: plain.encode_ordinary(t or "") for i, t in enumerate(ODD)}
    decoded = byte_pieces.decode_documents(encoded, vocabulary).collect()
    assert {r.doc_id: bytes(r.data) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(ODD)}


def test_records_round_trip_and_notice_damage(spark, tmp_path):
    text = read_vocabulary("word_bpe_49k.json")
    docs = frame(spark, ODD).union(frame(spark, ["again"]))  # id 0 twice
    folder = f"file://{tmp_path}/records"
    index = token_records.write_token_records(docs, folder, text, end_id=2)
    rows = sorted(token_records.record_digests(spark, index, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([0, *range(len(ODD))])
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    read = token_records.read_token_records(index, folder).collect()
    assert {(r.doc_id, zlib.crc32(r.ids)) for r in read} == {(r.doc_id, r.ids_crc32) for r in rows}
    end_only = zlib.crc32(np.array([2], "<u4").tobytes())
    assert (rows[2].n_tokens, rows[2].ids_crc32) == (1, end_only)  # the empty text
    record = bytearray(token_records.frame_records([b"12345678"])[0])
    record[13] ^= 1
    with pytest.raises(ValueError, match="payload is damaged"):
        token_records.unframe_records([memoryview(record)])


def test_rule_counts_and_verdicts(spark):
    texts = [*ODD, "a b c d e f g h a b c d e f g h i", "x y\n\nx y\n x y"]
    texts += [sentence(i, 60) + "." for i in range(60)] + ["## $$ " + sentence(99, 60).replace(" ", "$$$ ")]
    rows = quality_rules.judge(quality_rules.text_counts(frame(spark, texts))).orderBy("doc_id").collect()
    for r, text in zip(rows, texts, strict=True):
        words = word_list(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if word_list(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
    assert not rows[-1].kept and not rows[0].kept
    kept = quality_rules.keep_good_texts(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "kept"]
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_near_duplicates_equal_brute_force(spark):
    base = [sentence(i, 80) for i in range(12)]
    texts = [*ODD, *base, *base[:4], "one two", "One TWO", "one two three"]
    for n in (1, 2, 3, 5):  # copies with more and more words replaced, and a family of close copies
        texts += [" ".join("new" if i % 79 < n and i > 3 else w for i, w in enumerate(b.split())) for b in base]
    texts += [base[0] + f" tail{i}" for i in range(30)]
    sets = []
    for t in texts:
        w = lowered(t)
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_dups.near_duplicates(frame(spark, texts), percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), c) for s, c in zip(sets, label, strict=True)]


def test_keys_join_signatures_within_the_distance():
    rng = np.random.RandomState(0)
    distance = near_dups.signature_distance(0.85)
    one = rng.randint(0, 256, (200, near_dups.POSITIONS)).astype(np.uint8)
    other = one.copy()
    for row in other:
        row[rng.choice(near_dups.POSITIONS, distance, replace=False)] ^= 1
    a, b = near_dups.chunk_keys(one, distance), near_dups.chunk_keys(other, distance)
    assert (a == b).any(axis=1).all()


def test_fewer_edges_keep_the_components(spark):
    pairs = [(a, b) for a in range(12) for b in range(a + 1, 12) if a % 3 == b % 3] + [(20, 22), (21, 22), (21, 23)]
    kept = near_dups.fewer_edges(spark.createDataFrame(pairs, "src long, dst long")).collect()
    assert len(kept) < len(pairs)

    def groups(edges):
        label = {x: x for e in edges for x in e}
        for _ in label:
            for a, b in edges:
                label[a] = label[b] = min(label[a], label[b])
        return label

    assert groups([tuple(e) for e in kept]) == groups(pairs)


def test_packing_is_gapless_and_near_its_bound(spark):
    docs = frame(spark, [*ODD, *(sentence(i, 5 + 7 * i % 90) for i in range(150))])
    pieces = packing.token_pieces(docs, read_vocabulary("byte_bpe_50k.json"), end_id=2, capacity=256)
    rows = packing.pack_pieces(pieces, 256, partition_pieces=40).toPandas()
    assert len(rows) == pieces.count()
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (filled.cumsum() - rows["length"] == rows["offset"]).all() and filled.sum().max() <= 256
    assert len(filled) <= packing.fewest_sequences(rows["length"].to_numpy(), 256) + 1
    cut = rows[rows["doc_id"] == len(ODD) - 1].sort_values("piece")
    assert (cut["length"].iloc[1:] == 256).all() and (cut["start"].diff().iloc[2:] == 256).all()


def test_backoff_scores_leave_the_text_itself_out(spark):
    texts = [*ODD, *(sentence(i % 9, 40) for i in range(20))]
    # Texts that share word runs of several lengths.
    texts += ["a b c d e f", "a b c d e g", "x b c d e f", "y c d e f", "e f a b c", "f e d c b a"]
    words = [lowered(t) for t in texts]

    def grams(x, order):
        return Counter(tuple(x[i : i + n]) for n in range(1, order + 1) for i in range(len(x) - n + 1))

    def check(found, order):
        rows = {r.doc_id: r for r in found.collect()}
        corpus = sum((grams(x, order) for x in words), Counter())
        for i, x in enumerate(words):
            own, score, shortened = grams(x, order), 0.0, 0
            others = lambda gram: corpus[gram] - own[gram]
            for j in range(len(x)):
                longest = first = max(0, j - order + 1)
                while first < j and not others(tuple(x[first : j + 1])):
                    first += 1
                gram = tuple(x[first : j + 1])
                below = others(gram[:-1]) if first < j else sum(map(len, words)) - len(x)
                score += (first - longest) * np.log(0.4) + np.log(max(others(gram), 1) / below)
                shortened += first > longest
            assert (rows[i].n_words, rows[i].n_backoffs) == (len(x), shortened)
            assert rows[i].log_score == pytest.approx(score)

    check(ngram_scores.backoff_scores(frame(spark, texts)), 5)
    check(ngram_scores.backoff_scores(frame(spark, texts), order=2), 2)


def test_only_ngrams_that_may_repeat_are_counted_in_full():
    texts = [" ".join(f"w{i}x{j}" for j in range(500)) for i in range(4)]
    texts += ["the very same five words", "again the very same five words"]
    grams, _ = ngram_scores.gram_codes(pa.array(texts, pa.large_string()), 5)
    short, _ = ngram_scores.short_codes(grams, 24)
    none = np.zeros(len(short), bool)
    assert [m.sum() for m in ngram_scores.may_repeat(grams, none, 24)] == [2011, 8, 6, 4, 2]
    # Found in another chunk too, all of them have to be counted.
    assert [m.sum() for m in ngram_scores.may_repeat(grams, ~none, 24)] == [(g > 0).sum() for g in grams]


def test_count_buckets_follow_the_text_not_the_session():
    chunk = ngram_scores.CHUNK_BYTES
    assert [ngram_scores.bucket_count(n) for n in (0, 1, chunk, 1000 * chunk)] == [2, 2, 2, 2000]


def test_classifier_learns_from_trusted_texts_only(spark, tmp_path):
    good = [sentence(i, 60).capitalize() + "." for i in range(150)]
    bad = [sentence(i, 60).upper().replace(" ", "!! ") for i in range(50)]
    docs = frame(spark, [*good, *bad, *ODD])
    labels = spark.createDataFrame([(i, 1) for i in range(0, 150, 2)] + [(170, None)], "doc_id long, quality int")
    rows = quality_model.score_quality(docs, labels, str(tmp_path / "a")).collect()
    assert len(rows) == len(good) + len(bad) + len(ODD) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 200]
    assert np.mean([r.predicted == (r.doc_id < 150) for r in unseen]) > 0.95
    alone = quality_model.score_quality(docs, labels.where("quality = 0"), str(tmp_path / "b"))
    assert {r.score for r in alone.select("score").distinct().collect()} == {0.5}


def test_classifier_learns_from_every_batch(spark):
    good = [sentence(i, 60).capitalize() + "." for i in range(300)]
    bad = [sentence(i, 60).upper().replace(" ", "!! ") for i in range(100)]
    features = quality_model.feature_rows(frame(spark, [*good, *bad])).checkpoint()
    matrix = quality_model.text_features(pa.array([*good, *bad], pa.large_string())).astype(np.float16).astype(float)
    mean, scale = quality_model.feature_scale(features)
    assert np.allclose(mean, matrix.mean(axis=0), atol=1e-5) and np.allclose(scale, matrix.std(axis=0) + 0.01, atol=1e-3)
    trusted = spark.range(0, 300, 3).withColumnRenamed("id", "doc_id")
    model = quality_model.fit_quality_model(features, trusted, trusted_rows=50, batch_rows=80)
    assert np.mean((model.scores(matrix) >= 0.3) == (np.arange(400) < 300)) > 0.97


def test_one_enormous_word_changes_no_other_verdict(spark, tmp_path):
    texts = [sentence(i, 60) for i in range(150)] + [sentence(i, 60).upper().replace(" ", "!! ") for i in range(50)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 150, 2)], "doc_id long, quality int")
    plain, odd = frame(spark, texts), frame(spark, [*texts, "x" * 2_000_000])
    before = quality_model.score_quality(plain, labels, str(tmp_path / "a")).collect()
    after = quality_model.score_quality(odd, labels, str(tmp_path / "b")).collect()
    assert {(r.doc_id, r.predicted) for r in before} == {(r.doc_id, r.predicted) for r in after if r.doc_id < 200}
    assert len(after) == 201 and all(0 <= r.score <= 1 for r in after)
    kept = quality_model.keep_good_texts(odd, labels, str(tmp_path / "c")).where("doc_id < 200").select("doc_id")
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in before if r.predicted}


def test_empty_tables(spark, tmp_path):
    none = frame(spark, ["x"]).where(F.lit(False))
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    assert near_dups.near_duplicates(none).count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, vocabulary, 2, 64), 64).count() == 0
    assert ngram_scores.backoff_scores(none).count() == 0
    assert quality_rules.keep_good_texts(none).count() == 0
    index = token_records.write_token_records(none, str(tmp_path / "r"), vocabulary, 2)
    assert token_records.record_digests(spark, index, str(tmp_path / "r")).count() == 0
