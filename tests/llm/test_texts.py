"""Classifiers, fingerprints and search structures on small made-up texts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from narrata.llm import bucket_digest, decontaminate, mixing, quality, secrets, simhash, toxicity
from narrata.llm.token_files import PART_BYTES, WordEncoder, write_tokens
from narrata.llm.wavelet import WaveletMatrix


def _auc(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2


def test_quality_on_held_out_texts():
    rng = random.Random(1)
    vocabulary = ["river", "stone", "walked", "slowly", "the", "a", "morning", "because", "light", "over"]

    def text(good):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 15))) + "." for _ in range(rng.randint(1, 6))]
        return "\n".join(lines if good else [line.upper().replace(" ", "!! ") for line in lines]).encode()

    rows = [(text(i % 2), i % 2) for i in range(400)]
    model = quality.train(rows[:200])
    scores = model.score([t for t, _ in rows[200:]])
    assert _auc(scores, np.array([y for _, y in rows[200:]])) > 0.95
    assert np.isfinite(model.score([b"", b"\n\n", b"x" * 100_000, b"\xff\xfe"])).all()


def test_toxicity_on_held_out_texts():
    # Made-up texts; the marked words stand for abuse.
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(bad):
        return " ".join(rng.choices(vocabulary, k=60) + ["wretched", "numbskull"] * (2 * bad)).encode()

    rows = [(text(i % 2), i % 2) for i in range(400)]
    model = toxicity.train(rows[:200])
    scores = model.score([t for t, _ in rows[200:]])
    assert _auc(scores, np.array([y for _, y in rows[200:]])) > 0.95
    assert np.isfinite(model.score([b"", b" ", b"y" * 100_000])).all()


def test_toxic_words_of_a_rare_language_are_learnt():
    # Made-up texts; the marked words stand for abuse.
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = [(" ".join(rng.choices(vocabulary, k=20) + [word] * bool(word)).encode(), int(bool(word)))
            for word in ["wretched"] * 300 + ["schurke"] * 12 + [""] * 900]
    toxic, _ = toxicity.train_dictionaries(rows)
    assert b" wretched" in toxic and b" schurke" in toxic


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_without_examples(module):
    assert ((0 <= module.train([]).score([b"", b"text"])) & (module.train([]).score([b"", b"text"]) <= 1)).all()
    only_one_label = module.train([(b"one text", 1), (b"another", 1)])
    assert (only_one_label.score([b"text"]) > 0.5).all()


def test_bk_tree_finds_what_a_scan_finds():
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = list({centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 6))) & (1 << 64) - 1 for _ in range(400)})
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for value in values[::7]:
        assert sorted(tree.near(value, 3)) == sorted(v for v in values if (v ^ value).bit_count() <= 3)


def test_wavelet_matrix_round_trip():
    ids = np.random.default_rng(4).integers(0, 300, 3000)
    matrix = WaveletMatrix.build(ids.astype(np.uint16), 9)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 3000, 211)] == ids[::211].tolist()
    assert matrix.rank(7, 1500) == (ids[:1500] == 7).sum() and matrix.count(500) == 0
    assert [matrix.select(7, n) for n in range(matrix.count(7))] == np.flatnonzero(ids == 7).tolist()
    assert WaveletMatrix.build(np.zeros(0, np.uint16), 3).decode().size == 0


def test_bucket_digest_is_bounded_and_stable():
    text = ("all the words of a long enough text " * 30).encode()
    assert bucket_digest.digest(text) == bucket_digest.digest(bytes(text))
    near = bucket_digest.likeness(bucket_digest.digest(text), bucket_digest.digest(text + b"and a few more"))
    far = bucket_digest.likeness(bucket_digest.digest(text), bucket_digest.digest(bytes(range(256)) * 9))
    assert 0 <= far < near <= 1 == bucket_digest.likeness(bucket_digest.digest(b""), bucket_digest.digest(b""))


def test_trigram_queries():
    assert secrets.trigram_query(r"to(ken|tal)x?\d+") == [["ken", "oke", "tok"], ["ota", "tal", "tot"]]
    assert secrets.trigram_query(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_query(r"(abcd)*") == []


def test_edited_passages_are_found_and_others_left():
    rng = random.Random(5)
    vocabulary = [f"word{i}" for i in range(2000)]
    items = [(i, rng.choices(vocabulary, k=rng.randint(10, 60))) for i in range(80)]
    texts = []
    for _, words in items * 3:
        edited = list(words)
        for _ in range(len(words) // 5):
            place = rng.randrange(len(edited))
            rng.choice([lambda: edited.pop(place), lambda: edited.insert(place, "new"),
                        lambda: edited.__setitem__(place, "other")])()
        texts.append(" ".join(rng.choices(vocabulary, k=30) + edited + rng.choices(vocabulary, k=30)).encode())
    search = decontaminate.Benchmark(items).search
    found = {(text, item) for text, item, *_ in search(texts)}
    assert len(found & {(n, n % 80) for n in range(240)}) >= 0.97 * 240
    assert search([" ".join(rng.choices(vocabulary, k=500)).encode(), b"", b"word1"]) == []
    assert decontaminate.Benchmark([]).search([b"a b c"]) == []


@pytest.mark.parametrize("length", [15, 59, 100, 400])
@pytest.mark.parametrize("edit", ["delete", "insert", "replace"])
def test_every_passage_at_the_edit_limit_is_found(length, edit):
    rng = random.Random(length)
    vocabulary = [f"word{i}" for i in range(2000)]
    items = [(i, rng.choices(vocabulary, k=length)) for i in range(30)]
    texts = []
    for _, words in items:
        places = set(rng.sample(range(length), length // 5))
        edited = [w for n, word in enumerate(words) for w in (
            [word] if n not in places else {"delete": [], "insert": ["new", word], "replace": ["other"]}[edit])]
        texts.append(" ".join(rng.choices(vocabulary, k=30) + edited + rng.choices(vocabulary, k=30)).encode())
    found = {(text, item) for text, item, *_ in decontaminate.Benchmark(items).search(texts)}
    assert found == {(n, n) for n in range(30)}


def test_short_items_and_scripts_without_spaces():
    texts = ["Well, to be or  not, he said", "to be, not or", "\u4ed6\u8bf4\uff1a\u4eca\u5929\u5929\u6c14\u5f88\u597d\uff0c\u6211\u4eec\u53bb\u516c\u56ed\u3002",
             "\u4eca\u5929\u5929\u6c14\u4e0d\u597d \u201cGPT\u201d", "\u0e27\u0e31\u0e19\u0e19\u0e35\u0e49\u0e2d\u0e32\u0e01\u0e32\u0e28\u0e14\u0e35\u0e21\u0e32\u0e01"]
    items = ["To be or not", "\u5929\u6c14\u5f88\u597d", "\u4eca\u5929\u7684\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed", "gpt", "\u0e2d\u0e32\u0e01\u0e32\u0e28\u0e14\u0e35", "..."]
    search = decontaminate.Benchmark([(n, decontaminate.words(item.encode())) for n, item in enumerate(items)]).search
    assert sorted((text, item, edits) for text, item, _, _, edits in search([text.encode() for text in texts])) == [
        (0, 0, 0), (2, 1, 0), (2, 2, 1), (3, 3, 0), (4, 4, 0)]


def test_source_factors_meet_their_targets():
    tokens = np.array([[10.0, 0, 5], [100, 50, 1], [1, 1, 1]])
    wanted, factors = np.array([7.0, 60, 5]), np.array([0.5, 2, 1])
    own = mixing.source_factors(tokens, wanted, factors)
    drawn = (tokens * np.minimum(1, own[:, None] * factors)).sum(axis=1)
    assert np.allclose(drawn, [7, 60, 3])  # the last source is smaller than its target


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_apart_give_the_ids_of_the_whole_text(name):
    # Made-up texts: marks, digits, other scripts, combining characters and special tokens in odd places.
    texts = ["", "\u00c9 it's IT'S 'S <|ENDOFTEXT|> x<|endoftext|>y", "\u00e9a a\u0301 .\u0301 \u201c. a\u201c b\u201d. ...x x... a.b ab12 12.5 **'t",
             "\u0391\u03a3 \u0130stanbul a\u00a0b \x1c a\x85b \x00", "\u00d7a a\u00f7 \u00df \u1e9e \u00b5 \ufb01 \u00b2\u00b3a", "\u65e5\u672c\u3002 \u30c6! \U0001f642. ($5.00) (abc) #tag a&b",
             "Some words, again and again. " * (PART_BYTES // 20)]
    encoder = WordEncoder((Path(os.environ["TOKENIZER_DIR"]) / name).read_text())
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode([text.encode() for text in texts])] == [e.ids for e in whole]


def test_tokeniser_takes_texts_a_few_megabytes_at_a_time(spark, tmp_path):
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    shards = write_tokens(docs, str(tmp_path), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    assert shards.agg({"n_documents": "sum"}).first()[0] == 3000
    sizes = docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]}) for batch in batches), "bytes long")
    assert max(row.bytes for row in sizes.collect()) < 6_000_000
