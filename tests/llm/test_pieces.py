"""Piece encoding against the library it must agree with, on random and odd texts."""

import hashlib
import random

import pytest

from marquee.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.PieceEncoder(model)


ALPHABETS = (" ", " \t\r\n", "ab ", "aeinrst", " abc▁éÉ漢🙂\x00​", "=-* ", "日本語ひらがな一二", "0123 .,", "<s></s><0x41>")


def test_ids_equal_the_librarys(encoder):
    rng = random.Random(4)
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 50))) for alphabet in ALPHABETS for _ in range(800)]
    names = [encoder.names[i] for i in range(encoder.own)]
    texts += ["".join(rng.choices(names, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["a" * 100_000, "ab" * 50_000, " " * 10_000, "".join(rng.choices("etaoinshr", k=100_000))]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == encoder.library.encode(text, add_bos=True, add_eos=True), text[:80]
        assert encoder.decode(ids) == encoder.library.decode(ids)


def test_search_goes_back_where_the_longest_piece_does_not_fit(encoder):
    # Words whose pieces are not the longest ones from left to right.
    words = [name for name in encoder.ids if name.isascii() and name.isalpha()]
    rng, turned = random.Random(5), 0
    for _ in range(2000):
        text = rng.choice(words) + rng.choice(words)
        longest, at = [], 0
        while at < len(text):
            longest.append(encoder.longest(text, at))
            at += len(encoder.names[longest[-1]])
        found = encoder.backtrack(text)
        assert [encoder.names[i] for i in found] == encoder.merge(text)
        turned += found != longest
    assert turned > 100


def test_documents_round_trip(spark, model):
    rows = [(1, "One  text,\nwith lines.", 7), (1, "One  text,\nwith lines.", 7), (2, None, 7), (3, "", 7), (None, "é🙂", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    encoded = pieces.encode_documents(docs, model)
    decoded = pieces.decode_documents(encoded, model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in decoded) == sorted((i or 0, t or "") for i, t, _ in rows)
    digests = {r.doc_id: r for r in pieces.round_trip_digests(docs, model).collect()}
    assert digests[2].n_tokens == digests[3].n_tokens == 2
    assert digests[3].ids_sha256 == hashlib.sha256(bytes([1, 0, 0, 0, 2, 0, 0, 0])).hexdigest()
    assert digests[1].decoded_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest()
    assert pieces.round_trip_digests(docs.where("false"), model).count() == 0
