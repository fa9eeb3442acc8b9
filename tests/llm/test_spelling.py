"""Spelling variants against plain edit distances, on words made up for the tests."""

import random
from collections import Counter

import pytest

from marquee.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdeé", "etaoinshrdlu"])
def test_variants_equal_all_pairs(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "COMMON_WORDS", 3)
    rng = random.Random(len(letters))
    stems = ["".join(rng.choices(letters, k=rng.randint(4, 12))) for _ in range(60)]
    words = []
    for _ in range(3000):
        word = rng.choice(stems)
        for _ in range(rng.choice((0, 0, 1, 1, 2))):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(("", rng.choice(letters), word[at] + rng.choice(letters))) + word[at + 1:]
        words.append(word)
    texts = [" ".join(words[i:i + 50]) for i in range(0, 3000, 50)]
    docs = [(i, text.upper() if i % 2 and letters.isascii() else text, "x") for i, text in enumerate(texts)]
    docs += [(1, None, "x"), (2, "", "x"), (3, "12 !", "x")]
    found = spelling.spelling_variants(spark.createDataFrame(docs, "doc_id long, text string, word string")).collect()
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    assert set(map(tuple, found)) == variants(counts) and len(found) == len(counts)


def test_letters_tell_far_words_apart_without_an_edit_distance():
    def differing(a, b):
        return (spelling.odd_letters(a) ^ spelling.odd_letters(b)).bit_count()

    assert max(differing("letter", b) for b in ("lettter", "leter", "lettar", "létter", "letters")) <= 2
    assert differing("formation", "fortunate") > 2 and differing("nation", "ration") == 2


def test_long_chains_end_at_their_root(spark):
    chain = ["a" * k + "bcde" for k in range(2, 9)]  # each twice as frequent as the one before
    docs = spark.createDataFrame([(" ".join([word] * 3 * 2 ** i),) for i, word in enumerate(chain)], "text string")
    found = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert {r.root for r in found.values()} == {chain[-1]} and found[chain[-1]].form is None


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.where("false")).count() == 0


def test_lists_of_grams_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([("letter", 5), ("latter", 3)], "word string, n long")
    near = spelling.near_words(words)
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.collect()} == {("letter", "latter", 3), ("latter", "letter", 5)}
