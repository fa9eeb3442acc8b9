"""Text operators against brute-force versions, on small documents made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import language, leaks, lines, mixing, overlap, privacy, sketches, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key int"
WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so") for b in ("da", "fen", "gil", "hup", "jor")]


def frame(spark, texts):  # with columns whose names the operators use themselves
    rows = [(i, text, "en", None if i == 3 else f"s{(i or 0) % 3}", 1, "x", 2) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact and near copies, and odd rows."""
    rng = random.Random(5)
    out = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    for text in list(out[:20]):
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        out += [" ".join(words), text.upper()]
    out += ["", " \n ", None, "one", "one", "x " * 3000]
    return [*enumerate(out), (0, out[0]), (0, out[0]), (None, "one"), (None, None)]


def test_overlap_groups_equal_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(overlap, "PART_SETS", 2)  # blocks are dealt over several tasks
    found = overlap.overlap_groups(frame(spark, texts), 4, 70).collect()
    sets = []
    for _, text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 70 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = defaultdict(list)
    for (doc_id, _), g in zip(texts, group):
        if doc_id is not None:
            lowest[g].append(doc_id)
    want = Counter((i, len(s), min(lowest[g], default=None)) for (i, _), s, g in zip(texts, sets, group))
    assert Counter(map(tuple, found)) == want


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_short_texts_meet_their_extensions(spark, size, percent):
    # Texts of 4 to 20 invented words, each with a copy that has one word more.
    docs, want = [], {}
    for n in [*range(4, 21)] * 6:
        first = len(docs)
        words = [f"w{first}x{k}" for k in range(n + 1)]
        docs += [(first, " ".join(words[:n])), (first + 1, " ".join(words))]
        short, long = max(1, n - size + 1), max(1, n - size + 2)
        similar = n >= size and 100 * short >= percent * long
        want |= {first: first, first + 1: first if similar else first + 1}
    found = overlap.overlap_groups(frame(spark, docs), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == want


def test_similar_sets_of_any_size_meet():
    rng = np.random.default_rng(1)
    for percent in (70, 80, 85, 90):
        multipliers = rng.integers(0, 2 ** 63, overlap.orders(percent, overlap.SHORT + 1), np.uint64) * np.uint64(2) + np.uint64(1)
        for union in [*range(2, 60)] * 8:
            shared = -(-percent * union // 100)
            grams = rng.integers(0, 2 ** 64, union, np.uint64)
            cut = rng.integers(shared, union + 1)
            a, b = np.sort(grams[:cut]), np.sort(np.concatenate([grams[:shared], grams[cut:]]))
            if len(a) != len(b) or (a != b).any():
                meet = [overlap.meeting_points(x, percent, multipliers) for x in (a, b)]
                assert len(np.intersect1d(*meet)), (percent, union, len(a), len(b))


def test_drop_overlapping_keeps_one_of_each_group(spark):
    copies = [(i, " ".join(WORDS)) for i in (4, 2, 7, 7)] + [(9, "other text"), (9, "other text"), (5, None)]
    kept = overlap.drop_overlapping(frame(spark, copies)).select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == [2, 5, 9]


def test_common_lines_equal_counts(spark, texts, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 3)
    rng = random.Random(2)
    docs = [(i, "\n".join(rng.choices(["Menu", " menu\t", "", "É", "é", "Rare %d" % i, "a b"], k=6))) for i in range(30)]
    docs += [(31, None), (32, ""), (33, "MENU"), (33, "MENU")]
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    count = Counter(k for _, t in docs for k in {key(x) for x in (t or "").split("\n")} if k)
    want = []
    for i, text in docs:
        own = (text or "").split("\n")
        kept = [x for x in own if count[key(x)] < 10]
        want.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    found = lines.drop_common_lines(frame(spark, docs), 10).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_line_index_numbers_are_minimal():
    keys = np.unique(np.random.default_rng(3).integers(0, 2 ** 64, 5000, np.uint64))
    index = lines.LineIndex.build(keys[::2], np.arange(1, len(keys[::2]) + 1))
    assert sorted(index.number(keys[::2])) == list(range(len(keys[::2])))
    assert (index.count(keys[::2]) == np.arange(1, len(keys[::2]) + 1)).all() and not index.count(keys[1::2]).any()
    assert not lines.LineIndex.build(keys[:0], keys[:0]).count(keys).any()


def test_mix_meets_targets(spark, texts):
    docs = frame(spark, texts)
    taken = mixing.words_taken(docs).collect()
    assert len(taken) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in taken)
    by_target = defaultdict(int)
    for r in taken:
        by_target[r.source_size, r.target] += r.taken
    for (size, target), words in by_target.items():
        assert abs(words - target) <= mixing.BLOCK_WORDS and target <= 3 * size
    assert sum(t for _, t in by_target) == pytest.approx(sum(r.size for r in taken))
    placed = mixing.mix_sources(docs).collect()
    assert sum(r.words for r in placed) == sum(r.taken for r in taken)
    assert all(len(r.text.split(" ")) == r.words for r in placed)
    assert Counter(placed) == Counter(mixing.mix_sources(docs.repartition(5)).collect())


def test_leaks_equal_exact_containment(spark):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(WORDS, k=n))) for i, n in enumerate((3, 5, 12, 40, 41, 90))] + [(6, None), (7, "?!"), (0, "short item one")]
    docs = []
    for i in range(24):
        words = (items[i % 6][1] or "").split()
        for _ in range(i // 6):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, " ".join(rng.choices(WORDS, k=50) + words + rng.choices(WORDS, k=300)).title() + "."))
    docs += [(99, None), (98, ""), (1, docs[1][1])]

    def grams(text, n):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    want = Counter()
    for i, text in docs:
        for item, own in items:
            n = min(5, len(re.findall(r"[^\W_]+", own or "")))
            if n and len(grams(own, n) & grams(text, n)) >= 0.8 * len(grams(own, n)):
                want[i, item] += 1
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(frame(spark, docs), bench).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == want and want
    kept = leaks.drop_leaks(frame(spark, docs), bench).collect()
    assert {r.doc_id for r in kept} == {i for i, _ in docs} - {i for i, _ in want}


@pytest.mark.parametrize("text, spans", [
    ("write to a.b@mail.example.org, now", "email:9:29"),
    ("a@b.c@d.e @x.y aa@b", "email:0:5"),
    ("1.2.3.4.5 999.1.1.1", "ip:0:7"),
    ("card 4111 1111-11111111.", "card:5:23"), ("card 4111111111111112", ""),
    ("call +44 (20) 7946-0958!", "phone:5:23"), ("", ""), (None, ""),
])
def test_fixed_personal_data(text, spans):
    # All addresses and numbers are made up for the test.
    assert privacy.encode(privacy.fixed_spans(text or "")) == spans


def test_weak_supervision_finds_credentials(spark):
    # Made-up keys and passwords, half of them named by their context.
    rng = random.Random(4)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=24))
    docs = [(i, f"the password={secret()} is" if i % 2 else f"use AKIA{secret()[:16].upper()} here") for i in range(40)]
    docs += [(50, "see chapter2verylongname here"), (51, None)]
    found = {r.doc_id: r for r in privacy.find_personal_data(frame(spark, docs)).collect()}
    assert sum("secret:" in found[i].spans for i in range(40)) >= 36
    assert found[51].spans == "" and found[51].base_sha256 == hashlib.sha256(b"").hexdigest()


def plain_spans(text):
    """The four kinds by their plain patterns."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(digits)) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_fixed_spans_equal_plain_patterns():
    # Random text out of pieces of addresses and numbers, made up for the test.
    rng, found = random.Random(12), 0
    pieces = ["1", "25", "0", "255", "4111 1111", "1111-1111", ".", ".", "@", "a", "b.c", "-", " ", "+", "(", "+44 20 7946", "000"]
    for _ in range(30000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        spans = privacy.fixed_spans(text)
        assert sorted(spans) == sorted(plain_spans(text)), text
        found += len(spans)
    assert found > 3000


@pytest.mark.parametrize("text", ["0" * 5000 + ".1.1.1", "7" * 1_000_000, "1." * 300_000, "+1 " * 300_000, "a@" * 300_000,
                                  "password " * 100_000, "token: " + "x" * 1_000_000, "Ab1/" * 250_000])
def test_long_runs_take_linear_time(text):
    started = time.process_time()
    fixed = privacy.fixed_spans(text)
    list(privacy.weak_spans(text, fixed))
    assert time.process_time() - started < 20


def test_credentials_of_any_length_are_candidates():
    # Made-up passwords and keys.
    for value in ("hunter2", "x", "k7" * 300, "a" * 45 + "1b2c3"):
        text = f"my password: {value}, ok"
        assert [text[a:b] for _, a, b, _ in privacy.weak_spans(text, [])] == [value]
    text = "mail a@b.org token=a@b.org"
    assert not list(privacy.weak_spans(text, privacy.fixed_spans(text)))


def test_fingerprints_of_edited_texts(spark, texts):
    found = sketches.compare_with_edits(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    a, b = " ".join(WORDS * 9), " ".join(reversed(WORDS * 9))
    one, two, both = sketches.sketch(a), sketches.sketch(b), sketches.sketch(a + b)
    assert sketches.containment(one, both) > 0.9 > 0.2 > sketches.resemblance(one, two)
    assert sketches.containment(sketches.merge(one, two), both) > 0.9
    assert (sketches.decode(sketches.encode(one)) == one).all()
    assert sketches.resemblance(sketches.sketch(""), sketches.sketch("")) == 1


def test_successors_follow_descending_ids(spark):
    docs = [(i, f"text {i} " * 4) for i in range(0, 50, 2)]
    found = {r.doc_id: r.edited_sha256 for r in sketches.compare_with_edits(frame(spark, docs)).collect()}
    for i, text in docs:
        third = len(text) // 3
        after = dict(docs)[i - 2 if i else 48]
        assert found[i] == hashlib.sha256((text[:len(text) - third] + after[:third]).encode()).hexdigest()


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.predict_language(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    odd = language.predict_language(frame(spark, [(1, None), (2, "12 !"), (3, "abc")]).selectExpr("doc_id", "text", "string(null) lang"))
    assert {r.lang_pred for r in odd.collect()} == {"und"}


def test_toxicity_of_disguised_words(spark):
    # Invented insults in invented text, as labels for training.
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choices(WORDS, k=30)) + (" grumpkin nasty" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    new = [(1000, "you gr0mpk1n"), (1001, "gru.mpk.in " * 2), (1002, "g r u m p k i n"), (1003, "bada kefen"), (1004, None), (1005, "")]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, docs + new), labels).collect()}
    assert [found[i] for i in range(1001, 1006)] == [1, 1, 0, 0, 0]
    assert all(found[i] == int(i % 4 == 0) for i in range(400))
    unlabelled = toxicity.score_toxicity(frame(spark, new), labels.where("false")).collect()
    assert len(unlabelled) == len(new) and not any(r.predicted for r in unlabelled)


def test_toxicity_of_spaced_words_in_sentences(spark):
    # Invented sentences; the insult is mild and only labelled for the test.
    rng = random.Random(7)
    docs = [(i, "he is a " + " ".join(rng.choices(WORDS, k=30)) + (" idiot" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    new = ["he is a i d i o t", "he is a i d ! o t", "what a i.d.1.o.t he is", "he is a b a d a i d i o t", "i d i o t a he is",
           "he is a b a d a", "he is a 1 2 3 4 5"]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, docs + [*enumerate(new, 1000)]), labels).collect()}
    assert [found[i] for i in range(1000, 1007)] == [1, 1, 1, 1, 1, 0, 0]


def test_empty_tables(spark):
    docs = frame(spark, []).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (overlap.overlap_groups(docs, 4, 85), overlap.drop_overlapping(docs), lines.drop_common_lines(docs),
                   mixing.words_taken(docs), mixing.mix_sources(docs), leaks.find_leaks(docs, bench),
                   leaks.drop_leaks(docs, bench), privacy.find_personal_data(docs), sketches.compare_with_edits(docs),
                   language.predict_language(docs), toxicity.score_toxicity(docs, labels)):
        assert result.count() == 0


def test_index_is_read_once_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 5)
    docs = [(i, "\n".join(f"line {k}" for k in range(200))) for i in range(40)]
    path = lines.index_lines(frame(spark, docs), 10)
    reads = Counter()
    read_table = lines.pq.read_table
    monkeypatch.setattr(lines.pq, "read_table", lambda name, **more: reads.update([str(more.get("filters"))]) or read_table(name, **more))
    count = lines.open_index(path)
    reads.clear()
    keys = np.array(lines.line_hashes(b"\n".join(b"line %d" % k for k in range(300))), np.uint64)
    assert sorted(count(keys).tolist()) == [0] * 100 + [40] * 200
    assert len(reads) >= 20 and set(reads.values()) == {1}


@pytest.mark.parametrize("gathered", [1, 1 << 28])
def test_common_lines_keep_other_columns(spark, monkeypatch, gathered):
    monkeypatch.setattr(lines, "GATHERED", gathered)
    docs = spark.createDataFrame([(i, "same\nown %d" % i, 0.5, 7) for i in range(12)], "doc_id long, text string, weight double, n_lines int")
    found = lines.drop_common_lines(docs, 10).collect()
    assert sorted(map(tuple, found)) == [(i, "own %d" % i, 0.5, 2, 1) for i in range(12)]


def test_toxicity_of_stretched_words_of_any_length(spark):
    # Invented sentences with a mild insult that is only labelled for the test.
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choices(WORDS, k=30)) + (" stupid" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    new = ["st" + "u" * 5000 + "pid", "s.t.u.p.i.d", "-".join("s" * 30 + "t" * 30 + "upid"), "bada" * 3000, "a" * 100_000, "x1" * 20_000]
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(frame(spark, docs + [*enumerate(new, 1000)]), labels).collect()}
    assert [found[i] for i in range(1000, 1006)] == [1, 1, 1, 0, 0, 0]
    kept = toxicity.drop_toxic(frame(spark, docs), labels)
    assert kept.count() == 300 and kept.columns == frame(spark, docs).columns


def test_toxicity_learns_from_every_labelled_document(spark):
    ids = spark.range(44000).withColumnRenamed("id", "doc_id")
    labels = ids.withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    docs = ids.withColumn("text", F.when(F.col("doc_id") % 3 == 0, "utter rubbish").otherwise("utter delight"))
    _, _, words, _ = toxicity.fit_toxicity_model(docs, labels)
    assert words["utter"] == labels.where(~toxicity.held_out()).count() > 32000
