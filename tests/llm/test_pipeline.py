"""The corpus pipeline on documents made up for the test: what each stage must drop and keep."""

import random
from collections import defaultdict

import corpus_pipeline
from tests.llm.test_documents import WORDS


def test_pipeline_drops_what_it_should_and_mixes_the_rest(spark, tmp_path):
    rng = random.Random(21)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    docs = {i: text(40) for i in range(400)}
    insults = {i for i in docs if i % 5 == 0}  # an invented insult marks toxic documents
    for i in insults:
        docs[i] += " grumpkin"
    menu = {i for i in docs if i % 5 == 1}
    for i in menu:
        docs[i] += "\nShared line of a menu"
    item = text(30)
    docs |= {500: text(60), 502: f"{text(50)} {item} {text(50)}", 503: "", 504: None}
    docs[501] = docs[500] + " more"  # a near copy
    rows = [(i, t, "en", None if i == 7 else f"s{i % 3}", len(t or "")) for i, t in docs.items()]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 0, int(i in insults)) for i in range(400)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {i: (t or "").replace("\nShared line of a menu", "") for i, t in docs.items() if i not in insults | {501, 502}}
    stage = tables["documents"]
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.columns == tables["documents"].columns
    assert {r.doc_id: r.text or "" for r in stage.collect()} == kept
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    sizes, taken = {i: len(t.split()) for i, t in kept.items()}, defaultdict(int)
    for r in mix:
        assert r.text in kept[r.doc_id]
        taken[r.doc_id] += r.words
    assert taken.keys() <= kept.keys() and all(n <= 3 * sizes[i] for i, n in taken.items())
    assert abs(sum(taken.values()) - sum(sizes.values())) <= 4 * 1024
