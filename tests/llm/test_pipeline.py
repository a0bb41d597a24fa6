"""The corpus pipeline on a made-up table: what it keeps, drops and changes."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents in two sources, with near copies, toxic texts, addresses, and columns named as operators name theirs."""
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioubdfgklmnprst") for _ in range(rng.randint(2, 8))) for _ in range(800)]

    def text(n=60):
        return " ".join(rng.choice(words) for _ in range(n))

    rows, labels = [], []
    for i in range(400):
        rows.append((i, text() + (" you vile zzscum, zzfilth you" if i % 8 == 0 else ""), f"s{i % 2}"))
        labels.append((i, int(i % 8 == 0)))
    for i in range(401, 441, 2):
        rows.append((i, rows[i - 400][1].rsplit(" ", 1)[0] + " changed", "s1"))
    rows += [(500, "Write to made.up@example.org for more. " + text(), "s0"), (501, None, "s0"), (502, "", None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, source string, size int, score double, prediction string, spans string, target int"
    spark.createDataFrame([(*r, 7, 0.25, "p", "own", 5) for r in rows], schema).repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows


def test_stages_decide_and_keep_columns(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, apply in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stage(apply(spark, docs, path), "pipeline-test")
        assert docs.columns == columns, name
        assert {(r.size, r.score, r.prediction, r.spans, r.target) for r in docs.collect()} == {(7, 0.25, "p", "own", 5)}, name
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = {i for i in range(0, 400, 8)}
    assert not toxic & set(kept["toxicity"])
    assert set(kept["toxicity"]) == {r[0] for r in rows} - toxic
    copies = set(range(401, 441, 2))
    assert set(kept["near copies"]) == set(kept["toxicity"]) - copies
    assert "made.up@" not in kept["personal data"][500] and "for more." in kept["personal data"][500]
    assert all(text == kept["near copies"][i] for i, text in kept["personal data"].items() if i != 500)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, path)
    assert packed.count() >= docs.count()
