"""Comparison rounds of the shingle join, on texts made up for the test."""

from aircast.llm import shingle_join


def test_last_round_repeats_no_list_of_single_documents(spark, monkeypatch):
    """Texts that share most n-grams but don't link have all been compared before the last round."""
    common = [f"word{i}" for i in range(300)]
    docs = spark.createDataFrame([(d, " ".join(common + [f"own{d}x{i}" for i in range(17)])) for d in range(30)], "doc_id long, text string")
    lists, stage = [], shingle_join.stage

    def counted(df, name):
        staged = stage(df, name)
        if name == "shingle-mixed":
            lists.append(staged.count())
        return staged

    monkeypatch.setattr(shingle_join, "stage", counted)
    found = shingle_join.link_documents(docs, width=3, percent=90).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 30
    assert lists[0] > 0 and lists[1] == 0


def test_edited_copies_are_compared_with_their_original_first(spark, monkeypatch):
    """Copies that link with their original only are one group after a few comparisons each."""
    words = [f"word{i}" for i in range(300)]
    rows = [(0, " ".join(words))]
    for d in range(1, 121):
        edited = list(words)
        for i in range(3):
            edited[(37 * d + 100 * i) % 298 + 1] = f"own{d}x{i}"
        rows.append((d, " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs, stage = [], shingle_join.stage

    def counted(df, name):
        staged = stage(df, name)
        if name == "shingle-pairs":
            pairs.append(staged.count())
        return staged

    monkeypatch.setattr(shingle_join, "stage", counted)
    found = shingle_join.link_documents(docs, width=3, percent=90).collect()
    assert len(found) == 121 and {r.component_id for r in found} == {0}
    assert sum(pairs) < 3 * len(rows)
