"""Periodic runs and collapsed texts against a search over all periods."""

import random

import pytest

from aircast.llm.periodic_runs import collapse_runs, find_runs, tiles


def all_runs(words, fewest):
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start >= period and stop - start + period >= fewest:
                found.setdefault((start, stop - start + period), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, some with a repeated end, and odd ones."""
    rng = random.Random(4)
    made = []
    for n in range(2, 150, 2):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(n)]
        at, times = rng.randrange(n), rng.randint(2, 9)
        period = 1 + (n - at) // times
        made += [" ".join(words), " ".join(words[:at] + [words[at + i % period] for i in range(n - at)])]
    return made + [None, "", " \t", "one", "a\x85a " * 9, "é ü\n" * 20, made[3]]


@pytest.mark.parametrize("tile_words", [8, 32, 1 << 15])
def test_runs_are_those_of_a_full_search(spark, texts, tile_words):
    rows = [(i, t, -1) for i, t in enumerate(texts)] + [(3, texts[3], -1), (3, texts[5], -1), (None, texts[7], -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)
    got = sorted((-1 if r.doc_id is None else r.doc_id, [tuple(x) for x in r.runs], r.text) for r in collapse_runs(docs, 5, tile_words).collect())
    expected = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words, 5)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((-1 if doc_id is None else doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in repeats).decode()))
    assert got == sorted(expected)


def test_long_document_is_stitched_across_tiles(spark):
    """A made-up text of 90,000 words: one phrase of 700 words over and over, after words that never repeat."""
    words = [f"w{i}" for i in range(20_000)] + [f"p{i % 700}" for i in range(70_000)]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    assert [tuple(r) for r in find_runs(docs, tile_words=4096).first().runs] == [(20_000, 70_000, 700)]


def test_tiles_cover_all_octaves():
    for n_words in (0, 1, 2, 100, 5000):
        octaves = {k for low, high, _, _ in tiles(n_words, 64) for k in range(low, high)}
        assert octaves == set(range((n_words // 2).bit_length()))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(empty).count() == 0
    assert find_runs(empty).count() == 0
