"""Spelling variants against brute force on made-up words."""

import random

import pytest

from aircast.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a, b):
    """Whether a and b differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(500)}
    words |= {"kitchen" + end for end in ("", "s", "a", "ss")} | {"itchen", "kitchne", "aaaaaa", "aaaaa", "aaaaaaa"}
    return {w: rng.choice([1, 2, 3, 5, 8, 20, 50]) for w in sorted(words)}


def test_near_words_are_all_pairs_one_edit_apart(spark, counts):
    got = [tuple(sorted((r.a, r.b))) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]
    expected = {(a, b) for a in counts for b in counts if a < b and one_edit(a, b)}
    assert len(got) == len(set(got))
    assert set(got) == expected


def test_forms_and_roots_follow_the_most_frequent_near_word(spark, counts):
    rows = list(counts.items())
    rows = [(w, n - 1) for w, n in rows] + [(w, 1) for w, _ in rows] + [(None, 5)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = (best if best and counts[best] >= 2 * n else None, len(near))
    assert set(got) == set(counts)
    for word, (best, n_near) in form.items():
        root = word
        while form[root][0]:
            root = form[root][0]
        assert got[word] == (best, root, counts[word], n_near, counts.get(best))


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE strasse", "naïve-Œuvre l'été", "strasse" * 3, "x1strasse2y", "ÉCOLES écoles"]
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n long")
    got = {r.word: r.n for r in count_words(docs).collect()}
    # Only A-Z are lower-cased; Œ is no letter of Latin-1.
    assert got == {"straße": 1, "strasse": 3, "naïve": 1, "strasse" * 3: 1, "Écoles": 1, "écoles": 1}


def test_empty_tables(spark):
    assert count_words(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
