"""Accuracy of the secret forest on findings that it wasn't trained on."""

import random
import string

from aircast.llm import secret_scan

KEY_CHARACTERS = string.ascii_letters + string.digits


def finding(rng):
    """A text with one candidate, made up for the test: a random key, or a lookalike such as a checksum, path or identifier."""
    def drawn(characters, n):
        return "".join(rng.choice(characters) for _ in range(n))

    words = sorted(secret_scan.DICTIONARY)
    secret = rng.random() < 0.5
    if secret:
        value = drawn(KEY_CHARACTERS, rng.randint(20, 44))
        before = rng.choice(["api_key = \"", "token: ", "set password=", "use the secret ", "Authorization bearer "])
    else:
        before, value = rng.choice([
            ("commit ", drawn("0123456789abcdef", 40)), ("sha256: ", drawn("0123456789abcdef", 64)),
            ("see ", "/".join(rng.sample(words, 4))), ("call ", "".join(w.title() for w in rng.sample(words, 4))),
            ("order number ", drawn(string.ascii_uppercase, 3) + "-" + drawn(string.digits, 12))])
    text = f"{' '.join(rng.sample(words, 5))} {before}{value}\" and so on"
    start = text.index(before) + len(before)
    return text, start, start + len(value), int(secret)


def test_forest_tells_unseen_secrets_from_lookalikes(spark):
    rng = random.Random(11)
    learned, unseen = [finding(rng) for _ in range(600)], [finding(rng) for _ in range(300)]
    forest = secret_scan.fit_secret_forest(spark.createDataFrame(learned, "text string, start int, end int, is_secret int"))
    docs = spark.createDataFrame([(i, f[0]) for i, f in enumerate(unseen)], "doc_id long, text string")
    judged = {(r.doc_id, r.start, r.end): r.is_secret for r in secret_scan.scan_secrets(docs, forest).collect()}
    right = {0: [], 1: []}
    for i, (_, start, end, secret) in enumerate(unseen):
        right[secret].append(judged[i, start, end] == bool(secret))
    assert min(sum(r) / len(r) for r in right.values()) >= 0.9, {k: sum(r) / len(r) for k, r in right.items()}
