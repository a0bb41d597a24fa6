"""Token ids of whole texts, computed once per distinct word.

The tokenizer lower-cases a text, drops white space and never joins characters
across it, so the ids of a text are the ids of its white-space separated words
in order.  A task encodes each distinct word once and assembles texts from
those with array operations.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters followed by ASCII marks that can neither start a contraction nor be
# part of a special token; the tokenizer always cuts between the two.
_LETTERS_MARKS = re.compile(r"([^\W\d_]+)([!\"#$%&()*+,\-./:;=?@\[\]^_`{}~]*)")

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the word-level BPE vocabulary in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> list[str]:
    """The printable character that byte-level BPE uses for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    table = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


class WordEncoder:
    """Encodes texts with a tokenizers file, remembering up to ``capacity`` distinct words."""

    def __init__(self, path: str, capacity: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._capacity = capacity

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _new_word(self, word: str) -> bytes:
        match = _LETTERS_MARKS.fullmatch(word)
        letters = match[1].lower() if match else ""
        if letters.isascii() and match or letters.isalpha() and max(letters) < "ƀ":
            found = self._run(letters)
            if match[2]:
                found += self._marks.get(match[2]) or self._marks.setdefault(match[2], self._run(match[2]))
        else:
            found = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self._known) < self._capacity:
            self._known[word] = found
        return found

    def _run(self, run: str) -> bytes:
        """Ids of letters only or of marks only, which the vocabulary merges as one unit."""
        if not run.isascii():
            run = "".join([self._letters[b] for b in run.encode()])
        return array("I", [t.id for t in self._tokenize(run)]).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in order, each text closed by ``end_id``, and each text's number of ids."""
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        known, new = self._known, self._new_word
        each = [known.get(w) or new(w) if w else b"" for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        # One more entry stands for the end of a text.
        each.append(np.array([end_id], dtype="<u4").tobytes())
        lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
        pool = np.frombuffer(b"".join(each), dtype="<u4")
        starts = np.cumsum(lengths) - lengths

        n_words = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(n_words)
        order = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype(np.int32), ends, len(each) - 1)
        per_word = lengths[order]
        after = np.cumsum(per_word)
        ids = pool[np.repeat(starts[order] - after + per_word, per_word) + np.arange(after[-1] if len(after) else 0)]
        totals = after[ends + np.arange(len(ends))] if len(ends) else ends
        return ids, np.diff(totals, prepend=0)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
