"""Token ids of whole texts, as packed 32-bit integers."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache

import numpy as np

END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
#: Bytes of the longest words that are remembered. A text without blanks is one word, and seldom comes again.
LONGEST_KEPT = 48


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


class WordIds(dict):
    """The packed ids of each blank-free word, found when first asked for."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: How the model sees Latin letters beyond ASCII.
        self.latin = {i: pre_tokenizers.ByteLevel(False, use_regex=False).pre_tokenize_str(chr(i))[0][0] for i in range(128, 0x130)}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1:] in (".", ",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        elif text.isalpha() and max(text) < "\u0130":  # one word, and letters that lower case keeps single
            ids = np.array([t.id for t in self.model.tokenize(text.lower().translate(self.latin))], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids


class TokenEncoder:
    """Encode texts with a lower-casing tokenizer whose tokens span neither blanks nor words.

    Such a tokenizer gives a text the ids of its blank-separated words in a row, so each
    distinct word is encoded once and looked up afterwards; a word of plain letters goes
    straight to the model. The cache is emptied once it holds ``max_words`` words, which
    bounds memory on any corpus, as long words aren't kept.
    """

    def __init__(self, path: str, end_id: int = END_ID, max_words: int = 1_000_000):
        self._ids = WordIds(path)
        self._end = np.array([end_id], "<u4").tobytes()
        self._max_words = max_words
        self.vocabulary = max(self._ids.tokenizer.get_vocab_size(True), end_id + 1)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text`` (null: empty) followed by the end id."""
        if len(self._ids) > self._max_words:
            self._ids.clear()
        data = (text or "").encode().replace(b"\n", b" ")
        words = (data if b"<|" in data else data.lower()).split(b" ")
        return np.frombuffer(b"".join(map(self._ids.__getitem__, words)) + self._end, "<u4")


@cache
def shared_encoder(path: str, end_id: int = END_ID) -> TokenEncoder:
    """One encoder for all tasks that run in this Python process."""
    return TokenEncoder(path, end_id)


def rows(batches: Iterable, *columns: str):
    """The named columns of a stream of Arrow batches, row by row, a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(*(part.column(c).to_pylist() for c in columns))
