"""Token ids of whole texts from a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
from itertools import chain, filterfalse, islice

import numpy as np

#: Distinct words whose ids a worker remembers. Beyond that it forgets the half met
#: last: common words come up early.
REMEMBERED_WORDS = 600_000
#: Put between words that are encoded together. The control character's byte
#: occurs in no other character, so neither does its id in other words' ids.
SEPARATOR = "\x01"


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers each word's ids.

    For vocabularies that drop white space and lower-case their input: no token
    spans two words there, so the ids of a text are the ids of its words in
    order. Natural text repeats its words, which makes this several times
    faster than encoding whole texts, with equal results.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.n_ids = self._tokenizer.get_vocab_size()
        self._separator = self._encode(SEPARATOR)[0]
        self._ids: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        [found] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        # A full stop or comma after a letter or digit is always a token of its own.
        stems = {w: w[:-1] for w in words if w[-1:] in b".," and w[-2:-1].isalnum()}
        plain = [w for w in (words - stems.keys()) | set(stems.values()) | {b".", b","} if w not in self._ids]
        self._ids.update((w, self._encode(w.decode()).tobytes()) for w in plain if b"\x01" in w)
        plain = [w for w in plain if b"\x01" not in w]
        for k in range(0, len(plain), 1000):
            ids = self._encode(b" \x01 ".join(plain[k : k + 1000]).decode())
            ends = np.flatnonzero(ids == self._separator).tolist() + [len(ids)]
            ids, at = ids.tobytes(), 0
            for word, end in zip(plain[k : k + 1000], ends):
                self._ids[word] = ids[4 * at : 4 * end]
                at = end + 1
        self._ids.update((w, self._ids[stem] + self._ids[w[-1:]]) for w, stem in stems.items())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a
        null text has none."""
        split = [
            # Special tokens are matched before lower-casing, so their case counts.
            (t.encode() if "<|" in t else t.encode().lower()).split() if t else []
            for t in texts
        ]
        new = set(filterfalse(self._ids.__contains__, chain.from_iterable(split)))
        if len(self._ids) + len(new) > REMEMBERED_WORDS:
            self._ids = dict(islice(self._ids.items(), REMEMBERED_WORDS // 2))
            new = set(filterfalse(self._ids.__contains__, chain.from_iterable(split)))
        if new:
            self._learn(new)
        return [b"".join(map(self._ids.__getitem__, s)) for s in split]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once per process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def chunks(batches, size: int = 256):
    """Cut Arrow record batches into slices of at most ``size`` rows, so that
    what a task derives from long texts stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)
