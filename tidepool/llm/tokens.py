"""Token ids of whole texts, one word at a time: each distinct word goes through the tokenizer once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 600_000  # about 120 MB in a worker
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
PLAIN = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")  # letters, then punctuation


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a BPE tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    Tokens of such files never cross the place before a space that follows a
    visible character, so the text is cut there and the ids of each piece are
    remembered.  A text that contains an added token of the file, such as an end
    marker, goes through the tokenizer as a whole, which gives the marker its own
    id; none are put around a text.  The memory of known words is emptied when full.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter, self.model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
        self.whole, added = tokenizer, tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added if not t.normalized or self.normalizer is None]
        self.added_normal = [self.normalizer.normalize_str(t.content) for t in added if t.normalized and self.normalizer is not None]
        self.keeps_spaces = self._encode(" ") != b""
        plain = [chr(c) for c in range(256) if re.match(f"[{LETTERS}]", chr(c))]
        self.letters = str.maketrans({c: "".join(part for part, _ in self._parts(c)) for c in plain})
        self.space = self._parts(" a")[0][0][:-1]
        self.known = _KnownWords(self, cached_words)
        self.known_rest = lru_cache(10_000)(self._encode)

    def _parts(self, piece: str) -> list[tuple]:
        return self.splitter.pre_tokenize_str(piece if self.normalizer is None else self.normalizer.normalize_str(piece))

    def _encode(self, piece: str) -> bytes:
        return array("I", [t.id for part, _ in self._parts(piece) for t in self.model.tokenize(part)]).tobytes()

    def has_added(self, text: str) -> bool:
        """Whether an added token may be in the text, or in its normal form for tokens that are looked up there."""
        if any(token in text for token in self.added):
            return True
        return bool(self.added_normal) and any(token in self.normalizer.normalize_str(text) for token in self.added_normal)

    def word(self, word: str, space: str | None = None) -> bytes:
        """Ids of a word after a space, or at the start of a line for an empty ``space``.

        Letters are one part of a word, which needs no splitting, and so is a
        line's end between two words.
        """
        if plain := PLAIN.fullmatch(word):
            letters, rest = plain.groups()
            if rest:
                return (self.known[letters] if space is None else self.word(letters, space)) + self.known_rest(rest)
            return array("I", [t.id for t in self.model.tokenize((self.space if space is None else space) + letters.translate(self.letters))]).tobytes()
        before, line, after = word.partition("\n")
        if line and PLAIN.fullmatch(before) and PLAIN.fullmatch(after):
            return self.known[before] + self.known_rest(line) + (self.word(after, "") if self.keeps_spaces else self.known[after])
        return self._encode(" " + word if space is None else word)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.has_added(text):
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        words = text.split(" ")
        if not self.keeps_spaces:
            return b"".join(map(self.known.__getitem__, words))
        first = words.pop(0)
        if first and not first[-1].isspace():
            try:
                return self._encode(first) + b"".join(map(self.known.__getitem__, words))
            except TypeError:  # a piece that ends in white space belongs to the next one
                pass
        pieces, piece = [], first
        for word in words:
            if piece and not piece[-1].isspace():
                pieces.append(piece)
                piece = " " + word
            else:
                piece += " " + word
        return b"".join(map(self._encode, [*pieces, piece]))


class _KnownWords(dict):
    """Word to the ids of the word after a space; None for one that can't be cut off there."""

    def __init__(self, encoder: TextEncoder, most: int):
        super().__init__()
        self.encoder, self.most = encoder, most

    def __missing__(self, word: str) -> bytes | None:
        if self.encoder.keeps_spaces and (not word or word[-1].isspace()):
            return None
        ids = self.encoder.word(word)
        if len(self) >= self.most:
            self.clear()
        self[word] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a file; later tasks of the same worker find its known words."""
    if path not in _encoders:
        _encoders.clear()
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
