"""Token ids of texts from the ids of their words.

Byte-level tokenizers never merge across the start of a word that one space
precedes, so a text can be cut at single spaces and each part encoded on its
own.  Parts repeat a lot; their ids are kept, up to a number that the caller may lower.  Where two
spaces or other blanks meet at a cut, the cut could fall inside a token of
blanks, so such texts are cut at fewer places.
"""

from __future__ import annotations

import re
from collections.abc import Callable

BLANKS = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A space with a blank on each side, or one at the end of the text after a blank.
UNSAFE = re.compile(rf"[{BLANKS}] (?:[{BLANKS}]|\Z)")
#: The cut before a space that stands between two characters that are not blank.
SAFE_CUT = re.compile(rf"(?<=[^{BLANKS}]) (?=[^{BLANKS}])")

KEPT_WORDS = 800_000
KEPT_FIRSTS = 50_000


class CachedEncoder:
    """``encode_all`` gives the ids of parts as little-endian unsigned 32-bit integers; ``added`` has tokens matched before all else."""

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], added: dict[str, int], kept_words: int = KEPT_WORDS):
        self.encode_all = encode_all
        self.kept_words = kept_words
        self.added = {token: number.to_bytes(4, "little") for token, number in added.items()}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words: dict[str, bytes] = {}
        self.firsts: dict[str, bytes] = {}  # by beginning of a text, which no space precedes

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        if self.split_added and any(token in text for token in self.added):
            return b"".join(self.added[part] if i % 2 else self._encode(part) for i, part in enumerate(self.split_added.split(text)))
        return self._encode(text)

    def _encode(self, text: str) -> bytes:
        if not text:
            return b""
        first, *words = SAFE_CUT.split(text) if UNSAFE.search(text) else text.split(" ")
        missing = list(set(words).difference(self.words))
        if missing:
            if len(self.words) + len(missing) > self.kept_words:
                self.words.clear()
                missing = list(set(words))
            self.words.update(zip(missing, self.encode_all([f" {w}" for w in missing])))
        if first and first not in self.firsts:
            if len(self.firsts) >= KEPT_FIRSTS:
                self.firsts.clear()
            self.firsts[first] = self.encode_all([first])[0]
        return b"".join([self.firsts.get(first, b""), *map(self.words.__getitem__, words)])
