"""Token ids of texts, encoding each distinct word once.

Corpora repeat their words, and a tokenizer that never merges across spaces
gives a word the same ids wherever it stands.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words remembered by a process; beyond it those go that came only once.
MOST_WORDS = 400_000
# Words encoded at a time: a tokenizer's results take far more memory than their ids.
GROUP_WORDS = 4096

_MARK_AFTER_WORD = re.compile(rb"(?<=[a-z])([,.])(?=[ \n]|$)")


class WordIds:
    """Packed little-endian 32-bit ids of words, as ``encode`` gives them."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most_words: int = MOST_WORDS):
        self.encode, self.known, self.most_words = encode, {}, most_words
        self.repeated: set[bytes] = set()  # known words that came again in later texts

    def learn(self, texts: list[list[bytes]]) -> None:
        wanted = set().union(*texts)
        new = wanted.difference(self.known)
        self.repeated |= wanted.difference(new)
        if len(self.known) + len(new) > self.most_words:
            if len(self.repeated) + len(new) > self.most_words // 2:
                self.repeated = wanted.difference(new)
            self.known = {w: self.known[w] for w in self.repeated}
            self.repeated = set()
        new = list(new)
        for at in range(0, len(new), GROUP_WORDS):
            group = new[at:at + GROUP_WORDS]
            self.known.update(zip(group, self.encode([w.decode() for w in group])))

    def pack(self, words: list[bytes]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))


def kept(library: ModuleType, key: tuple, make: Callable[[], object]) -> object:
    """What ``make`` returns, made once in a process.

    It is kept at an imported library, which stays loaded when the next task begins.
    """
    made = vars(library).setdefault("_kept", {})
    if key not in made:
        made[key] = make()
    return made[key]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def lower_case_words(text: bytes) -> list[bytes]:
    """Words of a text for a tokenizer that lower-cases and drops white space.

    A comma or full stop at a word's end becomes a word, so that the word is
    known with and without it.
    """
    return _MARK_AFTER_WORD.sub(rb" \1", text.lower()).replace(b"\n", b" ").split(b" ")
