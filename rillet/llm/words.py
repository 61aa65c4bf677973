"""What is worked out once for a word and then looked up for every later text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

#: Words a worker remembers before it starts over, which bounds its memory.
WORDS_KEPT = 1_000_000
#: Longer words are worked out each time they occur.
LONGEST_KEPT = 64
#: Characters of text that are handled together.
CHARS_AT_ONCE = 2_000_000


class WordMemo(dict):
    """Maps a word to what `make` returns for it."""

    def __init__(self, make: Callable[[str], bytes], kept: int = WORDS_KEPT):
        super().__init__()
        self.make, self.kept = make, kept

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.kept:
            self.clear()
        found = self.make(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = found
        return found


def runs(lengths: list[int], most: int = CHARS_AT_ONCE) -> Iterator[slice]:
    """Slices of neighbouring texts with about `most` characters each."""
    begin = total = 0
    for k, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(begin, k)
            begin, total = k, 0
        total += n
    if begin < len(lengths):
        yield slice(begin, len(lengths))
