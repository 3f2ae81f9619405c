"""Encode whole texts with a tokenizer file, encoding each distinct word only once.

A tokenizer's split pattern never joins a word to the white space after it, so a
text's ids are those of its pieces: white space with the word that follows.
Texts are made of few distinct words, and encoding those once per worker saves
most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer

# White space other than ASCII, and controls that some libraries count as white
# space: texts with these are encoded in one piece.
UNUSUAL_SPACE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200b\u2028\u2029\u202f\u205f\u3000]")
PIECE = re.compile(r"[ \t\n\r\f\v]*[^ \t\n\r\f\v]+|[ \t\n\r\f\v]+")
# Distinct words kept by one worker before it starts afresh.
MAX_WORDS = 1_000_000


class WordEncoder:
    """Gives each text's ids, equal to encoding it whole without adding special tokens.

    The strings of special tokens inside a text have the ids of those, or with
    ``plain`` are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False, max_words: int = MAX_WORDS):
        self.max_words = max_words
        self.tokenizer = Tokenizer.from_file(path)
        # Such a token may take the white space around it, so texts that hold one are encoded in one piece.
        self.special_tokens = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True
        # Between words that are encoded together; its last id must mark it.
        newline = self._encode(["\n"])[0]
        self.separator = "\n" if newline else " \x01 "
        self.mark = (newline or self._encode(["\x01"])[0])[-1]
        self.keeps_space = bool(newline)
        self._find_letters()
        self.forget()

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def forget(self) -> None:
        """Give back the memory of the words met so far."""
        self.places: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _find_letters(self) -> None:
        """Find the letters whose runs the tokenizer always takes for one word, and how its model spells them."""
        normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str

        def split(text: str) -> list[str]:
            whole = self.tokenizer.pre_tokenizer
            return [part for part, _ in whole.pre_tokenize_str(normalize(text))] if whole else []

        spelled = {c: split(c) for c in map(chr, range(ord("A"), 0x250)) if c.isalpha()}
        letters = "".join(c for c, parts in spelled.items() if len(parts) == 1)
        self.spelling = {ord(c): spelled[c][0] for c in letters}
        # A run may also end before these.
        ends = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalpha() and split("a" + c) == split("a") + split(c))
        run = letters.translate(self.spelling)
        if not ends or split(letters) != [run]:
            self.letters_first = re.compile(r"(?!)")
            return
        space = split(" " + letters)[0].removesuffix(run)
        self.spelling[ord(" ")] = space
        self.letters_first = re.compile(f"({' ?' if space else ''}[{letters}]+)((?:[{re.escape(ends)}].*)?)", re.DOTALL)

    def _encode_apart(self, words: list[str]) -> dict[str, list[int]]:
        """Encode words in long strings, and one by one where that is ambiguous."""
        plain = [w for w in words if self.separator.strip(" ") not in w]
        ids = dict.fromkeys(words)
        for i in range(0, len(plain), 1000):
            some = plain[i : i + 1000]
            [joined] = self._encode([self.separator.join(some) + self.separator])
            ends = np.flatnonzero(np.array(joined, np.uint32) == self.mark).tolist()
            if len(ends) == len(some):
                for word, a, b in zip(some, [0, *(e + 1 for e in ends[:-1])], ends):
                    ids[word] = joined[a:b]
        rest = [w for w in words if ids[w] is None]
        ids.update(zip(rest, self._encode(rest)))
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words: leading letters with the model alone, which is much faster, and what follows apart."""
        # Lists of plain strings, as Python's garbage collector would go through millions of kept matches again and again.
        match, starts, rests = self.letters_first.fullmatch, [], []
        for word in words:
            letters, rest = found.groups() if (found := match(word)) else ("", word)
            starts.append(letters)
            rests.append(rest)
        others = self._encode_apart(list(dict.fromkeys(filter(None, rests))))
        others[""] = []
        tokenize, spelling, flat, ends = self.tokenizer.model.tokenize, self.spelling, [], []
        for letters, rest in zip(starts, rests):
            if letters:
                flat += [token.id for token in tokenize(letters.translate(spelling))]
            if rest:
                flat += others[rest]
            ends.append(len(flat))
        known = len(self.places)
        self.places.update(zip(words, range(known, known + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.array(ends, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(flat, np.uint32)])

    def _is_unusual(self, text: str) -> bool:
        return UNUSUAL_SPACE.search(text) is not None or any(token in text for token in self.special_tokens)

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a NULL text has none."""
        if len(self.places) > self.max_words:
            self.forget()
        find = PIECE.findall if self.keeps_space else str.split
        pieces = [None if self._is_unusual(t or "") else find(t or "") for t in texts]
        get, unknown = self.places.get, repeat(-1)
        found = [None if p is None else np.fromiter(map(get, p, unknown), np.int64, len(p)) for p in pieces]
        missing = [(i, at) for i, which in enumerate(found) if which is not None and len(at := np.flatnonzero(which < 0))]
        if missing:
            new = [[pieces[i][j] for j in at.tolist()] for i, at in missing]
            self._learn(list(dict.fromkeys(chain.from_iterable(new))))
            for (i, at), words in zip(missing, new):
                found[i][at] = [self.places[w] for w in words]
        out = []
        for text, which in zip(texts, found):
            if which is None:
                self.tokenizer.encode_special_tokens = not self.special_tokens  # The strings as ordinary text.
                out.append(np.array(self._encode([text])[0], np.uint32))
                self.tokenizer.encode_special_tokens = True
                continue
            starts = self.starts[which]
            out.append(self.ids[joined_ranges(starts, self.starts[which + 1] - starts)])
        return out


def joined_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


@cache
def worker_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share, with the words they have met."""
    return WordEncoder(path)


@cache
def plain_text_encoder(path: str) -> WordEncoder:
    """The same, with the strings of special tokens as ordinary text and fewer words kept, as aligning needs memory too."""
    return WordEncoder(path, plain=True, max_words=50_000)
