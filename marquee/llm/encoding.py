"""Tokenising whole texts quickly inside Arrow functions.

Byte-pair tokenizers that part words from punctuation never merge across the place
where a non-blank character is followed by white space, nor where a letter or digit is
followed by a full stop or comma. A text cut at such places gives the same ids as the
whole text, and most pieces are words seen before. ``PieceEncoder`` cuts texts at their
spaces, keeps the ids of words it has met and sends only new ones to the tokenizer, those
of many texts at a time, in strings of about equal size.

The tokenizer file is read once where the job is planned and travels to the
executors with the task (1 to 2 MB), so executors need no local copy of it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from marquee.llm.memory import remembered

#: Unicode white space, as tokenizers' split patterns understand it.
BLANK = "\t-\r \x85\xa0  -     　"

#: Marks that are cut off where they end a word.
MARKS = ".,!?;:"

#: Bytes (estimated) of words kept per Python worker before half of them are forgotten.
MEMORY_BYTES = 120_000_000

#: Longer texts are encoded in slices of about this many characters.
SLICE_CHARS = 1_000_000

#: Shorter texts are encoded together, about this many characters at a time.
GROUP_CHARS = 250_000

#: Characters sent to the tokenizer in one string.
BATCH_CHARS = 4096

#: How byte-level vocabularies write a space.
BYTE_BLANK = "\u0120"


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class PieceEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    ``keeps_blanks`` is false for tokenizers that drop white space; their pieces
    are then the bare words. Special strings inside a text are handled as the
    tokenizer does by default; no begin or end tokens are added.
    """

    def __init__(self, json_text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keeps_blanks = bool(self.tokenizer.encode("a b", add_special_tokens=False).ids != self.tokenizer.encode("a  b", add_special_tokens=False).ids)
        # A word up to its last letter or digit before marks or a blank; failing that, all up to the next blank.
        word = rf"[^{BLANK}{MARKS}]+(?:[{MARKS}]+[^{BLANK}{MARKS}]+)*(?<=[^\W_])(?=[{BLANK}{MARKS}]|\Z)"
        blanks = f"[{BLANK}]*" if self.keeps_blanks else ""
        self.pieces = re.compile(f"{blanks}{word}|{blanks}[^{BLANK}]+" + f"|[{BLANK}]+" * self.keeps_blanks).findall
        self.safe_cut = re.compile(f"[^{BLANK}][{BLANK}]").search
        # Which ids begin a word (with its blank), or end one where blanks are dropped.
        self.edges = np.zeros(self.tokenizer.get_vocab_size(), bool)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        for token, i in self.tokenizer.get_vocab().items():
            self.edges[i] = token[0] == BYTE_BLANK if self.keeps_blanks else bool(suffix) and token.endswith(suffix)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def _keys(self, text: str) -> list[str]:
        """The text's pieces as they are remembered.

        Where blanks count, a piece goes without the space before it, as most have one; those
        without, and blanks alone, get a space at the end instead.
        """
        if not self.keeps_blanks:
            return self.pieces(text)
        return [p[1:] if p[0] == " " and not p[-1].isspace() else p + " " for p in self.pieces(text)]

    def _piece(self, key: str) -> str:
        if not self.keeps_blanks:
            return key
        return key[:-1] if key.endswith(" ") else " " + key

    def _words(self, text: str) -> list[str]:
        """The text cut at its spaces, which is faster than ``_keys``; words can still hold several pieces."""
        words = text.split(" ")
        if self.keeps_blanks:
            if words[0][-1:].isspace():
                return self._keys(text)
            words[0] += " "
        return words

    def _encode_alone(self, keys: list[str]) -> None:
        for key, coded in zip(keys, self.tokenizer.encode_batch_fast(list(map(self._piece, keys)), add_special_tokens=False)):
            self.known[key] = np.array(coded.ids, "<u4").tobytes()

    def _encode_joined(self, words: list[str]) -> None:
        """Ids of words of letters alone, many in one string."""
        groups, size = [[]], 0
        for word in words:
            if size > BATCH_CHARS:
                groups.append([])
                size = 0
            groups[-1].append(word)
            size += len(word) + 1
        # A few strings at a time, as the tokenizer's results take far more memory than the ids in them.
        texts = (self.tokenizer.encode_batch_fast([self._piece(" ".join(g)) for g in groups[i : i + 16]], add_special_tokens=False) for i in range(0, len(groups), 16))
        for group, coded in zip(groups, chain.from_iterable(texts)):
            ids = np.array(coded.ids, "<u4")
            at = np.flatnonzero(self.edges[ids])
            if len(at) != len(group):  # the tokenizer parts one of the words
                self._encode_alone(group)
                continue
            bounds = (4 * np.append(at, len(ids)) if self.keeps_blanks else 4 * np.append(0, at + 1)).tolist()
            raw = ids.tobytes()
            self.known.update(zip(group, map(raw.__getitem__, map(slice, bounds, bounds[1:]))))

    def slices(self, text: str) -> Iterator[str]:
        """The text in order, cut only where a word is followed by white space."""
        start = 0
        while len(text) - start > SLICE_CHARS and (cut := self.safe_cut(text, start + SLICE_CHARS)):
            yield text[start : cut.start() + 1]
            start = cut.start() + 1
        yield text[start:]

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; null counts as empty."""
        return b"".join(map(self._encode_slice, self.slices(text or "")))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text in turn. New pieces of many texts go to the tokenizer together."""
        group, size = [], 0
        for text in texts:
            if text and len(text) > SLICE_CHARS:
                yield from self._encode_words(group)
                yield self.encode(text)
                group, size = [], 0
                continue
            group.append(self._words(text or ""))
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._encode_words(group)
                group, size = [], 0
        yield from self._encode_words(group)

    def _encode_slice(self, text: str) -> bytes:
        return self._encode_words([self._words(text)])[0]

    def _encode_words(self, texts: list[list[str]]) -> list[bytes]:
        """Ids of texts given as their words."""
        known = self.known
        if self.held > MEMORY_BYTES:
            # Frequent words are met first, so the later half goes.
            for _ in range((len(known) + 1) // 2):
                known.popitem()
            self.held //= 2
        new = set().union(*texts).difference(known)
        if self.keeps_blanks and (loose := {w for w in new if not w or (w[-1] != " " and w[-1].isspace())}):
            # No cut is safe between two blanks, so words that end in one are never remembered.
            texts = [words if loose.isdisjoint(words) else self._keys("".join(map(self._piece, words))) for words in texts]
            new = set().union(*texts).difference(known)
        plain = set(filter(str.isalpha, new))
        mixed = {w: self._keys(self._piece(w)) for w in new - plain}
        parts = set().union(*mixed.values()).difference(known, plain)
        letters = set(filter(str.isalpha, parts))
        self._encode_joined([*plain, *letters])
        self._encode_alone(list(parts - letters))
        for word, keys in mixed.items():
            if word not in parts:
                known[word] = b"".join(map(known.__getitem__, keys))
        self.held += sum(map(len, new)) * 4 + 200 * (len(new) + len(parts))  # a word, its ids and their places in the table
        return [b"".join(map(known.__getitem__, words)) for words in texts]


def encoder(json_text: str) -> PieceEncoder:
    """One encoder per Python worker; its memory lasts between tasks."""
    return remembered(json_text, lambda: PieceEncoder(json_text))
