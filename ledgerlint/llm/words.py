"""White-space words of whole text columns as integer codes, and token ids built from them.

Both work on Arrow arrays inside a task: a batch of texts is split once, each
distinct word is handled once, and the result is put together with numpy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, wraps
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose token ids a worker keeps between batches; beyond it the cache starts anew.
CACHED_WORDS = 600_000


def frees_memory(task):
    """Make a task over Arrow batches return Arrow's spare memory when it ends; its worker lives on."""

    @wraps(task)
    def run(batches):
        try:
            yield from task(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run


def large_texts(texts: pa.Array) -> pa.Array:
    """Texts as large strings without nulls.

    A slice is copied first: Arrow's ASCII functions misread one that was cast.
    """
    if texts.offset:
        texts = pa.concat_arrays([texts, texts[:0]])
    return pc.fill_null(texts.cast(pa.large_string()), "")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns ``starts`` (len(texts) + 1 positions into ``codes``), ``codes`` (for each
    word its index in the dictionary) and the dictionary of distinct words. A null or
    blank text has no words.
    """
    lists = pc.ascii_split_whitespace(large_texts(texts))
    words = lists.flatten()
    starts = np.asarray(lists.offsets, dtype=np.int64)
    starts = starts - starts[0]
    filled = np.asarray(pc.binary_length(words)) > 0
    if not filled.all():
        before = np.concatenate(([0], np.cumsum(filled)))
        starts, words = before[starts], words.filter(pa.array(filled))
    encoded = words.dictionary_encode()
    return starts, np.asarray(encoded.indices), encoded.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def _byte_table() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: its own if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable)) | {b: 256 + k for k, b in enumerate(others)}


BYTE_LETTERS = _byte_table()


def _byte_letters(word: str) -> str:
    return word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)


def _simple(word: str) -> bool:
    """Whether a word is small letters only, composed as far as possible, so that no normalizer changes it."""
    return word.isalpha() and word.islower() and (word.isascii() or (word == word.lower() and is_normalized("NFC", word)))


class WordTokenizer:
    """Token ids of whole texts for tokenizers whose pieces never span white space.

    For such a vocabulary a text's ids are its words' ids in a row, so each distinct
    word is encoded once and looked up afterwards.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        # Whether a word of small letters alone may go to the model itself: it must come out as it does from a whole text.
        probe = "probe élève straße"
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        parts = [t.id for w in probe.split() for t in self.tokenizer.model.tokenize(_byte_letters(w))]
        self.bare = whole == parts
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.words = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.lengths = np.zeros(1 << 16, np.int64)
        self.used = 0
        self.ids = np.zeros(1 << 18, np.uint32)

    def ending_in(self, marks: str) -> np.ndarray:
        """For each id whether its text ends with one of ``marks``."""
        out = np.zeros(self.vocabulary, bool)
        for text, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            out[i] = text.removesuffix("</w>").endswith(tuple(marks))
        return out

    def _ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and their number for each word."""
        bare, model = self.bare, self.tokenizer.model.tokenize
        found = [
            [t.id for t in model(_byte_letters(w))] if bare and _simple(w) else None
            for w in words
        ]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for at in range(0, len(rest), 20_000):
            part = rest[at : at + 20_000]
            for k, e in zip(part, self.tokenizer.encode_batch_fast([words[k] for k in part], add_special_tokens=False)):
                found[k] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words. A full stop or comma after a letter is a piece of its own, so the stem is learned."""
        ended = [w for w in words if len(w) > 1 and w[-1] in ",." and w[-2].isalpha() and self.bare]
        stems = dict.fromkeys(w[:-1] for w in ended if w[:-1] not in self.known)
        stems.update(dict.fromkeys({w[-1] for w in ended} - self.known.keys()))
        plain = [*dict.fromkeys([*stems, *(set(words) - set(ended))])]
        self._keep(plain, *self._ids(plain))
        if ended:
            stem = np.fromiter((self.known[w[:-1]] for w in ended), np.int64, len(ended))
            mark = np.fromiter((self.known[w[-1]] for w in ended), np.int64, len(ended))
            lengths = self.lengths[stem] + 1
            ends = np.cumsum(lengths)
            ids = np.empty(int(ends[-1]), np.uint32)
            ids[ends - 1] = self.ids[self.starts[mark]]
            ids[ranges(ends - lengths, lengths - 1)] = self.ids[ranges(self.starts[stem], lengths - 1)]
            self._keep(ended, ids, lengths)

    def _keep(self, words: list[str], new: np.ndarray, lengths: np.ndarray) -> None:
        total, first = len(new), self.words
        self.starts = _room(self.starts, first + len(words))
        self.lengths = _room(self.lengths, first + len(words))
        self.ids = _room(self.ids, self.used + total)
        self.starts[first : first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(words)] = lengths
        self.ids[self.used : self.used + total] = new
        self.known.update(zip(words, range(first, first + len(words))))
        self.words, self.used = first + len(words), self.used + total

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and where each text starts."""
        starts, codes, words = split_words(_lower_ascii(texts))
        words = words.to_pylist()
        if self.words > CACHED_WORDS:
            self._forget()
        if unseen := [w for w in words if w not in self.known]:
            self._learn(unseen)
        rows = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[codes]
        lengths = self.lengths[rows]
        # Each text's ids are followed by one end id: place words after the ends before them.
        texts_before = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        ends = np.concatenate(([0], np.cumsum(lengths)))
        begins = ends[starts] + np.arange(len(starts))
        out = np.full(int(begins[-1]), end_id, np.uint32)
        out[ranges(ends[:-1] + texts_before, lengths)] = self.ids[ranges(self.starts[rows], lengths)]
        return out, begins


def _room(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate((array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)))


def _lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A-Z ahead of a lower-casing tokenizer, so that fewer words are distinct.

    Left alone where it could change an id: beside combining marks, which compose
    with small letters only, and where a special token's text could arise.
    """
    texts = large_texts(texts)
    if pc.any(pc.match_substring_regex(texts, "[\u0300-\u036f]|<\\|")).as_py():
        return texts
    return pc.ascii_lower(texts)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for ``path``, loaded once."""
    return WordTokenizer(path)


def vocabulary_file(path: str | None = None) -> str:
    """``path``, or else ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def text_slices(batch: pa.RecordBatch, column: str, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, or one longer text."""
    held = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(held)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)
