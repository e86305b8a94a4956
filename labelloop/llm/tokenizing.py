"""Batch encoding with a file of the ``tokenizers`` library, inside tasks."""

from collections.abc import Callable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from labelloop.llm.arrays import lengths_to_offsets, quick_hashes

# A worker remembers the ids of new words until it has this many words, or bytes of words.
MAX_KNOWN_WORDS = 1_000_000
MAX_CACHE_BYTES = 32 * 1024 * 1024

_PROBE_TEXT = (
    " It's  3 o'clock,\tisn't it?\r\n\nÉté - 東京 \x0b\x0c- 12 345 . . in the end "
)
_SEPARATOR = "~"
_WORDS_PER_CALL = 128


class TextEncoder:
    """Turns texts into ids, without special tokens, truncation or padding.

    A tokenizer that drops white space encodes each word regardless of its neighbours. With such a
    one, a word is encoded once and then looked up, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self._divider = self._ids(_SEPARATOR)
        word_by_word = [
            each for word in _PROBE_TEXT.split() for each in self._ids(word)
        ]
        self.by_word = (
            self._ids(_PROBE_TEXT) == word_by_word and len(self._divider) == 1
        )
        self._known = _WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of these non-null texts."""
        if not self.by_word:
            return _to_list_array([self._ids(text) for text in texts.to_pylist()])
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        numbered = words.flatten().dictionary_encode()
        word_ids = self._known.ids_of(numbered.dictionary)
        numbers = numbered.indices.to_numpy().astype(np.int64)
        starts = word_ids.offsets.to_numpy()
        firsts = starts[numbers]
        lengths = np.diff(starts)[numbers]
        offsets = lengths_to_offsets(lengths)
        places = np.repeat(firsts - offsets[:-1], lengths) + np.arange(offsets[-1])
        ids = word_ids.values.to_numpy()[places]
        return pa.ListArray.from_arrays(offsets[words.offsets.to_numpy()], ids)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Many words share a call with a divider after each, unless one holds the divider's id."""
        (divider,) = self._divider
        parts = [np.empty(0, np.int32)]
        for group in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            ids = np.array(self._ids(f" {_SEPARATOR} ".join((*group, ""))), np.int32)
            is_end = ids == divider
            ids[is_end] = -1
            if is_end.sum() != len(group):
                ids = np.array(
                    [i for word in group for i in (*self._ids(word), -1)], np.int32
                )
            parts.append(ids)
        ids = np.concatenate(parts)
        lengths = np.diff((ids < 0).nonzero()[0], prepend=-1) - 1
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids[ids >= 0])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _WordCache:
    """The ids of the words met first, and so of the frequent ones, found by their sorted hashes."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        # The empty word is known from the start, so that every search ends at some word.
        self._words = pa.array([""])
        self._ids = _to_list_array([[]])
        self._hashes = quick_hashes(self._words)
        self._rows = np.zeros(1, np.int32)

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. A hash only proposes a known word; the bytes must be equal."""
        hashes = quick_hashes(words)
        order = hashes.argsort()
        places = self._hashes.searchsorted(hashes[order])
        rows = np.empty(len(words), np.int32)
        rows[order] = self._rows.take(places, mode="clip")
        is_new = pc.not_equal(self._words.take(rows), words).to_numpy(
            zero_copy_only=False
        )
        new = words.filter(is_new)
        rows[is_new] = len(self._words) + np.arange(len(new))
        all_ids = pa.concat_arrays([self._ids, self._encode(new)])
        if len(self._words) < MAX_KNOWN_WORDS and self._words.nbytes < MAX_CACHE_BYTES:
            added = order[is_new[order]]
            places = places[is_new[order]]
            self._hashes = np.insert(self._hashes, places, hashes[added])
            self._rows = np.insert(self._rows, places, rows[added])
            self._words, self._ids = pa.concat_arrays([self._words, new]), all_ids
        return all_ids.take(rows)


def _to_list_array(lists: list[list[int]]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.array([len(each) for each in lists], np.int64))
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(lists), np.int32)
    )
