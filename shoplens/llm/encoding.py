"""Encoding document batches with an existing tokenizer file.

The tokenizer splits at white space before it merges characters, so a text's
ids are the ids of its words in order.  A batch is therefore encoded word by
distinct word and put together again with NumPy, several times faster than
text by text and with the same ids.  This holds for tokenizers that drop white
space and case (``word_bpe_49k.json`` is one); ``check_word_level`` refuses others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
#: The words kept between batches are forgotten once there are more than this.
WORD_CACHE = 600_000
#: Words given to the tokenizer at once.
SEQUENCE_WORDS = 500
#: Makes a word with punctuation behind it two words, as the tokenizer does itself, so that fewer words are distinct.
PUNCTUATION_APART = (r"([a-zà-ÿ])([.,!?*$%&#|]+)(\s|$)", r"\1 \2\3")
#: Starts the names of special tokens, which count only when written exactly so; texts with it stay as they are.
SPECIAL_MARK = "<|"


def default_tokenizer() -> str:
    """The word-level tokenizer file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Ids of whole texts, batch by batch, each text followed by ``end_id``."""

    def __init__(self, tokenizer_path: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.end_id = end_id
        self.check_word_level()
        self._forget()

    def check_word_level(self) -> None:
        probe = "Two words,\n\tand more  of them. "
        whole = self.tokenizer.encode(probe, add_special_tokens=False).ids
        parts = [i for word in probe.lower().replace("s,", "s ,").replace("m!", "m !").split() for i in self.tokenizer.encode(word, add_special_tokens=False).ids]
        if whole != parts:
            raise ValueError("this tokenizer keeps white space or case; encoding word by word would change its ids")

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each word."""
        ids, counts = [], []
        for at in range(0, len(words), SEQUENCE_WORDS):
            part = words[at:at + SEQUENCE_WORDS]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1)
            starts = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, dtype=np.uint32))
            counts.append(np.bincount(np.searchsorted(ends, starts, "right"), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    def _distinct(self, words: list[str]) -> np.ndarray:
        """Places in the store of each word's ids; words that are not there yet are encoded and added."""
        if len(self.known) > WORD_CACHE:
            self._forget()
        place = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [words[i] for i in missing]
            ids, counts = self._encode_words(new)
            place[missing] = np.arange(len(new)) + len(self.counts)
            self.known.update(zip(new, place[missing].tolist()))
            self.first = np.concatenate((self.first, np.cumsum(counts) - counts + len(self.ids)))
            self.counts = np.concatenate((self.counts, counts))
            self.ids = np.concatenate((self.ids, ids))
        return place

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.first, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``k`` has ``ids[bounds[k]:bounds[k + 1]]``; a null text is empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = pc.fill_null(texts, "")
        if not pc.any(pc.match_substring(texts, SPECIAL_MARK)).as_py():
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), *PUNCTUATION_APART)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        n_words = np.diff(lists.offsets.to_numpy())
        bounds = np.zeros(len(texts) + 1, np.int64)
        if len(words) == 0:
            bounds[1:] = np.arange(1, len(texts) + 1)
            return np.full(len(texts), self.end_id, np.uint32), bounds
        code = self._distinct(words.dictionary.to_pylist())[words.indices.to_numpy()]
        each = self.counts[code]
        ends = np.concatenate(([0], np.cumsum(each)))
        source = np.repeat(self.first[code] - ends[:-1], each) + np.arange(ends[-1])
        word_ends = np.concatenate(([0], np.cumsum(n_words)))
        text_ends = ends[word_ends]
        bounds = text_ends + np.arange(len(texts) + 1)
        out = np.full(bounds[-1], self.end_id, np.uint32)
        keep = np.ones(bounds[-1], bool)
        keep[bounds[1:] - 1] = False
        out[keep] = self.ids[source]
        return out, bounds


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str, end_id: int = END_ID) -> WordEncoder:
    """The encoder of this Python worker, made once."""
    return WordEncoder(tokenizer_path, end_id)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices with about ``most_bytes`` of text, to bound a task's memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


def id_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text: its ids as little-endian unsigned integers of the array's width."""
    width = ids.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int64) * width), pa.py_buffer(ids)]).cast(pa.binary())
