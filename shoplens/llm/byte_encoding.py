"""Encoding document batches with a byte-level tokenizer file.

Such a tokenizer keeps white space and case, but it never merges characters
over certain borders: before a space with a word behind it, between a
letter and the punctuation after it, and around a single line end.  Cut there, a text's ids are the ids of its
pieces in order.  Many pieces of a batch are equal, so each distinct one is
encoded once and Arrow puts the texts together again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoplens.llm.encoding import END_ID

#: The pieces kept between batches are forgotten once there are more than this.
PIECE_CACHE = 600_000


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Bytes that show that the space before them begins a piece.  White space doesn't, nor do the first bytes of
#: other scripts' white space, nor does "<", which begins the names of special tokens.
WORD_START = _bytes_in((0x21, 0x3B), (0x3D, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))
LETTER = _bytes_in((0x41, 0x5A), (0x61, 0x7A))
#: Without "|", which special tokens hold, and without the apostrophe of short forms.
PUNCTUATION = _bytes_in(*((ord(c), ord(c)) for c in ".,;:!?*#$%&"))
VISIBLE = _bytes_in((0x21, 0x7E))


def default_tokenizer() -> str:
    """The byte-level tokenizer file below the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _borders(data: np.ndarray) -> np.ndarray:
    """Whether a piece may begin at each byte, and after the last one."""
    out = np.zeros(len(data) + 1, bool)
    starts, line_end = WORD_START[data[1:]], VISIBLE[data[:-1]] & (data[1:] == 0x0A)
    out[:-2] = (data[:-1] == 0x20) & starts
    out[1:-1] |= LETTER[data[:-1]] & PUNCTUATION[data[1:]] | line_end
    out[2:-1] |= line_end[:-1] & starts[1:]
    return out


class ByteEncoder:
    """Ids of whole texts, batch by batch, each text followed by ``end_id``."""

    def __init__(self, tokenizer_path: str, end_id: int = END_ID):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.end = np.uint32(end_id).tobytes()
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; pieces that aren't known yet are encoded."""
        if len(self.known) > PIECE_CACHE:
            self.known = {}
        new = [p for p in pieces if p not in self.known]
        if new:
            found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update((p, np.array(e.ids, np.uint32).tobytes()) for p, e in zip(new, found))
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: text ``k`` has ``ids[bounds[k]:bounds[k + 1]]``; a null text is empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        border = _borders(data)
        border[ends - ends[0]] = True
        at = np.flatnonzero(border) + ends[0]
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), texts.buffers()[2])
        coded = pieces.dictionary_encode()
        ids = pa.array([*self._ids(coded.dictionary.to_pylist()), self.end], pa.large_binary())
        last = np.searchsorted(at, ends[1:])
        code = np.insert(coded.indices.to_numpy(), last, len(ids) - 1)
        joined = ids.take(pa.array(code))
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[np.append(0, last + np.arange(1, len(last) + 1))] // 4
        return np.frombuffer(joined.buffers()[2], np.uint32)[:bounds[-1]], bounds


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_path: str, end_id: int = END_ID) -> ByteEncoder:
    """The encoder of this Python worker, made once."""
    return ByteEncoder(tokenizer_path, end_id)
