"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Byte-level BPE never joins text across a space that a visible character
follows.  Texts are therefore cut there, and each worker encodes a stretch it
has met before only once.
"""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import filterfalse

import numpy as np

# Appended to every document.
END_ID = 2
ID_TYPE = np.dtype("<u2")
# Stretches remembered by a worker before it starts over; about 150 bytes each.
REMEMBERED = 700_000

# A space before white space (Unicode's, in UTF-8) or at the end belongs to the
# white space around it, so such texts are encoded in one go.
_HELD_SPACE = re.compile(
    rb" (?=$|[\s\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)"
)


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes UTF-8 texts to little-endian 16-bit ids; special tokens' names are ordinary text."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids of this tokenizer don't fit in 16 bits")
        # Every character of a token's name stands for one byte.
        self.widths = np.zeros(1 << 16, np.int64)
        for name, i in self.tokenizer.get_vocab().items():
            self.widths[i] = len(name)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, ID_TYPE)

    def encode(self, text: bytes) -> bytes:
        if _HELD_SPACE.search(text):
            return self._ids(text).tobytes()
        first, *rest = text.split(b" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        # New stretches are encoded as one text, and the tokens' widths tell where each ends.
        new = [first, *set(filterfalse(known.__contains__, rest))]
        ids = self._ids(b" ".join(new))
        ends = np.cumsum([len(first), *(len(w) + 1 for w in new[1:])])
        edges = np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right") * ID_TYPE.itemsize
        raw, edges = ids.tobytes(), edges.tolist()
        known.update(zip(new[1:], map(raw.__getitem__, map(slice, edges, edges[1:])), strict=True))
        return raw[: edges[0]] + b"".join(map(known.__getitem__, rest))


@cache
def encoder(tokenizer_file: str) -> Encoder:
    """This worker's encoder; what it remembers stays for the worker's later tasks."""
    return Encoder(tokenizer_file)


def document_ids(text: bytes, tokenizer_file: str) -> np.ndarray:
    """The text's ids and the end id."""
    return np.frombuffer(encoder(tokenizer_file).encode(text) + ID_TYPE.type(END_ID).tobytes(), ID_TYPE)
