"""Token ids of whole texts from a public tokenizer file."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: Words whose ids a process remembers (it forgets all when there are more), and the longest of them.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 64

#: What a byte can be: ASCII letter, other ASCII, first byte of a character that is no white
#: space, first and second byte of a Latin-1 or Cyrillic letter, space, line break, printed ASCII.
_LETTER, _SIGN, _WORD, _LEAD, _TRAIL, _SPACE, _BREAK, _PRINTED = (np.uint8(1 << k) for k in range(8))


def _kinds() -> bytes:
    byte = np.arange(256)
    letter = (byte < 128) & ((byte | 32) >= 97) & ((byte | 32) <= 122)
    word = (byte > 32) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])  # these four may begin white space
    trail = (byte >= 128) & (byte != 0x97) & (byte != 0xB7)  # those two end Latin-1's signs
    every = [letter, (byte < 128) & ~letter, word, np.isin(byte, [0xC3, 0xD0, 0xD1]), trail, byte == 32, byte == 10, (byte > 32) & (byte < 127)]
    return sum(kind.astype(np.uint8) << k for k, kind in enumerate(every)).astype(np.uint8).tobytes()


_KINDS = _kinds()


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def token_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to the ids of each; special tokens' strings are ordinary text.

    For byte-level tokenizers that split words as GPT-2's does. No token of theirs
    spans the end of a word, so texts are cut into words, and the ids of words
    met before are remembered, also by later tasks of the same Python process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task uses one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    known: dict[bytes, bytes] = {}
    token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        token_bytes[i] = len(token)  # a byte-level token is written with one character for each byte

    def encode_words(words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word; those with a leading space are encoded as one text, which is faster."""
        spaced = [w for w in words if _KINDS[w[0]] & _SPACE and len(w) > 1 and _KINDS[w[1]] & _WORD]
        others = [w for w in words if not (_KINDS[w[0]] & _SPACE and len(w) > 1 and _KINDS[w[1]] & _WORD)]
        text, *rest = tokenizer.encode_batch_fast([b"".join(spaced).decode(), *(w.decode() for w in others)], add_special_tokens=False)
        ids = np.array(text.ids, "<u4")
        ends = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum([0, *map(len, spaced)]), "right") * 4
        ids, ends = ids.tobytes(), ends.tolist()
        found = {w: ids[a:b] for w, a, b in zip(spaced, ends, ends[1:])}
        return found | {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(others, rest)}

    def encode(texts: list[str]) -> list[np.ndarray]:
        raw = [t.encode() for t in texts]
        joined, bounds = b"".join(raw), np.cumsum([0, *map(len, raw)])
        cuts = word_cuts(joined, bounds)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(joined)]
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        words = parts.dictionary.to_pylist()
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        new = [w for w in words if w not in known]
        ids_of = encode_words(new)
        known.update((w, ids) for w, ids in ids_of.items() if len(w) <= REMEMBERED_BYTES)
        each = [known.get(w) or ids_of[w] for w in words]

        ids, sizes = np.frombuffer(b"".join(each), "<u4"), np.array([len(e) // 4 for e in each], np.int64)
        which = parts.indices.to_numpy()
        ends = np.cumsum(np.append(0, sizes[which]))  # of each part among the ids of all texts
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = ids[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        at = ends[np.searchsorted(cuts, bounds)]
        return [ids[a:b] for a, b in zip(at, at[1:])]

    return encode


def word_cuts(joined: bytes, bounds: np.ndarray) -> np.ndarray:
    """Places to cut joined texts that no token spans: their ``bounds``, and the ends of most words."""
    kinds = np.frombuffer((b"\0\0" + joined + b"\0").translate(_KINDS), np.uint8)
    before, last, this, after = kinds[:-3], kinds[1:-2], kinds[2:-1], kinds[3:]
    # Before a word's own space, the last one of several, unless the word is another text's.
    cut = this // _SPACE & after // _WORD & 1
    cut[bounds[bounds > 0] - 1] = 0
    # After the last letter of a word, and after a single line break.
    cut |= (last // _LETTER | (before // _LEAD & last // _TRAIL)) & this // _SIGN & 1
    cut |= last // _BREAK & before // _PRINTED & this // _LETTER & 1
    cut = np.append(cut, np.uint8(1))
    cut[bounds] = 1
    return np.flatnonzero(cut)
