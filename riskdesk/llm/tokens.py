"""Fast exact encoding with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os
import re
import string
import sys
from array import array
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode white space.
SPACES = " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
ODD_SPACES = [c for c in SPACES if c not in " \n"]
#: Texts with white space other than single spaces and line ends between words.
ODD_TEXT = f"[{''.join(ODD_SPACES)}]|[ \n]{{2}}|\\A[ \n]|[ \n]\\z"
#: Bytes of text whose words are looked up together.
CHUNK_BYTES = 1 << 24
#: Encoded words kept in memory by one Python process; a full table is emptied.
MAX_WORDS = 1_000_000


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


#: Byte-level tokenizers spell a byte as a character: visible ones of Latin-1 as themselves, the others from U+0100 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
SPELLING = "".join(chr(256 + _HIDDEN.index(b)) if b in _HIDDEN else chr(b) for b in range(256))
#: Letters below this one are letters in every version of Unicode in use.
NEWER_LETTERS = "\u0530"


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes() if sys.byteorder == "big" else array("I", ids).tobytes()


class _Words(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of words after a fixed prefix.

    A word of letters is one unit to the tokenizer, and so is the punctuation after it. Its merges are applied
    to such a unit directly; all other words take the tokenizer's full way. A word with punctuation is put together
    each time, so the table holds no variants of it.
    """

    def __init__(self, tokenizer, merges, prefix: str, suffixes: dict | None = None, bare: dict | None = None):
        super().__init__()
        self.tokenizer, self.merges, self.prefix = tokenizer, merges, prefix
        self.suffixes, self.bare = suffixes, self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if self.suffixes is not None:
            if word[:1] == "\n":
                return self.suffixes["\n"] + self.bare[word[1:]]
            core = word.rstrip(string.punctuation)
            if core != word and core.isalpha() and core[-1] < NEWER_LETTERS:
                return self[core] + self.suffixes[word[len(core):]]
        if len(self) >= MAX_WORDS:
            self.clear()
        if self.suffixes is not None and word.isalpha() and max(word) < NEWER_LETTERS:
            found = _packed([t.id for t in self.merges(charmap_decode((self.prefix + word).encode(), "strict", SPELLING)[0])])
        else:
            found = _packed(self.tokenizer.encode(self.prefix + word, add_special_tokens=False).ids)
        self[word] = found
        return found


class Encoder:
    """Encodes texts exactly as the tokenizer does, looking repeated words up in a table.

    The table is used when the file is a plain byte-level BPE, where no token
    spans the start of a run of white space. Other files are encoded text by text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        self.tokenizer = Tokenizer.from_file(path)
        plan = json.loads(self.tokenizer.to_str())
        split = plan.get("pre_tokenizer") or {}
        model = plan["model"]
        self.by_word = (model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
                        and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
                        and not plan.get("normalizer") and not plan.get("post_processor")
                        and not any(re.search(r"^\w+$|^\W+$|\s", t["content"]) or t["lstrip"] or t["rstrip"] for t in plan["added_tokens"]))
        if self.by_word:
            # The tables remember words, so the merges need no cache of their own.
            pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
            merges = models.BPE(model["vocab"], pairs, cache_capacity=0, ignore_merges=bool(model.get("ignore_merges"))).tokenize
            self.pieces = _Words(self.tokenizer, merges, "")
            self.bare = _Words(self.tokenizer, merges, "", self.pieces)
            self.spaced = _Words(self.tokenizer, merges, " ", self.pieces, self.bare)

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text, none for null. Words that repeat in a stretch of texts are looked up once."""
        if not self.by_word:
            yield from (np.frombuffer(self._whole(t.as_py() or ""), dtype="<u4") for t in texts)
            return
        chunk = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield from self._encode_chunk(pc.fill_null(texts.slice(start, end - start), ""))

    def _encode_chunk(self, texts: pa.Array) -> list[np.ndarray]:
        odd = pc.match_substring_regex(texts, ODD_TEXT)
        words = pc.split_pattern(pc.replace_substring(pc.if_else(odd, "", texts), "\n", " \n"), " ")
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        first = np.append(0, ends[:-1])
        coded = words.flatten().dictionary_encode()
        found = list(map(self.spaced.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False).tolist()))
        # A text's first word follows no space; an odd text stands there as a whole.
        number = coded.indices.to_numpy().astype(np.int64)
        opening = pc.if_else(odd, texts, words.flatten().take(pa.array(first))).to_pylist()
        number[first] = len(found) + np.arange(len(first))
        found += [b"".join(map(self.pieces.__getitem__, PIECE.findall(t))) if whole else self.bare[t] if t else b""
                  for t, whole in zip(opening, odd.to_pylist())]

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        offsets, sizes = (np.cumsum(sizes) - sizes)[number], sizes[number]
        reached = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(found), dtype="<u4")[np.repeat(offsets - reached + sizes, sizes) + np.arange(reached[-1])]
        return np.split(ids, reached[ends[:-1] - 1])

    def encode(self, text: str | None) -> np.ndarray:
        return next(self.encode_all(pa.array([text], pa.string())))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a file, loaded once per Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
