"""Token ids of whole texts, encoding each distinct word once per process.

The tokenizer splits a text into words before it merges pieces, and no piece crosses a split.
So ids of a text are the ids of its words end to end, and words repeat. A cache of words
gives the same ids as one call over the whole text at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
import re
from collections import ChainMap
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

from tokenpulse.llm.worker import kept

#: Words kept per process, and their bytes; beyond that, the half met first stays, which are the
#: frequent ones. Longer words than LONGEST_CACHED are never kept.
CACHED_WORDS = 1_000_000
CACHED_BYTES = 32 << 20
LONGEST_CACHED = 128
#: Words encoded in one call, which costs far less than a call for each.
JOINED_WORDS = 256
#: Bytes of text to encode in one call.
ENCODE_BYTES = 4 << 20

#: A space goes with the word after it; of a longer run of white space, the last space does.
_SPACED = re.compile(rb" ?[^ \t-\r]+|[ \t-\r]+(?![^ \t-\r])|[ \t-\r]+")
#: White space outside ASCII, which the tokenizers also split on.
_OTHER_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

#: Texts with none of these have single spaces and line feeds only, and split faster.
_UNEVEN = (b"  ", b" \n", b"\n\n", b"\t", b"\v", b"\f", b"\r", b"\0")


def _spaced_words(text: bytes) -> list[bytes]:
    """A text's words with the white space that belongs to each."""
    if any(x in text for x in _UNEVEN):
        return _SPACED.findall(text)
    return text.replace(b"\n", b"\0\n\0").replace(b" ", b"\0 ").split(b"\0")


def _lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


class Encoder:
    """Encodes UTF-8 texts into little-endian unsigned 32-bit ids.

    A text that holds one of the tokenizer's control strings gets its id there, as one plain call
    of the tokenizer gives. With ``literal``, such strings are ordinary text.
    """

    def __init__(self, definition: str, literal: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = literal
        parts = json.loads(definition)
        added = [t["content"].encode() for t in parts["added_tokens"] if t["content"] and not (literal and t["special"])]
        self.control = added
        # A normalizer that drops white space leaves bare words; without one, words keep theirs.
        self.spaced = not parts["normalizer"]
        lower = "Lowercase" in json.dumps(parts["normalizer"])
        self.split = _spaced_words if self.spaced else _lower_words if lower else bytes.split
        # What stands between joined words: a word of its own with a single id.
        self.mark = b"\n" if self.spaced else b"~"
        self.between = b"\n" if self.spaced else b" ~ "
        (self.mark_id,) = self.tokenizer.encode(self.mark.decode(), add_special_tokens=False).ids
        self.cache: dict[bytes, bytes] = {b"": b""}
        self.cached_bytes = 0

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of texts of any kind, one by one."""
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _word_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of single words, joined with marks that are cut out of the result."""
        alone = [w for w in words if self.mark in w or w.isspace()]
        out = dict(zip(alone, self._ids(alone), strict=True))
        plain = [w for w in words if w not in out] if alone else words
        groups = [plain[k : k + JOINED_WORDS] for k in range(0, len(plain), JOINED_WORDS)]
        texts = [(self.between.join(g) + self.between).decode("utf-8") for g in groups]
        ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if ids:
            flat = np.concatenate(ids)
            raw, ends = flat.tobytes(), (4 * np.flatnonzero(flat == self.mark_id)).tolist()
            at = 0
            for word, end in zip(plain, ends, strict=True):
                out[word] = raw[at:end]
                at = end + 4
        return out

    def _new_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words not met before; a full stop or comma after a letter is a word of its own."""
        ended = [w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()]
        stems = {w[:-1] for w in ended}
        out = self._word_ids(list(stems.union(words, (b".", b",")).difference(ended, self.cache)))
        known = ChainMap(out, self.cache)
        return out | {w: known[w[:-1]] + known[w[-1:]] for w in ended}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as bytes."""
        whole = {k for k, t in enumerate(texts) if self.spaced and not t.isascii() and _OTHER_SPACE.search(t)}
        whole.update(k for k, t in enumerate(texts) if any(c in t for c in self.control))
        words = [[] if k in whole else self.split(t) for k, t in enumerate(texts)]
        known = self.cache
        found = [list(map(known.get, text)) for text in words]
        gaps = [[at for at, ids in enumerate(text) if ids is None] for text in found]
        fresh = self._new_words({text[at] for text, missing in zip(words, gaps, strict=True) for at in missing})
        for text, ids, missing in zip(words, found, gaps, strict=True):
            for at in missing:
                ids[at] = fresh[text[at]]
        sizes = list(map(len, fresh))
        if sizes and max(sizes) > LONGEST_CACHED:
            fresh = {w: ids for w, ids in fresh.items() if len(w) <= LONGEST_CACHED}
            sizes = list(map(len, fresh))
        known.update(fresh)
        self.cached_bytes += sum(sizes)
        if len(known) > CACHED_WORDS or self.cached_bytes > CACHED_BYTES:
            self.cache = dict(islice(known.items(), len(known) // 2))
            self.cached_bytes = sum(map(len, self.cache))
        out = [b"".join(ids) for ids in found]
        for k in whole:
            out[k] = self._ids([texts[k]])[0]
        return out


def encoder(definition: str, literal: bool = False) -> Encoder:
    """This process's encoder for a tokenizer's JSON definition."""
    return kept(("encoder", hash(definition), literal), lambda: Encoder(definition, literal))


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text, which tasks receive with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()
