"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

A corpus repeats most of its words, and the library spends far longer on a word than a
table lookup does.  So each worker splits texts at places where this kind of tokenizer
always splits too, lets the library encode each distinct piece once, and joins the ids.
``splits_at_blanks`` checks the tokenizer's own description before this is done; any
other tokenizer encodes whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from changeflow.llm import spans

#: Distinct pieces a worker remembers before it starts afresh.
CACHED_PIECES = 1_000_000
#: Texts or pieces that the library encodes in one call.
ENCODED_AT_ONCE = 1_024

_LETTERS = spans.byte_table((65, 90), (97, 122))
_MARKS = spans.byte_table((33, 47), (58, 64), (91, 96), (123, 126))
#: The split pattern under which text may be cut at blanks and between a letter and a mark.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def splits_at_blanks(description: dict) -> bool:
    """Whether blanks and ends of ASCII letter runs always part two tokens, and A-Z encode as a-z."""
    splitter = (description.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    kinds = [n["type"] for n in (description.get("normalizer") or {}).get("normalizers", [])]
    return (
        splitter[0].get("pattern") == {"Regex": _WORD_PATTERN}
        and splitter[0].get("behavior") == "Removed"
        and splitter[0].get("invert") is True
        and not any(s.get("add_prefix_space") for s in splitter)
        and kinds == ["NFC", "Replace", "Lowercase"]
        and all(t["content"].startswith("<|") and " " not in t["content"] for t in description["added_tokens"])
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in description["added_tokens"])
    )


def _description(tokenizer: Tokenizer) -> dict:
    """The tokenizer's description without its vocabulary, which takes a worker more memory as Python objects than in use."""
    parts = {name: getattr(tokenizer, name) for name in ("normalizer", "pre_tokenizer")}
    added = [{k: getattr(t, k) for k in ("content", "lstrip", "rstrip", "single_word")} for t in tokenizer.get_added_tokens_decoder().values()]
    return {name: part and json.loads(part.__getstate__()) for name, part in parts.items()} | {"added_tokens": added}


class TextEncoder:
    """Encodes chunks of texts to one flat array of ids and the bounds of each text in it."""

    def __init__(self, path: str):
        # Spark runs a task on every core already; threads of the library's own would each keep memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_piece = splits_at_blanks(_description(self.tokenizer))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # ascending hashes of pieces, which take far less memory than a dict
        self.slots = np.zeros(0, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_pieces(chunk) if self.by_piece else self._encode_texts(chunk)

    def _encode_texts(self, chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
        raw = chunk.data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(chunk.bounds[:-1], chunk.bounds[1:], strict=True)]
        return self._encoded(texts)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts; the library's results, far larger than the ids, are held for some texts at a time."""
        parts = (texts[i : i + ENCODED_AT_ONCE] for i in range(0, len(texts), ENCODED_AT_ONCE))
        return _flat([e.ids for part in parts for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)])

    def _encode_pieces(self, chunk: spans.Chunk) -> tuple[np.ndarray, np.ndarray]:
        raw = chunk.data.tobytes()
        # The strings of added tokens are matched before lower-casing, so texts that may hold one keep their case.
        fold = None if b"<|" in raw else spans.LOWER
        pieces = spans.words(chunk, spans.NOT_BLANK, fold, None if fold is None else (_LETTERS, _MARKS))
        if not len(pieces.start):
            return np.zeros(0, np.uint32), np.zeros(len(chunk.bounds), np.int64)
        codes, distinct = pd.factorize(pieces.hash if fold is not None else ~pieces.hash)
        if len(self.slots) > CACHED_PIECES:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        seen = np.append(self.known, np.uint64(0))[place] == distinct
        seen &= place < len(self.known)
        slots = np.append(self.slots, -1)[np.where(seen, place, len(self.slots))]
        new = np.flatnonzero(~seen)
        if len(new):
            where = np.empty(len(distinct), np.int64)
            where[codes[::-1]] = np.arange(len(codes))[::-1]
            at = where[new]
            texts = [raw[a:b].decode() for a, b in zip(pieces.start[at].tolist(), pieces.end[at].tolist(), strict=True)]
            ids, bounds = self._encoded(texts)
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            new = new[np.argsort(distinct[new])]
            self.known = np.insert(self.known, place[new], distinct[new])
            self.slots = np.insert(self.slots, place[new], slots[new])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
            self.ids = np.concatenate([self.ids, ids])
        slot = slots[codes]
        begin, size = self.bounds[slot], self.bounds[slot + 1] - self.bounds[slot]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[pieces.per_text]


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
    return np.fromiter((i for x in lists for i in x), np.uint32, int(bounds[-1])), bounds


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Appends ``end_id`` to every text's ids."""
    n = len(bounds) - 1
    out = np.full(len(ids) + n, end_id, np.uint32)
    keep = np.ones(len(out), bool)
    longer = bounds + np.arange(n + 1)
    keep[longer[1:] - 1] = False
    out[keep] = ids
    return out, longer
