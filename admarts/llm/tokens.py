"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from admarts.llm.batches import WordMemo, offsets_of, spread, sum_by_row

MARK = "\x1f"
# White space before a cut may belong to one token with what follows it.
_UNSAFE = r"[\s\p{Z}\x{85}\x1c-\x1f] (?:[\s\p{Z}\x{85}\x1c-\x1f]|\z)|\x1f"
_SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The file in ``folder``, by default the one the worker's TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words_with_spaces(texts: pa.Array) -> pa.ListArray:
    """Texts cut before single spaces, where no tokenizer that splits at spaces has a token across.

    The pieces of a text joined are the text. Cuts that could part a run of
    white space are left out.
    """
    cut = pc.split_pattern(pc.replace_substring(texts, " ", MARK + " "), MARK)
    unsafe = pc.match_substring_regex(texts, _UNSAFE)
    if pc.any(unsafe).as_py():
        at = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))
        again = pa.array([_SAFE_CUT.split(t) for t in texts.take(pa.array(at)).to_pylist()], cut.type)
        order = np.arange(len(texts))
        order[at] = len(texts) + np.arange(len(at))
        cut = pa.concat_arrays([cut, again]).take(pa.array(order))
    return cut


class Encoder:
    """Ids of texts; equal to encoding each text at once, with its distinct words encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.memo = WordMemo(self._encode)
        # Tokens that end a word, or else those that start one with its space.
        texts = self.tokenizer.get_vocab()
        self.by_end = any(t.endswith("</w>") for t in texts)
        self.edge = np.zeros(max(texts.values()) + 1, bool)
        self.edge[[i for t, i in texts.items() if (t.endswith("</w>") if self.by_end else t.startswith("\u0120"))]] = True

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Common words are encoded many in one text and told apart by their edge tokens; others one by one.

        A common word is letters, perhaps with marks behind them. Letters and marks never share a token.
        """
        plain = pc.match_substring_regex(words, r"\A \p{L}+[^\s\p{L}\p{N}\p{M}\p{Z}\p{C}']*\z").to_numpy(zero_copy_only=False)
        marked = pc.match_substring_regex(words, r"[^ \p{L}]\z").to_numpy(zero_copy_only=False)
        parts = 1 + (marked if self.by_end else 0 * marked)  # edge tokens of a common word
        texts = words.to_numpy(zero_copy_only=False)
        counts = np.zeros(len(texts), np.int64)
        order, ids = [], []

        def singly(at: np.ndarray) -> None:
            for k, found in zip(at, self.tokenizer.encode_batch_fast(texts[at].tolist(), add_special_tokens=False)):
                ids.append(np.array(found.ids, np.uint32))
                counts[k] = len(ids[-1])
            order.append(at)

        common = np.flatnonzero(plain)
        for at in (common[i : i + 64] for i in range(0, len(common), 64)):
            got = np.array(self.tokenizer.encode("".join(texts[at]), add_special_tokens=False).ids, np.uint32)
            edges = np.flatnonzero(self.edge[got])
            if len(edges) != parts[at].sum():  # a letter whose lower case is not a letter alone
                singly(at)
                continue
            counts[at] = np.diff(edges[np.cumsum(parts[at]) - 1], prepend=-1) if self.by_end else np.diff(edges, append=len(got))
            ids.append(got)
            order.append(at)
        for i in range(0, len(others := np.flatnonzero(~plain)), 2048):
            singly(others[i : i + 2048])
        if not order:
            return counts, np.zeros(0, np.uint32)
        order, ids = np.concatenate(order), np.concatenate(ids)
        begins = np.zeros(len(texts), np.int64)
        begins[order] = offsets_of(counts[order])[:-1]
        return counts, ids[spread(begins, counts)]

    def __call__(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids one text after the other, each text closed by ``end_id``, and the offsets of the texts."""
        pieces = words_with_spaces(texts)
        coded = pieces.flatten().dictionary_encode()
        starts, counts, values = self.memo(coded.dictionary)
        codes = coded.indices.to_numpy()
        ids = values[spread(starts[codes], counts[codes])]
        lengths = sum_by_row(counts[codes], offsets_of(pc.list_value_length(pieces).to_numpy()))
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
        return ids, offsets_of(lengths)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker and file."""
    return Encoder(path)
