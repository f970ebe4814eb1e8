"""A small causal self-attention model over subword ids, in numpy.

The next id is predicted from the ids before it in a window. An id is three
digits, and each digit has a softmax of its own given the digits before it.
The logits are the log frequencies counted in the corpus plus what attention
over the window adds, so an untrained model is the frequency model.

All weights are rows of one matrix of ``DIM`` columns. That lets many tasks
train copies on their own documents and a plain grouped mean join them.
"""

from __future__ import annotations

import numpy as np

from admarts.llm.batches import offsets_of, spread

DIM = 16
BASE = 37  # three digits reach 50,653 ids
CONTEXT = 32  # ids a window shows
STRIDE = 16  # ids a window scores: its last ones, each with at least STRIDE ids of context
RATE = 0.1

_SIZES = {"embed": BASE**3, "query": DIM, "key": DIM, "value": DIM, "last": DIM,
          "out0": BASE, "out1": BASE, "out2": BASE, "gate1": BASE, "gate2": BASE * BASE, "near": CONTEXT // DIM}
_STARTS = dict(zip(_SIZES, np.cumsum([0, *_SIZES.values()])[:-1].tolist()))
ROWS = sum(_SIZES.values())
_OUTS = slice(_STARTS["out0"], _STARTS["gate1"])
_GATES = slice(_STARTS["gate1"], _STARTS["near"])
_DENSE = np.concatenate([np.arange(_STARTS["query"], _STARTS["gate1"]), np.arange(_STARTS["near"], ROWS)])  # rows that every step moves
_BEFORE = (np.arange(CONTEXT)[None, :] <= np.arange(STRIDE)[:, None] + CONTEXT - STRIDE).astype(np.float32)
_DISTANCE = np.clip(np.arange(STRIDE)[:, None] + CONTEXT - STRIDE - np.arange(CONTEXT)[None, :], 0, None)
_ONES = np.ones(max(BASE, CONTEXT), np.float32)
_BITS = np.float32(1 / np.log(2))  # powers of two take half the time of powers of e
_MOST = np.float32(60 * _BITS)


def views(weights: np.ndarray) -> dict[str, np.ndarray]:
    return {name: weights[start : start + _SIZES[name]] for name, start in _STARTS.items()}


def fresh_weights(seed: int = 7) -> np.ndarray:
    weights = np.random.default_rng(seed).normal(0, 0.3, (ROWS, DIM)).astype(np.float32)
    part = views(weights)
    part["near"][:] = 0
    for name in ("gate1", "gate2"):
        part[name][:] = 1
    for name in ("out0", "out1", "out2"):
        part[name] *= 0.1
    return weights


def log_frequencies(counts: np.ndarray) -> np.ndarray:
    """The log2 share of each value of a digit, in a row for each run of digits before it: none, one, two."""
    cube = (np.bincount(np.arange(len(counts)), counts, minlength=BASE**3) + 0.5 * (np.arange(BASE**3) < len(counts)) + 1e-6).reshape(BASE, BASE, BASE)
    levels = np.concatenate([cube.sum(axis=(1, 2))[None], cube.sum(axis=2), cube.reshape(-1, BASE)])
    return np.log2(levels / levels.sum(axis=1, keepdims=True)).astype(np.float32)


class Windows:
    """Texts laid out in blocks of ``STRIDE`` ids; window w shows block w and the one after it.

    A text begins with an empty block and the start id, so that a window's later
    ids are what precedes the ids it scores. ``position`` is where those are in
    ``ids``, or -1, and each id of each text is scored in exactly one window.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, start_id: int):
        lengths = np.diff(offsets)
        blocks = 1 + -(-lengths // STRIDE)
        begins = offsets_of(blocks)
        self.context = np.full(begins[-1] * STRIDE, start_id, np.int64)
        place = spread(begins[:-1] * STRIDE + STRIDE + 1, lengths)
        inside = place < len(self.context)  # the last id of all may precede nothing
        self.context[place[inside]] = ids[inside]
        self.position = np.full(begins[-1] * STRIDE, -1)
        self.position[place - STRIDE - 1] = np.arange(len(ids))
        self.context, self.position = self.context.reshape(-1, STRIDE), self.position.reshape(-1, STRIDE)
        self.opens = np.zeros(len(self.context), bool)  # windows whose first block is empty
        self.opens[begins[:-1]] = True
        self.ids = ids

    def rows(self, every: int) -> np.ndarray:
        """Every so many windows as the ids shown and the last one to score; -1 stands for ids that don't exist."""
        chosen = np.flatnonzero(self.position[:, 0] >= 0)[::every]
        out = np.hstack([self.context[chosen], self.context[chosen + 1], self.context[chosen, :1]])
        position = self.position[chosen]
        out[:, CONTEXT - STRIDE + 1 :] = np.where(position >= 0, self.ids[position].astype(np.int64), -1)
        out[self.opens[chosen], :STRIDE] = -1
        return out


def shown(blocks: np.ndarray) -> np.ndarray:
    """Each block with the one after it, without copying: (n, STRIDE, k) becomes (n - 1, CONTEXT, k)."""
    n, _, k = blocks.shape
    step = blocks.strides[1]
    return np.lib.stride_tricks.as_strided(blocks, (max(0, n - 1), CONTEXT, k), (blocks.strides[0], step, blocks.strides[2]), writeable=False)


def power(bits: np.ndarray) -> np.ndarray:
    """Two to the power of ``bits``, in place and without overflow."""
    if bits.size and bits.max() > _MOST:
        np.minimum(bits, _MOST, out=bits)
    return np.exp2(bits, out=bits)


def attend(near: np.ndarray, query: np.ndarray, across: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """How much each id to score looks at each id shown: none that come later, none of an empty block."""
    share = (query * _BITS) @ across
    share += near.ravel()[_DISTANCE] * _BITS
    power(share)
    share *= _BEFORE
    if opens.any():
        share[opens, :, :STRIDE] = 0
    share *= 1 / (share @ _ONES[:CONTEXT])[:, :, None]
    return share


def digit_logits(weights: np.ndarray, base: np.ndarray, told: np.ndarray, ids: np.ndarray):
    """Log2 odds of the values of all three digits, where those of ``ids`` lie in them, the gated inputs, the gates and their rows.

    ``told`` and all results have a column for each id, which numpy scales and sums faster than rows.
    """
    first = ids // BASE
    high = first // BASE
    before = np.stack([high, BASE + first])
    place = np.stack([high, first - high * BASE + BASE, ids - first * BASE + 2 * BASE]) * len(ids) + np.arange(len(ids))
    gates = np.ascontiguousarray(weights[_GATES].take(before, axis=0).transpose(0, 2, 1))
    gated = np.concatenate([told[None], gates * told])
    logits = (weights[_OUTS] * _BITS).reshape(3, BASE, DIM) @ gated
    logits[0] += base[0][:, None]
    logits[1:] += base[1:].take(before, axis=0).transpose(0, 2, 1)
    return logits, place, gated, gates, before + _GATES.start


def log10_scores(weights: np.ndarray, base: np.ndarray, ids: np.ndarray, offsets: np.ndarray, start_id: int, batch: int = 64) -> np.ndarray:
    """The log10 probability of every id given the ids before it in its text."""
    part = views(weights)
    asks = np.hstack([part["query"] @ part["key"].T, part["last"]])
    out = np.zeros(len(ids))
    windows = Windows(ids, offsets, start_id)
    for i in range(0, len(windows.context) - 1, batch):
        context, position = windows.context[i : i + batch + 1], windows.position[i : i + batch + 1][: len(windows.context) - 1 - i][:batch]
        embedded = part["embed"].take(context, axis=0)
        asking = embedded[1:] @ asks
        embedded = shown(embedded)
        share = attend(part["near"], asking[:, :, :DIM], np.ascontiguousarray(embedded.transpose(0, 2, 1)), windows.opens[i : i + len(embedded)])
        told = (share @ embedded).reshape(-1, DIM) @ part["value"]
        told += asking[:, :, DIM:].reshape(-1, DIM)
        position = position.ravel()
        real = position >= 0
        if not real.all():
            told, position = told[real], position[real]
        logits, place, *_ = digit_logits(weights, base, np.ascontiguousarray(told.T), ids[position].astype(np.int64))
        found = logits.ravel().take(place)
        out[position] = (found - np.log2(power(logits).sum(axis=1))).sum(axis=0) * np.log10(2)
    return out


class Trainer:
    """Trains a copy of the weights by gradient steps on windows."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.squares = np.full(len(weights), 1e-6, np.float32)
        self.seen = np.zeros(len(weights), np.int64)  # how many steps moved each row
        self.slot = np.zeros(len(weights), np.int64)

    def sums(self, rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``rows`` and the sum of the slopes of each, which are columns."""
        at = np.arange(len(rows))
        self.slot[rows] = at  # one place of each row stands for all of them
        code = self.slot[rows]
        total = np.bincount(np.add.outer(np.arange(DIM) * len(rows), code).ravel(), slopes.ravel(), minlength=len(rows) * DIM)
        kept = np.flatnonzero(code == at)
        return rows[kept], total.astype(np.float32).reshape(DIM, -1).T.take(kept, axis=0)

    def step(self, base: np.ndarray, windows: np.ndarray) -> None:
        """One step of gradient descent on rows of ``Windows.rows``."""
        opens, context, wanted = windows[:, 0] < 0, np.maximum(windows[:, :CONTEXT], 0), windows[:, CONTEXT - STRIDE + 1 :].ravel()
        real = wanted >= 0
        part = views(self.weights)
        embedded = part["embed"].take(context, axis=0)
        across = np.ascontiguousarray(embedded.transpose(0, 2, 1))
        asking = embedded[:, CONTEXT - STRIDE :].reshape(-1, DIM)
        blocks = (len(windows), STRIDE, DIM)
        match = part["query"] @ part["key"].T
        query = (asking @ match).reshape(blocks)
        share = attend(part["near"], query, across, opens)
        mixed = (share @ embedded).reshape(-1, DIM)
        told = mixed @ part["value"] + asking @ part["last"]

        told = np.ascontiguousarray(told.T)
        shares, place, gated, gates, gate_rows = digit_logits(self.weights, base, told, np.maximum(wanted, 0))
        power(shares)
        shares *= (real / shares.sum(axis=1)).astype(np.float32)[:, None]
        shares.ravel()[place] -= real
        inward = self.weights[_OUTS].reshape(3, BASE, DIM).transpose(0, 2, 1) @ shares
        d_outs = shares @ gated.transpose(0, 2, 1)
        d_gates = inward[1:] * told
        gates *= inward[1:]
        d_told = np.ascontiguousarray((inward[0] + gates[0] + gates[1]).T)

        d_mixed = d_told @ part["value"].T
        d_scores = d_mixed.reshape(blocks) @ across
        d_scores -= ((d_mixed * mixed) @ _ONES[:DIM]).reshape(-1, STRIDE, 1)
        d_scores *= share
        d_query = (d_scores @ embedded).reshape(-1, DIM)
        d_match = asking.T @ d_query
        d_embed = d_scores.transpose(0, 2, 1) @ query + share.transpose(0, 2, 1) @ d_mixed.reshape(blocks)
        d_embed[:, CONTEXT - STRIDE :] += (d_query @ match.T + d_told @ part["last"].T).reshape(blocks)
        d_near = np.bincount(_DISTANCE.ravel(), d_scores.sum(axis=0).ravel(), minlength=CONTEXT)

        rows, slope = self.sums(np.concatenate([context.ravel(), gate_rows.ravel()]), np.hstack([d_embed.reshape(-1, DIM).T, *d_gates]))
        dense = [d_match @ part["key"], d_match.T @ part["query"], mixed.T @ d_told, asking.T @ d_told, d_outs.reshape(-1, DIM), d_near.reshape(-1, DIM)]
        rows, slope = np.concatenate([rows, _DENSE]), np.concatenate([slope, *dense], dtype=np.float32, casting="same_kind")
        squares = self.squares[rows] + (slope * slope) @ _ONES[:DIM] / DIM
        self.squares[rows] = squares
        slope *= (RATE / np.sqrt(squares))[:, None]
        whole = np.dtype((np.void, slope.itemsize * DIM))  # numpy stores whole rows faster than their parts
        self.weights.view(whole)[rows] = (self.weights.take(rows, axis=0) - slope).view(whole)
        self.seen[rows] += 1
