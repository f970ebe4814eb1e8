"""Hard negatives for contrastive training: other labels' vectors that score close to an anchor's positives.

Candidates are dealt to blocks of bounded size. Each block builds a cover tree:
a node holds the vectors within a radius of one of them, and its children cover
them with balls of a smaller radius. One further component gives all vectors
the same length, so that the angle to a node's centre and the node's radius
bound the inner products of everything in it. Every anchor visits every block
and opens the most promising nodes first. It skips those whose bounds lie
outside the scores still asked for, and works out the exact score of every
vector in the leaves that it opens.

Scores are inner products of whole numbers, floor(scale * x) of each component;
they are exact up to 2^53. Rows without an id, a label or a vector, and those
with a missing or non-finite component, take no part. Of rows that repeat an id
the one with the smallest label, then vector, counts. Shorter vectors count as
ending in zeros. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from admarts.llm.batches import offsets_of, spread
from admarts.llm.components import stored

# The balls of a node's children have this part of its radius; nodes of up to LEAF vectors have no children.
SHRINK = 0.77
LEAF = 32
# Nodes that a search opens at a time.
OPENED = 64
# A block holds about as many vectors as there are anchors, within these bounds, so that copies of the anchors
# don't outgrow the table.
SMALLEST_BLOCK, LARGEST_BLOCK = 1 << 12, 1 << 16


class CoverTree:
    """The vectors of one block. Nodes stand level by level, the children of a node side by side."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.length = float(np.sqrt(squares.max()))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, self.length**2 - squares))])

        def distance(rows: np.ndarray, centre: int) -> np.ndarray:
            return np.sqrt(np.square(lifted[rows] - lifted[centre]).sum(axis=1))

        centres, members, radii, children = [0], [np.arange(len(ids))], [], [(0, 0)]
        while len(radii) < len(members):
            node = len(radii)
            left, centre = members[node], centres[node]
            radii.append(distance(left, centre).max())
            if len(left) <= LEAF or not radii[node]:
                continue
            members[node], begin = left[:0], len(members)
            while len(left):
                near = (distance(left, centre) <= SHRINK * radii[node]) | (left == centre)
                centres.append(centre)
                members.append(left[near])
                children.append((0, 0))
                left = left[~near]
                centre = left[0] if len(left) else 0
            children[node] = begin, len(members)
        rows = np.concatenate(members)
        self.ids, self.labels, self.vectors = ids[rows], labels[rows], vectors[rows]
        self.sizes = np.array([len(m) for m in members])
        self.offsets = offsets_of(self.sizes)[:-1]
        self.centres, self.children = vectors[centres], np.array(children)
        # A node's radius is seen under an angle; half is the sine of half of it.
        half = np.minimum(1, np.array(radii) / (2 * self.length or 1))
        self.cosines, self.sines = 1 - 2 * half**2, 2 * half * np.sqrt(1 - half**2)

    def approach(self, begin: int, end: int, anchor: np.ndarray) -> np.ndarray:
        """For each node from ``begin`` to ``end`` its number, its centre's score, and the least and greatest score it can hold."""
        size = np.sqrt(anchor @ anchor) * self.length
        scores = self.centres[begin:end] @ anchor
        # The cosines of the angle to the centre, less and plus the node's own angle, from those of both.
        cos, node_cos = scores / (size or 1), self.cosines[begin:end]
        along = cos * node_cos
        across = np.sqrt(np.maximum(0, 1 - cos * cos)) * self.sines[begin:end]
        out = np.empty((4, end - begin))
        out[0] = np.arange(begin, end)
        out[1] = scores
        out[2] = size * (np.where(cos <= -node_cos, -1, along - across) - 1e-6)
        out[3] = size * (np.where(cos >= node_cos, 1, along + across) + 1e-6)
        return out

    def search(self, anchor: np.ndarray, usable: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, id and score of the ``count`` best ``usable`` vectors in each window of scores from ``low`` to ``high``."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        begins = ends = np.zeros(len(low), np.int64)
        needed = low
        waiting = self.approach(0, 1, anchor)
        while True:
            waiting = waiting[:, ((waiting[3] >= needed[:, None]) & (waiting[2] <= high[:, None])).any(axis=0)]
            if not waiting.shape[1]:
                break
            if waiting.shape[1] > OPENED:
                waiting = waiting[:, np.argpartition(-waiting[3], OPENED)]
            opened, centre_scores, waiting = waiting[0, :OPENED].astype(np.int64), waiting[1, :OPENED], waiting[:, OPENED:]
            first, last = self.children[opened].T
            inner = last > 0
            waiting = np.concatenate([waiting, *(self.approach(a, b, anchor) for a, b in zip(first[inner], last[inner]))], axis=1)
            # a leaf's first vector is its centre, whose score is known
            begin, size = self.offsets[opened[~inner]], self.sizes[opened[~inner]]
            others = spread(begin + 1, size - 1)
            new, new_scores = np.append(begin, others), np.append(centre_scores[~inner], self.vectors[others] @ anchor)
            fit = usable[new] & (new_scores >= needed.min(initial=np.inf)) & (new_scores <= high.max(initial=-np.inf))
            if not fit.any():
                continue
            rows, scores = np.append(rows, new[fit]), np.append(scores, new_scores[fit])
            order = np.lexsort((self.ids[rows], -scores))
            rows, scores = rows[order], scores[order]
            begins = np.searchsorted(-scores, -high)
            ends = np.maximum(begins, np.minimum(begins + count, np.searchsorted(-scores, -low, side="right")))
            needed = np.where(ends - begins == count, scores[ends - 1], low)
            # only what a window has found so far can still be an answer
            kept = np.unique(spread(begins, ends - begins))
            rows, scores = rows[kept], scores[kept]
            begins, ends = np.searchsorted(kept, begins), np.searchsorted(kept, ends)
        at = spread(begins, ends - begins)
        return np.repeat(np.arange(len(low)), ends - begins), self.ids[rows[at]], scores[at]


def whole_numbers(vectors: pa.ListArray, scale: float, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of all components, one row for each vector, cut or filled with zeros to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    width = lengths.max(initial=1) if width is None else width
    out = np.zeros((len(lengths), width))
    used = np.minimum(lengths, width)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)[spread(offsets_of(lengths)[:-1], used)]
    out[np.repeat(np.arange(len(lengths)), used), spread(np.zeros(len(lengths), np.int64), used)] = np.floor(scale * values)
    return out


def best_matches(candidates: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, count: int, scale: float) -> DataFrame:
    """anchor_id, the columns of ``asked``, match_id, score: for every window asked for, its best candidates.

    ``anchors`` has an array ``asked`` of structs that end in ``low`` and ``high``, the scores between which matches lie.
    """
    asked = anchors.schema["asked"].dataType.elementType
    columns = asked.names[:-2]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, tree = None, [], None
        for batch in batches:
            places = batch.column(0).to_numpy()
            is_anchor = pc.is_valid(batch.column(4)).to_numpy(zero_copy_only=False)
            cuts = 1 + np.flatnonzero((np.diff(places) != 0) | (np.diff(is_anchor) != 0))
            for begin, end in zip([0, *cuts], [*cuts, len(places)]):
                part = batch.slice(begin, end - begin)
                if not is_anchor[begin]:
                    if block != places[begin]:
                        block, parts = places[begin], []
                    parts.append(part)
                    tree = None
                elif block == places[begin]:
                    if tree is None:
                        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
                        ids, first = np.unique(rows.column(1).to_numpy(), return_index=True)
                        tree = CoverTree(ids, rows.column(2).to_numpy()[first], whole_numbers(rows.column(3), scale)[first])
                        parts = []
                    yield from answers(tree, part)

    def answers(tree: CoverTree, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = whole_numbers(part.column(3), scale, tree.vectors.shape[1])
        windows = part.column(4).flatten()
        low, high = (windows.field(name).to_numpy() for name in ("low", "high"))
        offsets = offsets_of(pc.list_value_length(part.column(4)).to_numpy())
        found = []
        for k, (anchor_id, label) in enumerate(zip(part.column(1).to_numpy(), part.column(2).to_numpy())):
            usable = ((tree.labels == label) == same_label) & (tree.ids != anchor_id)
            own = slice(offsets[k], offsets[k + 1])
            window, ids, scores = tree.search(vectors[k], usable, low[own], high[own], count)
            found.append((np.full(len(ids), anchor_id), window + offsets[k], ids, scores.astype(np.int64)))
        anchor_ids, window, ids, scores = (np.concatenate(x) for x in zip(*found))
        taken = [windows.field(name).take(pa.array(window)) for name in columns]
        yield pa.RecordBatch.from_arrays([pa.array(anchor_ids), *taken, pa.array(ids), pa.array(scores)], ["anchor_id", *columns, "match_id", "score"])

    placed = candidates.select(F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) AS int)").alias("block"), "vec_id", "label", "embedding",
                               F.lit(None).cast(anchors.schema["asked"].dataType).alias("asked"))
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "label", "embedding", "asked")
    rows = placed.union(visits).repartitionById(blocks, F.col("block"))
    rows = rows.sortWithinPartitions("block", F.col("asked").isNotNull(), "vec_id", "label", "embedding")
    kinds = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in asked.fields[:-2])
    found = rows.mapInArrow(search, f"anchor_id long, {kinds}match_id long, score long")
    best = Window.partitionBy("anchor_id", *columns).orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90, scale: float = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are the ``positives`` vectors of its label with the highest scores. For each of
    them come the ``negatives`` best vectors of other labels that score between ``least_percent`` and
    ``most_percent`` of the positive. Ties go to the smaller id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    chosen = usable.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    size, anchors = usable.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks = max(1, size // min(LARGEST_BLOCK, max(SMALLEST_BLOCK, anchors)))

    anything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(best_matches(usable, chosen.withColumn("asked", anything), blocks, True, positives, scale), "positives")
    window = F.struct(F.col("match_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(F.col("score") * least_percent / 100).cast("double").alias("low"),
                      F.floor(F.col("score") * most_percent / 100).cast("double").alias("high"))
    asked = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("asked"))
    found = best_matches(usable, chosen.join(asked, "vec_id"), blocks, False, negatives, scale)
    return found.select("anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
