"""Near-duplicate embeddings by hierarchical navigable small-world graphs, one per shard.

Equal vectors are one node with a weight. Nodes are dealt at random into shards
of bounded size, and each shard gets a graph: every level links each of its nodes
to close and diverse others, and the sparse upper levels lead a search to the right
region of the full one. Nodes are inserted in batches, each linked to what a beam
search in the graph so far finds, and to close members of its own batch.

Every shard's vectors then query every shard's graph, one task for each pair of
shards. From the end of its beam, a search goes on through all nodes that are near
enough, however many there are. Each task audits its recall: the links of evenly
spaced queries are also found by comparing them with the whole shard, and the beam
is doubled and the block searched again until ``RECALL`` of them are found.

Cosines are verified in double precision. A task returns counts, and links that
connect the same nodes as all those found, at most one for each node.

Vectors that are null, empty, zero or hold null or non-finite components link with
nothing and form groups of their own. Vectors of different lengths are never
compared. Rows with a null id take part; a group of such rows alone has a null
component_id. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearsight.llm.common import let_go, stored
from gearsight.llm.components import smallest_reachable

#: Vectors of a shard. Larger shards need fewer searches and more memory (about 400 bytes a vector of 64 numbers).
SHARD_ROWS = 16_384
#: Links of a node on upper levels; twice as many on the lowest one.
DEGREE = 16
#: Beam while a graph is built, and the first beam of queries.
BUILD_BEAM = 40
FIRST_BEAM = 12
#: Share of the audited links that a search must find.
RECALL = 0.98
#: Queries of a block that are audited.
AUDITED = 1024
#: Tasks among which the pairs of shards are dealt.
MOST_TASKS = 20_000
#: Queries searched together.
_ROWS = 512
#: Single precision may be off by less than this.
_SLACK = 1e-5


class Graph:
    """Links between the rows of ``vectors`` (unit length, single precision), level by level.

    Level 0 holds all rows, each further one the first sixteenth of those below. Its
    last two links are those of a chain: a row with an earlier one at a cosine of ``chained``
    or more comes right after the closest such row. So no member of a dense group, where
    links to others crowd out those to it, is lost.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None, chained: float = 0.95):
        self.vectors = vectors
        self.chained = chained
        self.links = links if links is not None else []
        if links is None:
            sizes = [len(vectors)]
            while sizes[-1] > 2 * DEGREE:
                sizes.append(-(-sizes[-1] // DEGREE))
            self.links = [np.full((n, 2 * DEGREE if level == 0 else DEGREE), -1, np.int32) for level, n in enumerate(sizes)]
            self.chain = np.full((len(vectors), 2), -1, np.int32)
            for level in range(len(sizes) - 1, -1, -1):
                self._fill(level)
            self.links[0] = np.hstack([self.links[0], self.chain])

    def _fill(self, level: int) -> None:
        """Inserts the rows of a level in batches, none larger than what is there already."""
        total, at = len(self.links[level]), 0
        while at < total:
            to = min(total, at + min(1024, max(at, 256)))
            new = np.arange(at, to, dtype=np.int32)
            near = self.vectors[at:to] @ self.vectors[at:to].T
            np.fill_diagonal(near, -2)
            width = min(BUILD_BEAM, to - at - 1)
            ids = np.argpartition(-near, width - 1, axis=1)[:, :width] if width > 0 else np.zeros((to - at, 0), np.int64)
            sims = np.take_along_axis(near, ids, axis=1)
            ids = (ids + at).astype(np.int32)
            ids[sims <= -2] = -1
            earlier = np.where(np.tri(to - at, k=-1, dtype=bool), near, -2)
            closest, closeness = np.full(to - at, -1), np.full(to - at, -2.0)
            if at:
                for a in range(0, to - at, _ROWS):
                    found, found_sims, _ = self.search(self.vectors[at + a : min(to, at + a + _ROWS)], BUILD_BEAM, level, at)
                    rows = slice(a, a + len(found))
                    if level == 0:
                        best = np.argmax(found_sims, axis=1)[:, None]
                        closest[rows] = np.take_along_axis(found, best, 1)[:, 0]
                        closeness[rows] = np.take_along_axis(found_sims, best, 1)[:, 0]
                    kept = self._diverse(np.hstack([ids[rows], found]), np.hstack([sims[rows], found_sims]), self.links[level].shape[1])
                    self.links[level][at + a : at + a + len(found)] = kept
            else:
                self.links[level][at:to] = self._diverse(ids, sims, self.links[level].shape[1])
            self._link_back(level, new)
            if level == 0:
                inside = earlier.max(axis=1)
                self._append(at, np.where(inside > closeness, earlier.argmax(axis=1) + at, closest), np.maximum(inside, closeness))
            at = to

    def _append(self, at: int, closest: np.ndarray, closeness: np.ndarray) -> None:
        """Puts new rows from ``at`` on into the chain, each after its closest earlier row if that is close enough."""
        chain = self.chain
        for i in np.nonzero(closeness >= self.chained)[0].tolist():
            row, before = at + i, closest[i]
            after = chain[before, 1]
            chain[row] = before, after
            chain[before, 1] = row
            if after >= 0:
                chain[after, 0] = row

    def _diverse(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Per row up to ``most`` candidates: first those closer to the row than to any chosen one, then the closest."""
        width = min(ids.shape[1], 3 * most)
        order = np.argsort(-sims, axis=1, kind="stable")[:, :width]
        out = np.full((len(ids), most), -1, np.int32)
        for at in range(0, len(ids), _ROWS):
            some = order[at : at + _ROWS]
            near = np.take_along_axis(sims[at : at + _ROWS], some, axis=1)
            which = np.take_along_axis(ids[at : at + _ROWS], some, axis=1)
            valid = (which >= 0) & (near > -2)
            vectors = self.vectors[np.maximum(which, 0)]
            between = vectors @ vectors.transpose(0, 2, 1)
            blocked, chosen = ~valid, np.zeros_like(valid)
            for c in range(width):
                take = ~blocked[:, c]
                chosen[:, c] = take
                blocked |= take[:, None] & (between[:, c] > near)
            rank = np.where(chosen, 0, np.where(valid, 1, 2)) * width + np.arange(width)
            first = np.argsort(rank, axis=1)[:, :most]
            picked = np.where(np.take_along_axis(valid, first, axis=1), np.take_along_axis(which, first, axis=1), -1)
            out[at : at + _ROWS, : picked.shape[1]] = picked
        return out

    def _link_back(self, level: int, new: np.ndarray) -> None:
        """Lets the nodes that new ones link to link back, keeping the closest and most diverse."""
        links = self.links[level]
        to = links[new]
        source, target = np.repeat(new, to.shape[1]), to.ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        near = np.einsum("pd,pd->p", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target, near = source[order], target[order], near[order]
        nodes, starts, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(starts, counts)
        row = np.repeat(np.arange(len(nodes)), counts)
        width = links.shape[1]
        fits = place < width  # a node with more new neighbours than links takes the closest
        added = np.full((len(nodes), width), -1, np.int32)
        sims = np.full((len(nodes), width), -2, np.float32)
        added[row[fits], place[fits]] = source[fits]
        sims[row[fits], place[fits]] = near[fits]
        old = links[nodes]
        old_sims = np.einsum("rmd,rd->rm", self.vectors[np.maximum(old, 0)], self.vectors[nodes])
        old_sims[old < 0] = -2
        added[(added[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        sims[added < 0] = -2
        links[nodes] = self._diverse(np.hstack([old, added]), np.hstack([old_sims, sims]), width)

    def search(
        self, queries: np.ndarray, beam: int, level: int = 0, size: int | None = None, least: float = 2.0
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Closest ``beam`` nodes of a level for each query, and all (query, node) seen with a cosine of ``least`` or more.

        ``size`` limits the level to its first nodes while it is being filled.
        """
        entry = np.zeros((len(queries), 1), np.int32)
        for upper in range(len(self.links) - 1, level, -1):
            entry = self._beam(queries, entry, 4, upper, len(self.links[upper]), 2.0)[0]
        if size is not None:
            entry = np.where(entry < size, entry, -1)
            entry[:, 0] = np.where((entry >= 0).any(axis=1), entry[:, 0], 0)
        return self._beam(queries, entry, beam, level, size or len(self.links[level]), least)

    def _beam(self, queries, entry, beam, level, size, least):
        links, count = self.links[level], len(queries)
        seen = np.zeros((count, size), bool)
        ids = np.full((count, beam), -1, np.int32)
        sims = np.full((count, beam), -2, np.float32)
        open_ = np.zeros((count, beam), bool)
        hits: list[tuple[np.ndarray, np.ndarray]] = []

        def visit(rows: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Nodes not seen before, with their cosines; near ones are noted."""
            r, c = np.nonzero(nodes >= 0)
            row, node = rows[r], nodes[r, c]
            fresh = np.nonzero(~seen[row, node])[0]
            fresh = fresh[np.unique(row[fresh] * size + node[fresh], return_index=True)[1]]
            r, c, row, node = r[fresh], c[fresh], row[fresh], node[fresh]
            seen[row, node] = True
            near = np.einsum("pd,pd->p", self.vectors[node], queries[row])
            if least < 2 and (close := near >= least).any():
                hits.append((row[close], node[close]))
            out = np.full(nodes.shape, -2, np.float32)
            out[r, c] = near
            return np.where(out > -2, nodes, -1), out

        def merge(rows: np.ndarray, nodes: np.ndarray, near: np.ndarray) -> None:
            all_ids, all_sims = np.hstack([ids[rows], nodes]), np.hstack([sims[rows], near])
            all_open = np.hstack([open_[rows], nodes >= 0])
            best = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
            ids[rows], sims[rows] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_sims, best, 1)
            open_[rows] = np.take_along_axis(all_open, best, 1)

        rows = np.arange(count)
        merge(rows, *visit(rows, entry))
        while len(rows):
            waiting = np.where(open_[rows], sims[rows], -3)
            best = np.argmax(waiting, axis=1)
            more = waiting[np.arange(len(rows)), best] > -3
            rows, best = rows[more], best[more]
            if len(rows):
                open_[rows, best] = False
                merge(rows, *visit(rows, links[ids[rows, best]]))
        done = 0
        while done < len(hits):  # on through all nodes that are near enough
            row, node = hits[done]
            done += 1
            for at in range(0, len(row), 16_384):
                visit(row[at : at + 16_384], links[node[at : at + 16_384]])
        none = np.zeros(0, np.int64)
        found = tuple(np.concatenate(x) for x in zip(*hits)) if hits else (none, none)
        return ids, sims, found


def _unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    return exact / np.linalg.norm(exact, axis=1, keepdims=True)


def near_pairs(graph: Graph, exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All (query, node) found with a cosine of ``least`` or more, both sides given as exact unit vectors."""
    rough = queries.astype(np.float32)
    audited = np.unique(np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(np.int64))
    true = 0
    for at in range(0, len(audited), _ROWS):
        true += int(np.count_nonzero(queries[audited[at : at + _ROWS]] @ exact.T >= least))
    beam = FIRST_BEAM
    while True:
        rows, nodes = [], []
        for at in range(0, len(rough), _ROWS):
            row, node = graph.search(rough[at : at + _ROWS], beam, least=least - _SLACK)[2]
            rows.append(row + at)
            nodes.append(node)
        row, node = np.concatenate(rows).astype(np.int64), np.concatenate(nodes).astype(np.int64)
        sure = np.concatenate(
            [np.zeros(0, bool)]
            + [np.einsum("pd,pd->p", queries[row[a : a + 65_536]], exact[node[a : a + 65_536]]) >= least for a in range(0, len(row), 65_536)]
        )
        row, node = row[sure], node[sure]
        if np.count_nonzero(np.isin(row, audited)) >= RECALL * true or beam >= len(exact):
            return row, node
        beam = min(2 * beam, len(exact))


def connecting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node) that connect the same nodes as the links (a, b)."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before = root.copy()
        least = np.minimum(root[a], root[b])
        for side in (a, b):
            np.minimum.at(root, side, least)
            np.minimum.at(root, before[side], least)
        root = root[root]
    linked = root < np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _packed(table: pa.Table, least: float) -> pa.Table:
    """One row for a shard: its node ids, weights, vectors and graph."""
    let_go()
    vectors = table.column("vector").combine_chunks()
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    order = np.random.default_rng(len(rows)).permutation(len(rows))
    rows = np.ascontiguousarray(rows[order])
    graph = Graph(_unit(rows).astype(np.float32), chained=least)
    nodes, weights = (table.column(c).to_numpy()[order].astype(np.int64) for c in ("node", "weight"))
    return pa.table(
        {
            "dims": pa.array([rows.shape[1]], pa.int32()),
            "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
            "nodes": pa.array([nodes.tobytes()], pa.binary()),
            "weights": pa.array([weights.tobytes()], pa.binary()),
            "vectors": pa.array([rows.tobytes()], pa.binary()),
            "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary())),
        }
    )


def _searched(least: float):
    def run(table: pa.Table) -> pa.Table:
        let_go()
        rows = {bool(r["links"]): r for r in table.to_pylist()}
        dims = rows[True]["dims"]
        nodes, weights = (np.frombuffer(rows[True][c], np.int64) for c in ("nodes", "weights"))
        exact = _unit(np.frombuffer(rows[True]["vectors"], np.float64).reshape(-1, dims))
        links = [np.frombuffer(x, np.int32) for x in rows[True]["links"]]
        graph = Graph(exact.astype(np.float32), [x.reshape(-1, 2 * DEGREE + 2 if i == 0 else DEGREE) for i, x in enumerate(links)])
        asked = np.frombuffer(rows[False]["nodes"], np.int64)
        queries = _unit(np.frombuffer(rows[False]["vectors"], np.float64).reshape(-1, dims))
        row, node = near_pairs(graph, exact, queries, least)
        other = asked[row] != nodes[node]
        row, node = row[other], node[other]
        counts = np.bincount(row, weights[node], len(asked)).astype(np.int64)
        some = np.nonzero(counts)[0]
        a, b = connecting(asked[row], nodes[node])
        return pa.table(
            {
                "a": pa.array(np.concatenate([asked[some], a]), pa.int64()),
                "b": pa.array(np.concatenate([asked[some], b]), pa.int64()),
                "links": pa.array(np.concatenate([counts[some], np.zeros(len(a), np.int64)]), pa.int64()),
            }
        )

    return run


def near_vectors(vectors: DataFrame, least: float = 0.95, shard_rows: int = SHARD_ROWS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row: links, and the smallest vec_id that it reaches over them."""
    numbers = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), numbers.alias("vector"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = rows.filter("usable").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
    # Stored before use, so that the numbers stay the same.
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sizes = classes.groupBy(F.size("vector").alias("dims")).agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    dealt = classes.withColumn("dims", F.size("vector")).join(sizes, "dims")
    dealt = dealt.withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
    # Small as they are, shards and pairs of shards are much work each, so they aren't merged into few tasks.
    shards, pairs = sizes.agg(F.sum("shards"), F.sum(F.col("shards").cast("long") * F.col("shards"))).first()
    packed = dealt.select("dims", "shard", "node", "weight", "vector").repartition(4 * (shards or 1), "dims", "shard").groupBy("dims", "shard")
    schema = "dims int, shard int, nodes binary, weights binary, vectors binary, links array<binary>"
    graphs = stored(packed.applyInArrow(lambda table: _packed(table, least), schema), "vector-graphs").join(sizes, "dims")
    each = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    asked = graphs.select("dims", each.alias("shard"), F.col("shard").alias("block"), "nodes", "weights", "vectors", F.array().cast("array<binary>").alias("links"))
    asking = graphs.select("dims", "shard", each.alias("block"), "nodes", "weights", "vectors", "links").unionByName(asked)
    asking = asking.repartition(min(2 * (pairs or 1), MOST_TASKS), "dims", "shard", "block")
    found = stored(asking.groupBy("dims", "shard", "block").applyInArrow(_searched(least), "a long, b long, links long"), "vector-links")
    counts = found.filter("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    roots = smallest_reachable(found.filter("links = 0").select("a", "b"))
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(counts, "node", "left")
    least_ids = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(least_ids, "root").select(
        F.col("vector").alias("same"), "component_id", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links")
    )
    joined = rows.join(linked, F.col("usable") & (F.col("vector") == F.col("same")), "left")
    component = F.when(F.col("same").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id"))
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
