"""Near-duplicate vectors by a search graph built on overlapping clusters.

Pivots drawn from the vectors cut each label into shards: a vector belongs to the
shards of its nearest pivots and is looked up in that of the nearest one. Pivots lie
apart, so a crowded group shares one, and the number of shards that a vector belongs to
follows from the links of sampled vectors with all others of their label. In a shard,
vectors are clustered again with overlap around medoids, each cluster gives every
member a pruned list of neighbours, and the lists of all clusters are joined. A search
walks the graph from the medoids and, once near enough, expands every vector within
range. Each shard compares some searches with a full scan and scans all if too
many links were missed. Similarities are computed in double precision throughout.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.components import connected_components
from bazaarlens.session import run_dir, stage

#: Vectors for each pivot, and the most pivots: they are held by every task.
PER_PIVOT, MOST_PIVOTS = 2_000, 1_000
#: Shards that a vector belongs to at least, and the most vectors in one task's graph.
OVERLAP, BLOCK = 4, 4_000
#: Vectors whose links are sought in the whole table, and the share of them that shards must hold.
SAMPLED, COVERED = 500, 0.995
#: Neighbours considered and kept for each vector in a cluster, and how strictly they are pruned.
CANDIDATES, DEGREE, ALPHA = 24, 12, 1.2
#: Nearest vectors expanded by each search, and how far outside the range it looks further.
BEAM, MARGIN = 12, 0.04
#: Searches compared with a scan in each shard, and the recall that they must reach.
AUDITED, RECALL = 64, 0.98


def pruned_neighbours(vectors: np.ndarray) -> np.ndarray:
    """For each vector up to ``DEGREE`` neighbours in different directions, -1 where there are fewer.

    A candidate is dropped when one already taken is much nearer to it than the vector is.
    """
    n, k = len(vectors), min(CANDIDATES, len(vectors) - 1)
    if k < 1:
        return np.full((n, DEGREE), -1)
    similar = vectors @ vectors.T
    np.fill_diagonal(similar, -np.inf)
    near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, 1), axis=1), 1)
    away = 2 - 2 * np.take_along_axis(similar, near, 1)
    alive, kept = np.ones(near.shape, bool), np.full((n, DEGREE), -1)
    rows = np.arange(n)
    for i in range(DEGREE):
        at = alive.argmax(1)
        some = alive[rows, at]
        taken = near[rows, at]
        kept[some, i] = taken[some]
        between = 2 - 2 * similar[taken[:, None], near]
        between[near == taken[:, None]] = 0
        alive &= ~(ALPHA ** 2 * between <= away)
        alive[rows, at] = False
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All neighbours in one list, joined over overlapping clusters, where each vector's start, and the medoids."""
    n = len(vectors)
    medoids = np.linspace(0, n - 1, max(1, n // 500) if n > 1 else 1).astype(int)
    nearest = np.argsort(-(vectors @ vectors[medoids].T), axis=1)[:, :2]
    sources, targets = [], []
    for cluster in range(len(medoids)):
        members = np.flatnonzero((nearest == cluster).any(axis=1))
        if len(members):
            kept = pruned_neighbours(vectors[members])
            row, column = np.nonzero(kept >= 0)
            sources.append(members[row])
            targets.append(members[kept[row, column]])
    # Links count both ways, so that a vector that is nobody's neighbour is reached too.
    source = np.concatenate(sources + targets)
    target = np.concatenate(targets + sources)
    source, target = np.unique(np.stack([source, target]), axis=1)
    return target, np.searchsorted(source, np.arange(n + 1)), medoids


def search(queries: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray, starts: np.ndarray,
           medoids: np.ndarray, least: float) -> np.ndarray:
    """Similarities of the vectors that each query's walk met; minus infinity for the others."""
    met = np.full((len(queries), len(vectors)), -np.inf)
    met[:, medoids] = queries @ vectors[medoids].T
    expanded = np.zeros(met.shape, bool)
    rows = np.arange(len(queries))
    for step in range(len(vectors)):
        open_ones = np.where(expanded, -np.inf, met)
        chosen = open_ones >= least - MARGIN
        if step < BEAM:
            best = open_ones.argmax(1)
            chosen[rows, best] |= np.isfinite(open_ones[rows, best])
        query, node = np.nonzero(chosen)
        if not len(query):
            break
        expanded |= chosen
        near = np.zeros(met.shape, bool)
        for q in np.unique(query):
            nodes = node[query == q]
            counts = starts[nodes + 1] - starts[nodes]
            first = np.repeat(starts[nodes] - np.cumsum(counts) + counts, counts)
            near[q, neighbours[first + np.arange(len(first))]] = True
        fresh = np.stack(np.nonzero(near & np.isneginf(met)))
        for part in np.array_split(fresh, len(fresh[0]) // 20_000 + 1, axis=1):
            met[part[0], part[1]] = np.einsum("ij,ij->i", queries[part[0]], vectors[part[1]])
    return met


def shard_links(table: pa.Table, least: float) -> pa.Table:
    """For each query of a shard its number of links, and links that join what belongs together."""
    is_query = table["query"].to_numpy()
    ids = table["id"].to_numpy()
    vectors = np.stack(table["vector"].to_numpy()).astype(float)
    order = np.argsort(ids, kind="stable")
    asked, held = order[is_query[order]], order[~is_query[order]]
    queries, points, names = vectors[asked], vectors[held], ids[held]
    out_ids, out_others, out_links = [], [], []
    if len(asked) and len(held):
        graph = build_graph(points)
        some = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
        true = some @ points.T >= least
        found = search(some, points, *graph, least) >= least
        scan = (found & true).sum() < RECALL * true.sum()
        # A query that is not among the points has a place after them.
        nodes, place = np.unique(np.concatenate([names, ids[asked]]), return_inverse=True)
        group = np.arange(len(nodes))
        for low in range(0, len(queries), 128):
            part = queries[low:low + 128]
            met = part @ points.T if scan else search(part, points, *graph, least)
            for i, linked in enumerate(met >= least):
                own = ids[asked[low + i]]
                others = np.flatnonzero(linked & (names != own))
                out_ids.append(own)
                out_others.append(None)
                out_links.append(len(others))
                joined = np.unique(group[np.append(place[others], place[len(names) + low + i])])
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        moved = np.flatnonzero(group != np.arange(len(nodes)))
        out_ids += nodes[moved].tolist()
        out_others += nodes[group[moved]].tolist()
        out_links += [0] * len(moved)
    return pa.table({"id": pa.array(out_ids, pa.int64()), "other": pa.array(out_others, pa.int64()),
                     "links": pa.array(out_links, pa.int64())})


def apart(pivots: np.ndarray, least: float) -> np.ndarray:
    """The pivots without those that lie within twice the angle of a link from an earlier one.

    Whatever links with a pivot then has no nearer one, however many were drawn from its group.
    """
    alike, kept = min(max(2 * least ** 2 - 1, 0.5), 1 - 1e-9), []
    for i, pivot in enumerate(pivots):
        if (pivots[kept] @ pivot < alike).all():
            kept.append(i)
    return pivots[kept]


def link_ranks(batches, pivots: np.ndarray, ids: np.ndarray, labels: np.ndarray, sample: np.ndarray, least: float):
    """Links of each sampled vector, counted by the place that its nearest pivot has among the other's."""
    nearest = (sample @ pivots.T).argmax(1)
    counts = np.zeros((len(sample), len(pivots)), int)
    for batch in batches:
        names, kinds, vectors = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        fitting = np.flatnonzero([len(v) == pivots.shape[1] for v in vectors])
        for low in range(0, len(fitting), 1_000):
            rows = fitting[low:low + 1_000]
            units = np.stack(vectors[rows])
            units = units / np.abs(units).max(axis=1, keepdims=True)
            units /= np.sqrt(np.einsum("ij,ij->i", units, units))[:, None]
            row, query = np.nonzero((units @ sample.T >= least) & (kinds[rows, None] == labels) & (names[rows, None] != ids))
            linked, row = np.unique(row, return_inverse=True)
            ranks = np.argsort(np.argsort(-(units[linked] @ pivots.T), axis=1), axis=1)
            np.add.at(counts, (query, ranks[row, nearest[query]]), 1)
    query, rank = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(rank, pa.int64()),
                                      pa.array(counts[query, rank], pa.int64())], names=["query", "rank", "links"])


def shards_needed(ranks: pa.Table) -> int:
    """In how many shards vectors must be, so that ``COVERED`` of all links, and of a vector's on average, are met."""
    if not len(ranks):
        return OVERLAP
    query, rank, links = (ranks[c].to_numpy() for c in ("query", "rank", "links"))
    counts = np.zeros((query.max() + 1, rank.max() + 1))
    np.add.at(counts, (query, rank), links)
    counts = counts[counts.any(axis=1)]
    met = np.minimum(counts.sum(0).cumsum() / counts.sum(), (counts / counts.sum(1, keepdims=True)).mean(0).cumsum())
    return max(OVERLAP, int((met < COVERED).sum()) + 1)


def in_shards(batches, pivots: np.ndarray, overlap: int):
    """Unit vectors with the numbers of their nearest pivots; vectors that link with nothing are left out."""
    for batch in batches:
        ids, labels, units, near = [], [], [], []
        for key, label, vector in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            values = np.array(vector, float) if vector is not None else np.zeros(0)
            size = np.abs(values).max(initial=0)
            if size > 0 and np.isfinite(size):
                unit = values / size
                unit /= np.sqrt(unit @ unit)
                closest = np.argsort(-(pivots @ unit))[:overlap] if len(unit) == pivots.shape[1] else [-1]
                ids.append(key)
                labels.append(label)
                units.append(unit)
                near.append([int(p) for p in closest])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(units, pa.list_(pa.float64())),
             pa.array(near, pa.list_(pa.int32()))], names=["id", "label", "vector", "near"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           folder: str | None = None) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``least``, one row for each vector.

    Returns ``id_col``, ``n_links`` (vectors it is linked with), ``component_id`` (the smallest
    id that links lead to) and ``kept`` (whether that is its own). Vectors that are null,
    zero, or hold a null or a value that is not finite link with nothing, nor do those without
    a label or of different lengths. Ids should be unique; an empty table stays empty.

    Every link reported is real; the search may miss a few (shards are made to hold 0.995 of
    the links of sampled vectors, and each holds itself to a recall of 0.98). Shards with more than 4,000 vectors are cut into blocks, and every block
    of searches meets every block of vectors, so a crowded one is spread over many tasks.
    """
    spark = vectors.sparkSession
    folder = folder or run_dir(spark, "vector_graph")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("label is not null and exists(vector, x -> x != 0)"
                        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    count = usable.count()
    wanted = min(MOST_PIVOTS, count // PER_PIVOT + 1)
    drawn = usable.orderBy(F.xxhash64("id"), "id").limit(wanted + SAMPLED).toArrow()
    vectors = [np.array(v) for v in drawn["vector"].to_pylist()]
    fitting = np.array([i for i, v in enumerate(vectors) if len(v) == len(vectors[0])], int)
    drawn_units = [vectors[i] / np.abs(vectors[i]).max() for i in fitting]
    drawn_units = np.stack([v / np.sqrt(v @ v) for v in drawn_units]) if drawn_units else np.zeros((0, 0))
    pivots, overlap = apart(drawn_units[fitting < wanted], least), OVERLAP
    if len(pivots) > OVERLAP:
        sampled = fitting >= wanted
        ids, labels = (drawn[c].to_numpy()[fitting[sampled]] for c in ("id", "label"))
        overlap = shards_needed(usable.mapInArrow(
            partial(link_ranks, pivots=pivots, ids=ids, labels=labels, sample=drawn_units[sampled], least=least),
            "query long, rank long, links long").groupBy("query", "rank").agg(F.sum("links").alias("links")).toArrow())

    units = stage(usable.mapInArrow(partial(in_shards, pivots=pivots, overlap=overlap),
                                    "id long, label long, vector array<double>, near array<int>"),
                  f"{folder}/units")
    members = units.select("id", "label", F.size("vector").alias("size"), "vector", F.posexplode("near").alias("nth", "shard"))
    shard = ["label", "size", "shard"]
    blocks = members.groupBy(*shard).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, shard)
    own, all_blocks = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.explode(F.expr("sequence(0, blocks - 1)"))
    points = members.select(*shard, all_blocks.alias("asking"), own.alias("held"), "id", "vector",
                            F.lit(False).alias("query"))
    asked = members.where("nth = 0").select(*shard, own.alias("asking"), all_blocks.alias("held"), "id", "vector",
                                            F.lit(True).alias("query"))

    def links_of(table: pa.Table) -> pa.Table:
        return shard_links(table, least)

    found = stage(points.union(asked).groupBy(*shard, "asking", "held").applyInArrow(
        links_of, "id long, other long, links long"), f"{folder}/links")

    links = found.where("other is null").groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("other is not null").select("id", "other"))
    component = F.coalesce("component", "id")
    return rows.select("id").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"))
