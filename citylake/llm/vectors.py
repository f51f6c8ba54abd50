"""Near-duplicate vectors by range searches in pruned neighbour graphs.

Vectors fall into overlapping clusters. Each cluster gives every vector a short list
of neighbours, pruned so that some neighbour always lies nearer to any other vector
of its surroundings; the lists of all clusters are united. A search enters a cluster
at its medoids and at the vector itself, walks towards it and then widens over all
that lies in range. An audit on sampled vectors measures which share of the links
was found, and a search that found too few is repeated with more effort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.common import durable
from citylake.llm.components import connected_components

COSINE = 0.98
#: Vectors for each cluster centre, and the most centres, which are all that the driver holds.
SHARD = 1500
MAX_CENTRES = 4096
#: Clusters whose graph holds a vector, and the most vectors and queries of one task, about.
OVERLAP = 2
MEMBERS, QUERIES = 4000, 8000
#: Nearest vectors considered as neighbours, those kept, and how much nearer a kept one must be to make another needless.
CANDIDATES, DEGREE, SLACK = 64, 24, 1.2
#: Searches in turn: how far beyond the border of its cluster a vector still searches, as a
#: share of the longest distance of a link, and how many of the nearest vectors it visits.
#: The last one leaves no link out: it compares with all vectors of the clusters in reach.
SEARCHES = ((0.25, 8), (0.5, 64), (1.0, None))
#: Share of links that a search must find among sampled vectors, and their number.
RECALL, AUDITED = 0.95, 300
#: Cosines that a task holds at a time.
BLOCK = 1 << 20


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _clustered(points: DataFrame, total: int, margin: float) -> DataFrame:
    """Each point in the clusters that hold it (``member``) and in those that it searches (``asks``).

    Its nearest centre is its ``home``. A point searches the clusters whose border with
    its home, the plane halfway between both centres, is within ``margin``.
    """
    rate = min(1 / SHARD, MAX_CENTRES / max(total, 1))
    draw = F.pmod(F.xxhash64(F.lit("centre"), "node"), F.lit(1_000_000)) / 1_000_000
    sampled = points.where(draw < rate).select("part", "vector").toPandas()
    centres = {part: _unit(rows["vector"]) for part, rows in sampled.groupby("part")}

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        apart = {}
        for batch in batches:
            for part, rows in batch.groupby("part"):
                if part not in centres:
                    yield rows.assign(shard=0, home=True, member=True, asks=True)
                    continue
                middle = centres[part]
                if part not in apart:
                    apart[part] = np.sqrt(np.maximum(0, 2 - 2 * (middle @ middle.T))).astype(np.float32)
                for start in range(0, len(rows), 1024):
                    some = rows.iloc[start : start + 1024]
                    cosine = _unit(some["vector"]) @ middle.T
                    home = cosine.argmax(axis=1)
                    asks = cosine.max(axis=1, keepdims=True) - cosine <= margin * apart[part][home] + 1e-6
                    member = np.zeros_like(asks)
                    np.put_along_axis(member, np.argsort(-cosine, axis=1)[:, :OVERLAP], True, axis=1)
                    member[np.arange(len(some)), home] = True
                    row, shard = np.nonzero(asks | member)
                    yield some.iloc[row].assign(shard=shard, home=shard == home[row], member=member[row, shard], asks=asks[row, shard])

    return points.mapInPandas(
        assign, "node long, part long, vector array<float>, copies long, shard int, home boolean, member boolean, asks boolean"
    )


def pruned_neighbours(unit: np.ndarray) -> np.ndarray:
    """Positions of up to ``DEGREE`` neighbours of each vector; lists with fewer are filled up with the vector itself.

    The nearest candidate is kept each time, and all those that lie much nearer to it
    than to the vector are dropped, since a search reaches them through it.
    """
    rows = np.arange(len(unit))
    if len(unit) == 1:
        return rows[:, None]
    cosine = (unit @ unit.T).astype(np.float32)
    np.fill_diagonal(cosine, -np.inf)
    count = min(CANDIDATES, len(unit) - 1)
    near = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(cosine, near, 1), axis=1), 1)
    far = 1 - np.take_along_axis(cosine, near, 1)
    left, kept = np.ones(near.shape, bool), []
    for _ in range(min(DEGREE, count)):
        first = left.argmax(axis=1)
        nearest = near[rows, first]
        kept.append(np.where(left[rows, first], nearest, rows))
        left &= SLACK**2 * (1 - cosine[nearest[:, None], near]) > far
        left[rows, first] = False
    return np.stack(kept, axis=1)


def medoids(unit: np.ndarray) -> np.ndarray:
    """The middle vectors of about as many groups as the square root of the number of vectors."""
    seeds = unit[:: max(1, int(np.sqrt(len(unit))))]
    group = (unit @ seeds.T).argmax(axis=1)
    middle = np.zeros_like(seeds)
    np.add.at(middle, group, unit)
    closeness = np.einsum("ij,ij->i", unit, middle[group])
    order = np.lexsort((-closeness, group))
    return order[np.unique(group[order], return_index=True)[1]]


def range_search(asked: np.ndarray, own: np.ndarray, unit: np.ndarray, near: np.ndarray, entries: np.ndarray, cosine: float, width: int) -> np.ndarray:
    """Cosines of the asked vectors with those that their searches reach; all others are minus infinity.

    ``own`` is each asked vector's position among ``unit``, or -1. A search visits the
    neighbours of the ``width`` nearest vectors so far and of all within twice the
    distance of a link: the way from one vector in range to another never leads
    farther away. One that spreads over much of the cluster is compared with all of it.
    """
    size, count = len(unit), len(asked)
    found, last = np.full((count, size), -np.inf), np.empty(count * size, np.int32)
    seen, best = found.ravel(), np.full((count, width), -np.inf)
    starts = np.column_stack([np.tile(entries, (count, 1)), np.where(own >= 0, own, entries[0])])
    cells = (np.arange(count)[:, None] * size + starts).ravel()
    while True:
        cells = cells[seen[cells] == -np.inf]
        # Of equal cells, the one written last stays.
        last[cells] = np.arange(len(cells))
        cells = cells[last[cells] == np.arange(len(cells))]
        if not len(cells):
            return found
        query, at = np.divmod(cells, size)
        seen[cells] = closeness = np.einsum("ij,ij->i", asked[query], unit[at])
        # Cells are in the order of the queries, so each query's new ones fill a row.
        new = np.bincount(query, minlength=count)
        latest = np.full((count, new.max()), -np.inf)
        latest[query, np.arange(len(query)) - (np.cumsum(new) - new)[query]] = closeness
        best = np.partition(np.hstack([best, latest]), -width, axis=1)[:, -width:]
        # The limit never falls, so what is not visited now never will be.
        visit = closeness >= np.minimum(best[:, 0], 4 * cosine - 3)[query]
        spread = np.bincount(query[visit], minlength=count) > max(2 * width, size // 16)
        found[spread] = asked[spread] @ unit.T
        visit &= ~spread[query]
        cells = (query[visit, None] * size + near[at[visit]]).ravel()


def search_cluster(task: pd.DataFrame, cosine: float, width: int | None) -> pd.DataFrame:
    """Search the members of a cluster for vectors in range of those that ask.

    Returns ``node, others, low`` for each vector with a link: the number of vectors at
    home here that are linked to it, copies included (null if it did not ask), and the
    smallest node that the links found here lead to. Groups are joined on the way, so
    no list of pairs arises. Without a ``width``, all members are compared.
    """
    asks, members = task[task["asks"]], task[~task["asks"]].sort_values("node")
    if asks.empty or members.empty:
        return pd.DataFrame({"node": [], "others": [], "low": []})
    nodes, unit, asked = members["node"].to_numpy(), _unit(members["vector"]), _unit(asks["vector"])
    copies = np.where(members["home"], members["copies"], 0)
    place = np.minimum(np.searchsorted(nodes, asks["node"]), len(nodes) - 1)
    own = np.where(nodes[place] == asks["node"], place, -1)
    if width is not None:
        entries, near = medoids(unit), np.repeat(np.arange(len(nodes))[:, None], members["near"].map(len).max(), axis=1)
        for row, listed in enumerate(members["near"]):
            at = np.minimum(np.searchsorted(nodes, listed), len(nodes) - 1)
            at = at[nodes[at] == listed]
            near[row, : len(at)] = at
    ids = np.union1d(nodes, asks["node"])
    member_ids, asked_ids = np.searchsorted(ids, nodes), np.searchsorted(ids, asks["node"])
    group, others = np.arange(len(ids)), np.full(len(ids), -1)
    step = max(1, BLOCK // len(nodes))
    for start in range(0, len(asked), step):
        some = slice(start, start + step)
        found = asked[some] @ unit.T if width is None else range_search(asked[some], own[some], unit, near, entries, cosine, width)
        linked = found >= cosine
        inside = np.flatnonzero(own[some] >= 0)
        linked[inside, own[some][inside]] = False
        others[asked_ids[some]] = linked @ copies
        for query, row in zip(asked_ids[some], linked):
            groups = group[np.append(member_ids[row], query)]
            if (groups != groups[0]).any():
                joined = np.zeros(len(ids), bool)
                joined[groups] = True
                group[joined[group]] = groups.min()
    result = pd.DataFrame({"node": ids, "others": pd.array(others, "Int64"), "low": ids[group]})
    result.loc[others < 0, "others"] = pd.NA
    return result[(others > 0) | (group != np.arange(len(ids)))]


def neighbour_graph(members: DataFrame) -> DataFrame:
    """``node, near``: the neighbours of each vector in all the clusters that hold it."""

    def build(cluster: pd.DataFrame) -> pd.DataFrame:
        nodes = cluster["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "near": list(nodes[pruned_neighbours(_unit(cluster["vector"]))])})

    lists = members.groupBy("part", "shard", "slice").applyInPandas(build, "node long, near array<long>")
    return lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def vector_links(points: DataFrame, cosine: float = COSINE, reach: float = 1.0, width: int | None = None) -> DataFrame:
    """Links between the points of one part with at least this cosine, as ``node, others, low``.

    ``points`` has ``node, part, vector, copies``. See ``search_cluster`` for the
    columns; a node has one row for each task that links it, and its links are the sum
    of ``others``. Linked vectors are at most ``sqrt(2 - 2 * cosine)`` apart, so with a
    ``reach`` of 1 and no ``width`` none is left out. Cosines are in double precision,
    so no link is below the limit.

    A cluster with many vectors is cut into slices, each with a graph of its own, and its
    queries into blocks. So no task holds a whole dense group, however large it is.
    """
    placed = durable(_clustered(points, points.count(), reach * float(np.sqrt(2 - 2 * cosine))))
    parts = lambda flag, size: F.ceil(F.count_if(flag) / size).cast("int")
    sizes = placed.groupBy("part", "shard").agg(parts("member", MEMBERS).alias("slices"), parts("asks", QUERIES).alias("blocks"))
    rows = placed.join(sizes, ["part", "shard"]).where("slices > 0 and blocks > 0")
    share = lambda of, count: F.pmod(F.xxhash64(F.lit(of), "node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    task = ["part", "shard", "slice", "block"]
    members = rows.where("member").withColumn("slice", share("slice", "slices"))
    near = F.lit(None).cast("array<long>").alias("near")
    if width is not None:
        members, near = members.join(neighbour_graph(members), "node"), "near"
    held = members.withColumn("block", every("blocks")).select(*task, "node", "vector", "copies", "home", near, F.lit(False).alias("asks"))
    asking = rows.where("asks").withColumn("block", share("block", "blocks")).withColumn("slice", every("slices"))
    tasks = held.unionByName(asking.select(*task, "node", "vector", "copies", "home", "asks"), allowMissingColumns=True)
    search = lambda rows: search_cluster(rows, cosine, width)
    return tasks.groupBy(*task).applyInPandas(search, "node long, others long, low long")


def link_counts(links: DataFrame) -> DataFrame:
    """``node, others``: the number of vectors linked to each, copies included."""
    return links.where("others is not null").groupBy("node").agg(F.sum("others").alias("others"))


def audited_recall(points: DataFrame, links: DataFrame, cosine: float = COSINE, sample: int = AUDITED) -> float:
    """Share of the links of sampled points that ``links`` counts, against all points.

    The smaller of two shares: that of all these links, which large groups
    dominate, and the mean over the points that have any.
    """
    chosen = points.orderBy(F.xxhash64(F.lit("audit"), "node")).limit(sample).toPandas()
    queries = {part: (rows["node"].to_numpy(), _unit(rows["vector"])) for part, rows in chosen.groupby("part")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, rows in batch.groupby("part"):
                if part in queries:
                    nodes, unit = queries[part]
                    near = (unit @ _unit(rows["vector"]).T >= cosine) & (nodes[:, None] != rows["node"].to_numpy())
                    yield pd.DataFrame({"node": nodes, "there": near @ rows["copies"].to_numpy()})

    true = points.mapInPandas(compare, "node long, there long").groupBy("node").agg(F.sum("there").alias("there")).where("there > 0")
    found = link_counts(links)
    share = F.coalesce("others", F.lit(0))
    hits = true.join(found, "node", "left").agg(F.sum(share) / F.sum("there"), F.avg(share / F.col("there"))).first()
    return 1.0 if hits[0] is None else min(hits)


def near_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
) -> DataFrame:
    """Links and groups of vectors with equal labels and at least this cosine.

    Returns ``vec_id, n_links, component_id, kept`` for each input row: the number of
    other vectors linked directly, the smallest id reachable by links, and whether
    that is the row's own. Rows without label, and vectors that are null, empty,
    zero or hold null or non-finite numbers, link with nothing; vectors of
    different lengths don't either. Equal vectors are searched for once.

    A search that finds too few of the links of sampled vectors is repeated with more
    effort, the last time by comparisons that leave no link out.
    """
    vector = F.col(vector_col)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(label_col).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    rows = table.select(
        F.col(id_col).alias("vec_id"),
        F.when(usable, F.xxhash64(F.col(label_col), F.size(vector))).alias("part"),
        vector.cast("array<float>").alias("vector"),
    ).withColumn("same", F.when(F.col("part").isNotNull(), F.xxhash64("part", "vector")))
    groups = durable(
        rows.where("same is not null and vec_id is not null").groupBy("part", "vector", "same")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    points = groups.select("node", "part", "vector", "copies")
    for reach, width in SEARCHES:
        links = durable(vector_links(points, cosine, reach, width))
        if width is None or audited_recall(points, links, cosine) >= RECALL:
            break
    counts = link_counts(links)
    components = connected_components(links.select("node", "low"))
    named = (
        groups.join(counts, "node", "left").join(components, "node", "left")
        .select(
            F.col("same").alias("point"),
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    alone = F.col("vec_id").isNull() | F.col("links").isNull()
    component = F.when(alone, F.col("vec_id")).otherwise(F.col("component"))
    return rows.join(named, F.col("same") == F.col("point"), "left").select(
        "vec_id",
        F.when(alone, 0).otherwise(F.col("links")).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
