"""Mix overlapping sources to target weights by min-cost flow."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

#: Ranges of the random order in which a pattern's documents are summed before the one that matters is read row by row.
BINS = 4096


def capped_shares(total: float, sizes: dict, weights: dict, most: int) -> dict:
    """Share ``total`` by weight, with no share above ``most`` times its own size.

    What the limit cuts off goes to the others by weight until none is above.
    """
    shares, sharing, rest = {}, set(sizes), float(total)
    while sharing:
        unit = rest / sum(weights[s] for s in sharing)
        full = {s for s in sharing if unit * weights[s] > most * sizes[s]}
        if not full:
            return shares | {s: unit * weights[s] for s in sharing}
        shares |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(shares[s] for s in full)
        sharing -= full
    return shares


class Network:
    """Directed graph with integer capacities and costs."""

    def __init__(self):
        self.arcs: list[list] = []  # target, room, cost; the next arc leads back
        self.out: dict = {}

    def add(self, start, end, room: int, cost: int = 0) -> int:
        self.out.setdefault(start, []).append(len(self.arcs))
        self.out.setdefault(end, []).append(len(self.arcs) + 1)
        self.arcs += [[end, room, cost], [start, 0, -cost]]
        return len(self.arcs) - 2

    def fill(self, start, end) -> None:
        """Send as much as fits at the lowest cost, along one cheapest path after another."""
        while path := self._cheapest(start, end):
            amount = min(self.arcs[a][1] for a in path)
            for arc in path:
                self.arcs[arc][1] -= amount
                self.arcs[arc ^ 1][1] += amount

    def _cheapest(self, start, end) -> list[int]:
        costs, by, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for arc in self.out.get(node, []):
                target, room, cost = self.arcs[arc]
                if room and costs[node] + cost < costs.get(target, float("inf")):
                    costs[target], by[target] = costs[node] + cost, arc
                    if target not in queued:
                        queue.append(target)
                        queued.add(target)
        path = []
        while end in by and end != start:
            path.append(by[end])
            end = self.arcs[by[end] ^ 1][0]
        return path


def route(patterns: dict[tuple, int], targets: dict, most: int) -> dict[tuple, int]:
    """Words to take from the documents of each membership pattern so that sources reach their targets.

    Taking a pattern's words a second time costs 1, a third time 2, and so on,
    so nothing is repeated while unused words would do.
    """
    net = Network()
    first = {p: [net.add("all", ("pattern", p), size, cost) for cost in range(most)] for p, size in patterns.items()}
    for p, size in patterns.items():
        for source in set(p):
            net.add(("pattern", p), ("source", source), size * most)
    for source, target in targets.items():
        net.add(("source", source), "mix", int(target))
    net.fill("all", "mix")
    return {p: sum(net.arcs[arc ^ 1][1] for arc in arcs) for p, arcs in first.items()}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _cutoffs(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each pattern's random order reaches the words still wanted, and what is left to take there.

    Sums over ``BINS`` ranges of the order find the range that matters. Only
    its documents are then summed one by one.
    """
    bins = sizes.groupBy("pattern", "bin").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("bin"))
    edge = bins.withColumn("upto", upto).join(F.broadcast(wanted), F.expr("pattern <=> p")).where("upto - size <= part and part < upto")
    edge = edge.select(F.col("pattern").alias("p"), F.col("bin").alias("edge"), (F.col("part") - F.col("upto") + F.col("size")).alias("left"))
    inside = sizes.join(F.broadcast(edge), F.expr("pattern <=> p and bin = edge"))
    ties = inside.groupBy("pattern", "left", "place").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("pattern").orderBy("place")) - F.col("size")
    return ties.withColumn("before", before).where("before <= left and left < before + size").select(
        "pattern", "place", (F.col("left") - F.col("before")).alias("left"), "size"
    )


def mix_sources(
    docs: DataFrame, memberships: Column, weights: list[int], most: int = 3, id: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """Choose how many words of each document a mix takes so that sources get their shares.

    ``memberships`` is the array of sources that a document belongs to. Sources
    in code point order, null last, weigh ``weights``, repeating. Together they
    share the words of all documents by weight; a source's target stops at
    ``most`` times its own words, and the excess goes to the others.

    Returns the columns of ``docs`` with ``mix``: ``size`` (words of the
    document), ``source_size`` and ``target`` (of its sources, summed) and
    ``taken``, repeats counted. Within a membership pattern, all documents are
    taken equally often, and a seeded random choice once more. The last one
    chosen is taken in part, so that targets are met to the word. Rows with the
    same id share that place. Null and empty texts have size 0, and a null or
    empty array is a source of its own, null. An existing column ``mix`` is
    replaced.

    The driver holds a row for each pattern of memberships, not for documents.
    """
    spark = docs.sparkSession
    pattern = F.array_sort(F.array_distinct(F.when(F.size(memberships) > 0, memberships).otherwise(F.array(F.lit(None).cast("string")))))
    place = F.xxhash64(F.col(id), F.lit(seed))
    sizes = stored(docs.select(pattern.alias("pattern"), place.alias("place"), (F.shiftrightunsigned(place, 52) % BINS).alias("bin"), word_count(F.col(text)).alias("size")))
    patterns = {tuple(r.pattern): r["size"] for r in sizes.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    sources = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s))
    source_sizes = {s: sum(size for p, size in patterns.items() if s in p) for s in sources}
    total = sum(patterns.values())
    targets = capped_shares(total, source_sizes, {s: weights[i % len(weights)] for i, s in enumerate(sources)}, most)
    flow = route(patterns, targets, most)
    rows = [
        (list(p), flow[p] // size if size else 0, flow[p] % size if size else 0, sum(source_sizes[s] for s in p), float(sum(targets[s] for s in p)))
        for p, size in patterns.items()
    ]
    plan = spark.createDataFrame(rows, "p array<string>, times bigint, part bigint, source_size bigint, target double")
    cut = {tuple(r.pattern): (r.place, r.left, r["size"]) for r in _cutoffs(sizes, plan.select("p", "part")).collect()}
    chosen = [(*row, *cut.get(tuple(row[0]), (None, 0, 1))) for row in rows]
    plan = spark.createDataFrame(chosen, "p array<string>, times bigint, part bigint, source_size bigint, target double, edge bigint, left bigint, tied bigint")
    ahead = F.struct(F.shiftrightunsigned("place", 52), "place") < F.struct(F.shiftrightunsigned("edge", 52), F.col("edge"))
    once = F.when(ahead, F.col("words")).when(F.col("place") == F.col("edge"), F.floor(F.col("words") * F.col("left") / F.col("tied"))).otherwise(0)
    mix = F.struct(F.col("words").alias("size"), "source_size", "target", (F.col("words") * F.col("times") + once).alias("taken"))
    # The documents' own columns stay in a struct, so that none clashes with the plan's.
    sized = docs.select(F.struct(*docs.drop("mix").columns).alias("doc"), word_count(F.col(text)).alias("words"), pattern.alias("pattern"), place.alias("place"))
    return sized.join(F.broadcast(plan), F.col("pattern") == F.col("p")).select("doc.*", mix.alias("mix"))
