"""A Merkle manifest of a table: one digest for all rows, and proofs that a row belongs to it.

Every row is a leaf. Leaves form one tree per group (say, per source), and the groups' roots form a top
tree, whose root stands for the whole table. In every tree, each run of WIDTH neighbours has one parent.

Rows are proved in blocks of BLOCK neighbouring places. A block's rows share most of their siblings,
or can work them out from each other; so the block first lists the fewest nodes that it lacks, fetches each
once, computes the shared nodes in between, and then writes out every row's own proof.

A node is named by `tree` (the group's number in the order of groups, or TOP), `level` (0: leaves) and `place`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm.tables import read, written

WIDTH = 16
BLOCK_LEVELS = 3
BLOCK = WIDTH**BLOCK_LEVELS
TOP = -1
#: How many blocks may ask for the same copy of a node.
ASKERS = 4096


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def joined_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values, each as its length in bytes, a colon and the value, or `-` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


@dataclass
class Manifest:
    """`leaves`: each given row as `row`, its digest `leaf`, `tree`, `place`, `size` (of the tree) and `trees` (their number).
    `nodes`: every node above the leaves, and the top tree's leaves. `root`: None without rows."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def _placed(rows: DataFrame) -> DataFrame:
    """`rows` with their group's number (`tree`), their place in it, its `size` and the number of `trees`.
    Ranges
    run over all groups, so that a large group spreads over many tasks; only counts per range and group
    are then added up."""
    ranges = rows.repartitionByRange("group", "order", "leaf").sortWithinPartitions("group", "order", "leaf")
    ranges = written(ranges.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ranges = ranges.withColumn("range", F.shiftright("at", 33))
    runs = ranges.groupBy("range", "group").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    of_group = Window.partitionBy("group")
    before = F.sum("n").over(of_group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    runs = written(runs.select(
        F.col("range").alias("r"), F.col("group").alias("g"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(of_group).alias("size"), F.min("range").over(of_group).alias("opens"),
    ), "runs")
    # Groups are numbered where they open; there is one row for each range in the only window over all.
    opening = runs.filter("r = opens").select("r", "g", F.row_number().over(Window.partitionBy("r").orderBy("g")).alias("nth"))
    earlier = opening.groupBy("r").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(0))
    earlier = earlier.select(
        F.col("r").alias("o"), (F.sum("n").over(everything.orderBy("r")) - F.col("n")).alias("earlier"), F.sum("n").over(everything).alias("trees")
    )
    numbers = opening.join(earlier, F.col("r") == F.col("o")).select(
        F.col("g").alias("g2"), (F.col("earlier") + F.col("nth") - 1).cast("long").alias("tree"), "trees"
    )
    runs = runs.join(numbers, F.col("g").eqNullSafe(F.col("g2"))).drop("g2", "opens")
    found = ranges.join(runs, (F.col("range") == F.col("r")) & F.col("group").eqNullSafe(F.col("g")))
    return found.select("row", "leaf", "tree", (F.col("at") + F.col("shift")).alias("place"), "size", "trees")


def _parents(level: DataFrame) -> DataFrame:
    """The next level of trees that have several nodes at this one."""
    run = F.array_sort(F.collect_list(F.struct("place", "digest")))
    parents = level.filter("size > 1").groupBy("tree", F.floor(F.col("place") / WIDTH).alias("up"), "size").agg(run.alias("run"))
    return parents.select(
        "tree", F.col("up").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"), digest(F.array_join("run.digest", "")).alias("digest")
    )


def _grow(leaves: DataFrame, size: int) -> list[DataFrame]:
    """All levels above `leaves`, of which the largest tree has `size`, each written once."""
    levels = [leaves]
    while size > 1:
        levels.append(written(_parents(levels[-1]), "nodes"))
        size = -(-size // WIDTH)
    return levels[1:]


def build(rows: DataFrame, group: str, order: list[str]) -> Manifest:
    """The manifest of `rows`, whose column `leaf` holds their digests (see `row_digest`). Leaves stand in
    order of `order`; equal ones are put in order of their digests. Null is a group of its own, the
    first. Repeated rows are leaves of their own, and a table without rows has no root."""
    named_rows = rows.select(F.struct("*").alias("row"), "leaf", F.col(group).alias("group"), F.struct(*order).alias("order"))
    leaves = written(_placed(named_rows), "leaves")
    largest, trees = leaves.agg(F.max("size"), F.max("trees")).first()
    plain = leaves.select("tree", "place", "size", F.col("leaf").alias("digest"))
    named = ["tree", "level", "place", "digest"]
    inner = [plain, *_grow(plain, largest or 0)]
    tops = None
    for level in inner:
        ends = level.filter("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees or 0).cast("long").alias("size"), "digest")
        tops = ends if tops is None else tops.unionByName(ends)
    tops = written(tops, "group-roots")
    upper = [tops, *_grow(tops, trees or 0)]
    nodes = upper[0].withColumn("level", F.lit(0)).select(named)
    for levels in (inner, upper):
        for i, level in enumerate(levels[1:], 1):
            nodes = nodes.unionByName(level.withColumn("level", F.lit(i)).select(named))
    root = upper[-1].select("digest").first()
    return Manifest(leaves, nodes, root and root[0])


# ----------------------------------------------------------------------------------- proofs


def missing(places: list[int], size: int) -> list[tuple[int, int]]:
    """The fewest nodes, as (level, place), that proofs of the leaves at `places` need besides these
    leaves, in a tree of `size` leaves: siblings on the way up that are on nobody's way."""
    out, level, known = [], 0, set(places)
    while size > 1:
        up = {p // WIDTH for p in known}
        out += [(level, p) for u in sorted(up) for p in range(u * WIDTH, min(size, (u + 1) * WIDTH)) if p not in known]
        level, size, known = level + 1, -(-size // WIDTH), up
    return out


class Branch:
    """The known part of a tree: leaves and fetched nodes, and all that follows from them."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int):
        self.runs: list[dict[int, str]] = []
        known, level = leaves, 0
        while size > 1:
            runs = {}
            for up in {p // WIDTH for p in known}:
                run = range(up * WIDTH, min(size, (up + 1) * WIDTH))
                runs[up] = "".join([known[p] if p in known else fetched[level, p] for p in run])
            self.runs.append(runs)
            known, level, size = {up: joined_hash(run) for up, run in runs.items()}, level + 1, -(-size // WIDTH)
        self.root = next(iter(known.values()))
        self._above: dict[tuple[int, int], str] = {}

    def siblings(self, place: int, level: int = 0) -> str:
        """The digests next to the way from a node to the root, level by level from left to right."""
        if level == len(self.runs):
            return ""
        up, at = place // WIDTH, place % WIDTH * 64
        if (level + 1, up) not in self._above:
            self._above[level + 1, up] = self.siblings(up, level + 1)
        run = self.runs[level][up]
        return run[:at] + run[at + 64 :] + self._above[level + 1, up]

    def fold(self, leaf: str, place: int) -> str:
        """The root that follows from `leaf` at `place` and its siblings."""
        for runs in self.runs:
            up, at = place // WIDTH, place % WIDTH * 64
            run = runs[up]
            leaf, place = joined_hash(run[:at] + leaf + run[at + 64 :]), up
        return leaf


def _copies(level: str, span: int) -> Column:
    """Among how many copies of a node at `level` its askers are dealt. Each asker stands for a subtree of
    `span` levels, which bounds how many there are below the node's parent."""
    return F.ceil(F.pow(F.lit(float(WIDTH)), F.greatest(F.col(level) + 1 - span, F.lit(0))) / ASKERS)


def _fetch(askers: DataFrame, nodes: DataFrame, span: int) -> DataFrame:
    """The missing nodes of each asker, one row with its `id`, `tree`, `size` and the leaves' `places`, as
    one list, `fetched`. The few nodes near a root are wanted by very many: they are laid out in copies."""
    lacking = F.udf(lambda places, size: missing(places, size), "array<struct<level:int,place:bigint>>")
    asked = askers.select("id", "tree", F.explode(lacking("places", "size")).alias("node")).select("id", "tree", "node.*")
    asked = asked.withColumn("copy", F.pmod("id", _copies("level", span)))
    laid = nodes.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), _copies("level", span) - 1)))
    lists = asked.join(laid, ["tree", "level", "place", "copy"]).groupBy("tree", "id").agg(
        F.collect_list(F.struct("level", "place", "digest")).alias("fetched")
    )
    return askers.select("tree", "id", "size").join(lists, ["tree", "id"], "left")


def prove(manifest: Manifest, rows: DataFrame | None = None, shown: str = "leaf") -> DataFrame:
    """Proofs of the leaves in `rows`, some of the manifest's, by default all: the rows that the manifest
    was built from with `subroot`, `root` (in place of columns of these names), `proof_sha256` (digest of the siblings from the leaf to the root, each level from left to
    right), `folded_root`, which follows from the digest in column `shown` and the leaf's siblings,
    and `verified`, whether that is the manifest's root."""
    nodes, leaves = manifest.nodes, manifest.leaves
    if rows is None:
        rows = leaves
    else:
        nodes = nodes.unionByName(leaves.select("tree", F.lit(0).alias("level"), "place", F.col("leaf").alias("digest")))
    rows = rows.select("row", "leaf", F.col(shown).alias("shown"), "tree", "place", "size", "trees", F.floor(F.col("place") / BLOCK).alias("id"))
    blocks = rows.groupBy("tree", "id", "size").agg(F.collect_set("place").alias("places"))
    blocks = _fetch(blocks, nodes.filter(F.col("tree") != TOP), BLOCK_LEVELS)

    # From a group's root on, the way is the same for all its blocks. It is fetched once for each group.
    groups = leaves.filter("place = 0").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("id"), F.col("trees").alias("size"), F.array("tree").alias("places")
    )
    ways = _fetch(groups, nodes.filter(F.col("tree") == TOP), 0).select(F.col("id").alias("tree"), F.col("fetched").alias("above"))
    sizes = leaves.filter("place = 0").select("tree", F.sequence(F.lit(0).cast("long"), F.floor(F.col("size") / (BLOCK * ASKERS))).alias("copies"))
    ways = ways.join(sizes, "tree").select("tree", F.explode("copies").alias("copy"), "above")
    dealt = F.pmod("id", F.floor(F.col("size") / (BLOCK * ASKERS)) + 1)
    blocks = blocks.withColumn("copy", dealt).join(ways, ["tree", "copy"]).select("tree", "id", "fetched", "above")
    blocks = written(blocks, "missing-nodes")

    root = manifest.root

    def proofs(part: pa.Table, block: pa.Table) -> pa.Table:
        if not len(part):
            return pa.table({n: pa.array([], t) for n, t in types.items()})
        tree, size, trees = (part[c][0].as_py() for c in ("tree", "size", "trees"))
        fetched, above = ({(x["level"], x["place"]): x["digest"] for x in block[c][0].as_py() or ()} for c in ("fetched", "above"))
        places = part["place"].to_pylist()
        inner = Branch(dict(zip(places, part["leaf"].to_pylist(), strict=True)), fetched, size)
        outer = Branch({tree: inner.root}, above, trees)
        rest = outer.siblings(tree)
        digests = [joined_hash(inner.siblings(p) + rest) for p in places]
        folded = [outer.fold(inner.fold(x, p), tree) for x, p in zip(part["shown"].to_pylist(), places, strict=True)]
        n = len(places)
        found = [[inner.root] * n, [root] * n, digests, folded, [x == root for x in folded]]
        return pa.table([part["row"], *map(pa.array, found)], names=list(types))

    proved = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema = StructType([rows.schema["row"], *StructType.fromDDL(proved).fields])
    types = {f.name: f.type for f in to_arrow_schema(schema)}
    done = rows.groupBy("tree", "id").cogroup(blocks.groupBy("tree", "id")).applyInArrow(proofs, schema)
    given = [f.name for f in rows.schema["row"].dataType if f.name not in schema.names]
    return done.select(*[F.col("row")[name].alias(name) for name in given], *schema.names[1:])


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document, by source, and whether the document as it is shown passes it. Every
    fifth document, by a hash of its id, is shown with its text in lower case, which a proof must tell."""
    docs = read(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = row_digest(*fields[:-1], F.translate("text", upper, upper.lower()))
    leaf = row_digest(*fields)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changed, lowered).alias("changed"))
    rows = written(rows.withColumn("shown", F.coalesce("changed", "leaf")).drop("changed"), "row-digests")
    proved = prove(build(rows, "source", ["doc_id"]), shown="row.shown")
    return proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
