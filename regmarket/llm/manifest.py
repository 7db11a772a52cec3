"""A tamper-evident manifest of a table: a hash tree over its rows, and the check of rows against it.

Every row is a leaf, the SHA-256 of its columns. The leaves of each group, in the
order of their key, are hashed in pairs level by level up to one subroot, and the
subroots of all groups likewise up to the root. Whoever knows the root can tell
for any row whether it is unchanged, from the row and the siblings on its way up.

The tree is stored as one table of nodes. A node row holds its siblings over the
next ``STEP_LEVELS`` levels and a link to the node it reaches there, so that the
table stays as long as the data and a way up is a few rows even for billions of
leaves. A recursive query then climbs from all leaves at once: each round joins
the next node row, folds its siblings into the row's hash and appends them to
the proof. Beyond the leaves there is one node row per ``2 ** STEP_LEVELS`` rows.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regmarket.llm.texts import stored
from regmarket.operators.ordering import number_rows

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEP_LEVELS = 10
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_NODE = "struct<step:int,tree:bigint,place:bigint>"
_PATH = pa.list_(pa.struct([("left", pa.bool_()), ("hash", pa.binary())]))
_CLIMB = """
WITH RECURSIVE climb(key, leaf, tree, node, folded, proof) AS (
  SELECT key, leaf, tree, parent, {fold_leaf}, {prove_leaf} FROM {{leaves}}
  UNION ALL
  SELECT climb.key, climb.leaf, climb.tree, nodes.parent, {fold_node}, {prove_node}
  FROM climb JOIN {{nodes}} AS nodes ON climb.node = nodes.node)
SELECT key, leaf, tree, lower(hex(folded)) AS folded, sha2(lower(hex(proof)), 256) AS proof_sha256 FROM climb WHERE node IS NULL"""


def row_hash(columns: tuple[str, ...] = COLUMNS) -> Column:
    """The SHA-256 of a row: each column as its length in bytes, a colon and its text, ``-`` for NULL."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                                     for text in texts]), 256))


def build_manifest(rows: DataFrame, key: str = "doc_id", group: str = "lang",
                   columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """The hash tree over ``rows`` as a table of nodes, to be written and kept.

    One row per node: ``step`` (0 for leaves), ``tree`` (a group's number, 0
    above the subroots), ``place``, ``hash``, ``path`` (the siblings up to the
    next step; ``left`` says on which side, the hash is NULL where a node has
    none), ``parent`` (the node reached) and, for leaves, their ``key``. The
    root has neither path nor parent. A NULL group is a group, the first one.
    Rows that share a key lie in the order of their hashes. A table without
    rows has no nodes.
    """
    leaves = number_rows(rows.select(F.col(key).alias("key"), F.col(group).alias("of"), row_hash(columns).alias("hash")),
                         [F.col("of").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("hash")], "number")
    trees = number_rows(leaves.groupBy("of").agg(F.count("*").alias("size"), F.min("number").alias("first")),
                        [F.col("of").asc_nulls_first()], "tree")
    count, largest = trees.agg(F.count("*"), F.max("size")).first()
    level = (leaves.join(trees.withColumnRenamed("of", "tree_of"), F.col("of").eqNullSafe(F.col("tree_of")))
             .select("tree", (F.col("number") - F.col("first")).alias("place"), "size", "hash", "key"))
    below, above = _steps(largest or 0), _steps(count)
    steps = []
    for step in range(below + above if count else 0):
        joins = step == below - 1
        if step == below:
            level = level.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"),
                                 F.lit(count).cast("long").alias("size"), "hash", "key")
        blocks = stored(_blocks(level), f"manifest-{step}")
        up = F.struct(F.lit(step + 1), F.lit(0), F.col("tree") - 1) if joins else F.struct(F.lit(step + 1), "tree", "block")
        steps.append(blocks.select("tree", up.cast(_NODE).alias("parent"), F.explode(F.arrays_zip("nodes", "up.paths")).alias("one"))
                     .select(F.lit(step).alias("step"), "tree", "one.nodes.*", F.col("one.paths").alias("path"),
                             F.when(F.lit(step + 1 < below + above), F.col("parent")).alias("parent")))
        level = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / 2 ** STEP_LEVELS).alias("size"),
                              F.col("up.top").alias("hash"), F.lit(None).cast(rows.schema[key].dataType).alias("key"))
    nodes = level.where("false").select(F.lit(0).alias("step"), "tree", "place", "hash", "key") if not steps else level.select(
        F.lit(len(steps)).alias("step"), "tree", "place", "hash", "key")
    for one in steps:
        nodes = nodes.unionByName(one, allowMissingColumns=True)
    if not steps:
        nodes = nodes.withColumns({"path": F.lit(None).cast("array<struct<left:boolean,hash:binary>>"),
                                   "parent": F.lit(None).cast(_NODE)})
    return nodes


def check_rows(manifest: DataFrame, rows: DataFrame, key: str = "doc_id",
               columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """``rows`` as they are now against a manifest from :func:`build_manifest`.

    One row per leaf: ``key``; ``leaf``, ``subroot``, ``root`` and
    ``proof_sha256`` (the hash of all siblings on the way up) as the manifest
    has them; ``folded_root``, the root that follows from the row as it is now;
    and ``verified``, whether that is the manifest's. A row of the manifest that
    is gone has no ``folded_root``; one that is new has only its key. Neither is
    verified. Rows that share a key are paired in the order of their hashes.
    """
    spark = rows.sparkSession
    top = manifest.where("path IS NULL").select("hash").first()
    copies = F.row_number().over(Window.partitionBy("key").orderBy("hash"))
    now = stored(rows.select(F.col(key).alias("now_key"), row_hash(columns).alias("hash")), "row-hashes")
    now = (now.withColumn("copy", F.row_number().over(Window.partitionBy("now_key").orderBy("hash")))
           .select("now_key", F.col("copy").alias("now_copy"), F.col("hash").alias("start")))
    leaves = manifest.where("step = 0 AND path IS NOT NULL").withColumn("copy", copies)
    same = F.col("key").eqNullSafe(F.col("now_key")) & (F.col("copy") == F.col("now_copy"))
    paired = leaves.join(now, same, "left").select("key", F.col("hash").alias("leaf"), "tree", "path", "parent", "start")
    nodes = (manifest.where("step > 0 AND path IS NOT NULL")
             .select(F.struct("step", "tree", "place").cast(_NODE).alias("node"), "path", "parent"))
    climb = _CLIMB.format(
        fold_leaf=_folded("path", "start"), prove_leaf=_proof("path", "X''"),
        fold_node=_folded("nodes.path", "climb.folded"), prove_node=_proof("nodes.path", "climb.proof"))
    with _any_number_of_rows(spark):
        climbed = stored(spark.sql(climb, leaves=paired, nodes=nodes), "climbed")
    first_above = manifest.where("tree = 0").agg(F.min("step")).first()[0]
    subroots = manifest.where((F.col("tree") == 0) & (F.col("step") == first_above) & F.col("path").isNotNull()).select(
        (F.col("place") + 1).alias("tree"), _text("hash").alias("subroot"))
    root = F.lit(top.hash.hex() if top else None).cast("string")
    known = climbed.join(subroots, "tree").select(
        "key", _text("leaf").alias("leaf"), "subroot", root.alias("root"), "proof_sha256",
        F.col("folded").alias("folded_root"), F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"))
    new = now.join(leaves.select("key", "copy"), same, "left_anti").select(F.col("now_key").alias("key"), F.lit(False).alias("verified"))
    return known.unionByName(new, allowMissingColumns=True).withColumnRenamed("key", key)


def block_paths(hashes: list[bytes], levels: int) -> tuple[bytes, list[list[dict]]]:
    """The node ``levels`` above some neighbouring ones, and the siblings on the way there from each."""
    paths: list[list[dict]] = [[] for _ in hashes]
    for level in range(levels):
        for leaf, path in enumerate(paths):
            place = leaf >> level
            sibling = hashes[place ^ 1] if place ^ 1 < len(hashes) else None
            path.append({"left": bool(place & 1), "hash": sibling})
        texts = [one.hex().encode() for one in hashes]
        hashes = [hashlib.sha256(b"".join(texts[at:at + 2])).digest() for at in range(0, len(texts), 2)]
    return hashes[0], paths


def _blocks(level: DataFrame) -> DataFrame:
    """The nodes of a level in blocks that meet ``STEP_LEVELS`` levels up, or at the top of their tree."""
    @arrow_udf("struct<top:binary,paths:array<array<struct<left:boolean,hash:binary>>>>")
    def up(nodes: pa.Array, levels: pa.Array) -> pa.Array:
        tops, paths = [], []
        for one, count in zip(nodes, levels, strict=True):
            top, path = block_paths([node["hash"] for node in one.as_py()], count.as_py())
            tops.append(top)
            paths.append(path)
        return pa.StructArray.from_arrays([pa.array(tops, pa.binary()), pa.array(paths, pa.list_(_PATH))], ["top", "paths"])
    levels = F.when(F.col("size") > 1, F.least(F.lit(STEP_LEVELS), F.length(F.bin(F.col("size") - 1)))).otherwise(0)
    return (level.groupBy("tree", F.expr(f"place div {2 ** STEP_LEVELS}").alias("block"), "size")
            .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "key"))).alias("nodes"))
            .withColumn("up", up("nodes", levels.cast("int"))))


def _steps(size: int) -> int:
    """How many steps lead from ``size`` nodes to one, at least one."""
    return max(1, -(-max(0, size - 1).bit_length() // STEP_LEVELS))


def _text(name: str) -> Column:
    return F.lower(F.hex(name))


def _folded(path: str, start: str) -> str:
    """SQL for the hash reached from ``start`` over the siblings of ``path``."""
    return (f"aggregate({path}, {start}, (hash, by) -> unhex(sha2(lower(hex(concat(if(by.left, by.hash, X''), hash, "
            "if(by.left OR by.hash IS NULL, X'', by.hash)))), 256)))")


def _proof(path: str, start: str) -> str:
    """SQL that appends the siblings of ``path`` to those before them."""
    return f"aggregate({path}, {start}, (proof, by) -> concat(proof, coalesce(by.hash, X'')))"


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Recursive queries stop at a row limit by default; it is lifted for one query."""
    before = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.unset(_ROW_LIMIT) if before is None else spark.conf.set(_ROW_LIMIT, before)
