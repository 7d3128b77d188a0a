"""A Merkle manifest of a dataset, and the check of a copy against it.

Every row is a leaf. The leaves of a group (say, a source) form a tree in which up to 16 neighbours make one parent,
and the roots of all groups form one more tree above them. The built levels are stored as rows, each with the key of
its parent. A recursive query then climbs from the leaves to the root and folds what the copy holds with the stored
siblings on the way. A copied row is whole exactly if its climb ends in the root of the manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.ranking import row_ranks
from tessera.session import store_step

FAN_OUT = 16
# The tree above the groups starts at this level, with the place of each group just below. No group is so high.
TOP = 100
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Leaves that share their lowest run climb together: each has its own folded digest, while the siblings above that run are
# the same for all of them and are carried once. Digests are kept as bytes and hashed as lower-case hexadecimal text.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT node AS first, folded, CAST('' AS BINARY) AS above, CAST(NULL AS BINARY) AS subroot, hash, parent, slot
    FROM {runs}
    UNION ALL
    SELECT
        c.first,
        IF(n.lone, c.folded, transform(c.folded, f -> unhex(sha2(lower(concat(
            hex(left(n.children, 32 * c.slot)), hex(f), hex(substr(n.children, 32 * c.slot + 33)))), 256)))),
        IF(n.lone, c.above, concat(c.above, left(n.children, 32 * c.slot), substr(n.children, 32 * c.slot + 33))),
        IF(n.node.level = {place}, n.hash, c.subroot), n.hash, n.parent, n.slot
    FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT first AS node, folded, above, subroot, hash AS root FROM climb WHERE parent IS NULL
"""


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row. Each field enters with its length in bytes, a null as ``-``, so different rows never look alike."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _runs(items: DataFrame, level: int, *kept: str) -> DataFrame:
    """Join up to 16 neighbours. ``items``: ``group``, ``pos`` (from 0), ``size`` (of the group), ``hash`` and ``kept`` columns.

    A single node of a group is not hashed again. The topmost node of a group leads to the place of the group, that
    of the upper tree to nothing.
    """
    item = F.array_sort(F.collect_list(F.struct("pos", "hash", *kept)))
    runs = items.groupBy("group", "size", F.floor(F.col("pos") / FAN_OUT).alias("run")).agg(item.alias("items"))
    children = F.aggregate("items.hash", F.lit(b""), lambda a, b: F.concat(a, b))
    above = F.lit(None) if level >= TOP else F.struct("group", F.lit(TOP - 1).alias("level"), F.lit(0).cast("long").alias("run"))
    parent = F.struct("group", F.lit(level + 1).alias("level"), F.floor(F.col("run") / FAN_OUT).alias("run"))
    return runs.select(
        F.struct("group", F.lit(level).alias("level"), "run").alias("node"), "items", children.alias("children"),
        (F.col("size") == 1).alias("lone"), F.ceil(F.col("size") / FAN_OUT).alias("size"),
    ).select(
        "node", "node.*", "items", "children", "lone", "size",
        F.when(F.col("lone"), F.col("children")).otherwise(F.unhex(F.sha2(_hex(F.col("children")), 256))).alias("hash"),
    ).withColumns({
        "parent": F.when(F.col("size") > 1, parent).otherwise(above),
        "slot": F.when(F.col("size") > 1, F.col("run") % FAN_OUT).otherwise(0).cast("int"),
    })


def _higher(runs: DataFrame, level: int) -> list[DataFrame]:
    """Build and store the levels above ``runs`` until each group has one node."""
    levels = [runs]
    while not levels[-1].filter("size > 1").isEmpty():
        level += 1
        items = levels[-1].filter("size > 1").select("group", F.col("run").alias("pos"), "size", "hash")
        levels.append(store_step(_runs(items, level), "manifest"))
    return levels


def check_copy(leaves: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and check a copy of it.

    ``leaves`` has ``id``, ``group``, ``leaf`` (the digest of the row) and ``copy`` (the digest of what the copy holds), the
    digests as hexadecimal text. In a group, leaves are ordered by ``id``, nulls first, equal ids by digest; rows without a
    group are one group. Returns every row with ``subroot`` (of its group), ``root``, ``proof`` (the digest of all siblings up
    to the root), ``folded_root`` (the root that the copy leads to) and ``verified``. An empty table gives no rows.
    """
    stored = store_step(leaves.select("id", "group", F.unhex("leaf").alias("hash"), F.unhex("copy").alias("copy")), "manifest")
    ranked = row_ranks(stored, ["group"], [F.col("id"), F.col("hash"), F.col("copy")])
    items = ranked.select("id", "group", "hash", "copy", (F.col("rank") - 1).alias("pos"), F.col("group_n").alias("size"))
    lowest = store_step(_runs(items, 0, "id", "copy"), "manifest")
    levels = _higher(lowest, 0)

    roots = levels[0].filter("size = 1").select("group", "hash")
    for level in levels[1:]:
        roots = roots.unionByName(level.filter("size = 1").select("group", "hash"))
    places = store_step(row_ranks(roots, [], [F.col("group")]), "manifest")
    tops = places.select(F.lit(None).cast("string").alias("group"), (F.col("rank") - 1).alias("pos"), F.col("group_n").alias("size"), "hash")
    columns = ["node", "children", "lone", "hash", "parent", "slot"]
    position = F.col("rank") - 1
    nodes = places.select(
        F.struct("group", F.lit(TOP - 1).alias("level"), F.lit(0).cast("long").alias("run")).alias("node"),
        F.lit(b"").alias("children"), F.lit(True).alias("lone"), "hash",
        F.struct(F.lit(None).cast("string").alias("group"), F.lit(TOP).alias("level"), F.floor(position / FAN_OUT).alias("run")).alias("parent"),
        (position % FAN_OUT).cast("int").alias("slot"),
    )
    for level in levels[1:] + _higher(store_step(_runs(tops, TOP), "manifest"), TOP):
        nodes = nodes.unionByName(level.select(columns))

    def fold(item: Column, slot: Column) -> Column:
        digests = F.col("items.hash")
        others = F.array_join(F.transform(F.concat(F.slice(digests, 1, slot), F.array(item["copy"]), F.slice(digests, slot + 2, FAN_OUT)), _hex), "")
        return F.when(F.col("lone"), item["copy"]).otherwise(F.unhex(F.sha2(others, 256)))

    climbed = _climb(lowest.select(*columns, F.transform("items", fold).alias("folded")), store_step(nodes, "manifest"))
    each = lowest.join(climbed, "node").select(
        "children", "above", "subroot", "root", F.posexplode(F.arrays_zip("items", "folded")).alias("slot", "at")
    )
    own = F.concat(F.expr("left(children, 32 * slot)"), F.expr("substr(children, 32 * slot + 33)"), "above")
    return each.select(
        "at.items.id", _hex(F.col("at.items.hash")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"), _hex(F.col("root")).alias("root"),
        F.sha2(_hex(own), 256).alias("proof"), _hex(F.col("at.folded")).alias("folded_root"), (F.col("at.folded") == F.col("root")).alias("verified"),
    )


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Follow the parents from every lowest run to the root. The result is stored, as the row limit holds only meanwhile."""
    spark = runs.sparkSession
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        # The query returns the rows of all its steps, of which most are filtered out; their many partitions are joined.
        climbed = spark.sql(CLIMB_SQL, runs=runs, nodes=nodes, place=TOP - 1).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return store_step(climbed, "manifest")
    finally:
        spark.conf.set(ROW_LIMIT, before)


def verify_documents(documents: DataFrame) -> DataFrame:
    """Check a copy of ``documents``, whose texts are in ``copy_text``, row by row against the manifest, with one tree per ``source``."""
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = documents.select(
        F.col("doc_id").alias("id"), F.col("source").alias("group"), record_digest(*rest, F.col("text")).alias("leaf"),
        record_digest(*rest, F.col("copy_text")).alias("copy"),
    )
    return check_copy(leaves).withColumnsRenamed({"id": "doc_id", "proof": "proof_sha256"})
