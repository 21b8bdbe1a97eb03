"""Conversations as a tree of their beginnings.

Each different sequence of first turns is a node.  Turns become ids, which
stand in columns by position, and one ROLLUP over these columns aggregates all
beginnings together.  A long conversation continues in further blocks of the
same columns, each keyed by the node at which the block before it ended, so one
query serves conversations of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.session import shared_root

#: Turns of a conversation that stand in one row.
BLOCK_TURNS = 4


def _digest(*parts: Column) -> Column:
    """The first 16 bytes of a SHA-256 digest."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _root() -> Column:
    return F.lit(bytes(16))


def conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """(conv_id, turns) with the turns of each conversation in an array of (role, text).

    They are in the order of ``turn_col``, null first, then of role and text.
    A null role or text is an empty one.  Rows without an id are left out.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.struct(F.col(turn_col).alias("turn"), text(role_col), text(text_col)).alias("t"))
    ordered = F.array_sort(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(F.transform(
        ordered, lambda t: F.struct(t[role_col].alias("role"), t[text_col].alias("text"))).alias("turns"))


def turn_ids(convs: DataFrame) -> DataFrame:
    """(conv_id, ids, sizes): a 16-byte id for each turn's role and text, and the text's code points.

    ``convs`` has ``conv_id`` and ``turns``; a null array is an empty one.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    role, text = lambda t: F.coalesce(t["role"], F.lit("")), lambda t: F.coalesce(t["text"], F.lit(""))
    return convs.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, lambda t: _digest(F.encode(F.concat(F.octet_length(role(t)).cast("string"), F.lit(" "), role(t), text(t)),
                                                      "UTF-8"))).alias("ids"),
        F.transform(turns, lambda t: F.length(text(t))).alias("sizes"))


def with_path(ids: DataFrame) -> DataFrame:
    """Add ``path``, the node of each beginning of the conversation, from none of its turns to all."""
    step = lambda path, turn: F.concat(path, F.array(_digest(F.element_at(path, -1), turn)))
    return ids.withColumn("path", F.aggregate("ids", F.array(_root()), step))


def prefix_nodes(paths: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """(node, parent, depth, conv_id, n_convs, leaf) for each beginning.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so.
    """
    # Block k has the turns behind the first k * block_turns; one without turns has a block, too.
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.floor((F.size("ids") - 1) / block_turns), F.lit(0)).cast("int")),
                         lambda k: F.struct(k.alias("block"), F.element_at("path", k * block_turns + 1).alias("start"),
                                            F.slice("ids", k * block_turns + 1, block_turns).alias("own")))
    columns = [f"t{i}" for i in range(1, block_turns + 1)]
    rows = (paths.select("conv_id", F.size("ids").alias("length"), F.inline(blocks))
            .select("conv_id", "length", "block", "start", *[F.get("own", i).alias(c) for i, c in enumerate(columns)]))
    # A bit of grouping_id is set for each turn that a group leaves out.  Groups whose last turn is
    # null come from conversations that have ended before, and a block's start is the end of the block before it.
    found = paths.sparkSession.sql(f"""
        SELECT block, start, {', '.join(columns)}, {block_turns} - bit_count(grouping_id()) AS own,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest
        FROM {{rows}}
        GROUP BY block, start, ROLLUP({', '.join(columns)})
        """, rows=rows)
    last = F.element_at(F.array(*columns), F.greatest("own", F.lit(1)).cast("int"))
    found = found.filter(F.when(F.col("own") == 0, F.col("block") == 0).otherwise(last.isNotNull()))
    node, parent = F.col("start"), F.lit(None).cast("binary")
    steps = [(node, parent)]
    for c in columns:
        found = found.withColumn(f"n_{c}", _digest(steps[-1][0], F.col(c)))
        steps.append((F.col(f"n_{c}"), steps[-1][0]))
    pick = lambda which: F.coalesce(*[F.when(F.col("own") == i, step[which]) for i, step in enumerate(steps)])
    depth = (F.col("block") * block_turns + F.col("own")).cast("long")
    return found.select(pick(0).alias("node"), pick(1).alias("parent"), depth.alias("depth"), "conv_id", "n_convs",
                        (F.col("longest") == depth).alias("leaf"))


def prefix_tree(convs: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The tree of all conversations' beginnings, and where each conversation ends in it.

    ``convs`` has ``conv_id``, each once, and ``turns``, an array of (role,
    text) in their order; a conversation without turns ends at the root.

    The first result has a row for each node: ``node`` (its key), ``depth`` (the
    number of turns), ``conv_id`` (the smallest conversation that begins so),
    ``parent_conv_id`` (that of the node one turn before; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it without children,
    or itself) and ``saved_tokens`` (code points that conversations need not
    store again if each node's last turn is stored once; over the node and all
    below it).  The second one has (conv_id, node).
    """
    shared_root(convs.sparkSession)
    paths = with_path(turn_ids(convs)).checkpoint()
    nodes = prefix_nodes(paths, block_turns).checkpoint()

    # A node's values are added up over all beginnings of the conversation that names it: each conversation
    # carries those of the nodes that it names, from its end up.  No key is common here.
    own = nodes.select("conv_id", "depth", "n_convs", "leaf")
    steps = paths.select("conv_id", F.posexplode(F.arrays_zip("path", F.concat(F.array(F.lit(0)), "sizes").alias("size"))).alias(
        "depth", "step")).select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("step.path").alias("node"), F.col("step.size").alias("size"))
    below = W.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, 0)
    next_named = F.lag("n_convs").over(W.partitionBy("conv_id").orderBy(F.desc("depth"))).isNotNull()
    carried = (steps.join(own, ["conv_id", "depth"], "left").select(
        "node", F.sum(F.coalesce((F.col("n_convs") - 1) * F.col("size"), F.lit(0))).over(below).alias("saved"),
        F.sum(F.when(F.col("leaf"), 1).otherwise(0)).over(below).alias("leaves"), next_named.cast("int").alias("child")))
    totals = carried.groupBy("node").agg(F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
                                         F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(totals, "node").join(parents, "parent", "left").select(
        "node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return tree, paths.select("conv_id", F.element_at("path", -1).alias("node"))
