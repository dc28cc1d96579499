"""The trie of conversation prefixes, and what sharing them saves.

A node is owned by the smallest conversation that passes through it, so every
conversation owns one run of nodes, its branch.  The Euler tour enters a
branch, goes through the branches that start on it, the deepest first, and
leaves it.  Ranking this list gives running sums at every enter and leave
arc; the difference between both is what lies below a branch.  Inside a
branch, sums over its own nodes do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourbook.llm.components import written
from hourbook.llm.digests import EMPTY, joined_digests
from hourbook.llm.tours import SHORT, sums_to_end

# Conversation ids from so wide a range are joined before they meet the rest of their node's.
ID_BLOCK = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn's depth, the identifier of the prefix that it ends, and its text's length.

    The identifier combines the hashes of all turns up to there, each taken
    with its depth, in 128 bits.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    hashes = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).select(
        "conv_id",
        F.row_number().over(ordered).cast("bigint").alias("depth"),
        F.xxhash64("role", "text").alias("one"),
        F.xxhash64("text", F.lit(1), "role").alias("two"),
        F.length("text").cast("bigint").alias("size"),
    )
    return hashes.select(
        "conv_id",
        "depth",
        F.struct(*(F.bit_xor(F.xxhash64("depth", x)).over(so_far).alias(x) for x in ("one", "two"))).alias("prefix"),
        "size",
    )


def _tour(branches: DataFrame, count: int) -> DataFrame:
    """The arcs of the tour: twice a branch's number for entering it, one more for leaving it.

    Branches that start at the same node are dealt into about the square root
    of ``count`` groups.  Neighbours are found in a group first, then between
    groups, so one node with very many branches isn't one window.
    """
    dealt = F.pmod(F.xxhash64("branch"), F.lit(max(1, int(count**0.5))))
    siblings = branches.where("parent is not null").select("branch", "parent", F.col("top").alias("height"), dealt.alias("dealt"))
    group = ["parent", "height", "dealt"]
    siblings = siblings.withColumn("following", F.lead("branch").over(Window.partitionBy(*group).orderBy("branch")))
    groups = siblings.groupBy(*group).agg(F.min("branch").alias("first"))
    in_order = Window.partitionBy("parent").orderBy(F.desc("height"), "dealt")
    groups = groups.withColumn("later", F.lead("first").over(in_order))
    inner = siblings.where("following is not null").select("branch", "parent", "following")
    outer = siblings.where("following is null").join(groups, group).select("branch", "parent", F.col("later").alias("following"))
    leaving = inner.union(outer).select(
        (F.col("branch") * 2 + 1).alias("arc"), F.coalesce(F.col("following") * 2, F.col("parent") * 2 + 1).alias("next"), F.lit(0).alias("leaves"), F.lit(0).alias("saved")
    )
    deepest = groups.groupBy(F.col("parent").alias("branch")).agg(F.min_by("first", F.struct(-F.col("height"), "dealt")).alias("first"))
    entering = branches.join(deepest, "branch", "left").select(
        (F.col("branch") * 2).alias("arc"), F.coalesce(F.col("first") * 2, F.col("branch") * 2 + 1).alias("next"), "leaves", "saved"
    )
    last = branches.where("parent is null").select((F.col("branch") * 2 + 1).alias("arc"), F.lit(None).cast("bigint"), F.lit(0), F.lit(0))
    return entering.union(leaving).union(last).select("arc", "next", F.col("leaves").cast("bigint").alias("leaves"), F.col("saved").cast("bigint").alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT) -> DataFrame:
    """One row for every distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken in the order of ``turn``, nulls first, then
    of role and text.  A null role or text counts as empty.  ``conversations``
    (``conv_id``) names all conversations, including those without a turn; by
    default they are those of ``turns``.  Without any, the result is empty.

    A node is named by ``conv_id``, the smallest conversation that starts with
    its turns, and ``depth``, their number; the root has none.  ``n_leaves``
    counts the childless nodes below it, itself included.  ``saved_tokens``
    adds up, over the same nodes, the characters of the last turn times the
    conversations that need not repeat them.  ``ends_sha256`` is the digest of
    the conversations that end there, ascending, joined by commas.

    The turns of one conversation are ordered in one task, without their texts
    and as a stream; a node's conversations never meet in one.
    """
    spark = turns.sparkSession
    everyone = written(spark, (turns if conversations is None else conversations).select("conv_id").distinct(), "conversations")
    steps = written(spark, _prefixes(turns), "prefixes")
    nodes = steps.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("size").alias("size")
    )
    root = everyone.groupBy().agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.struct(F.lit(0).cast("bigint").alias("one"), F.lit(0).cast("bigint").alias("two")).alias("prefix"), "conv_id", F.lit(0).cast("bigint").alias("depth"), "n_convs", F.lit(0).cast("bigint").alias("size")
    )
    nodes = written(spark, nodes.union(root), "nodes")

    # A branch starts where its conversation leaves the smaller ones; the node before that is its parent.
    runs = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    zero = root.select(F.col("conv_id").alias("root")).first()
    if zero is None:
        zero = [0]
    before = runs.where("top > 1").select("conv_id", (F.col("top") - 1).alias("depth")).join(steps, ["conv_id", "depth"]).select("conv_id", "prefix")
    before = before.join(nodes.select("prefix", F.col("conv_id").alias("parent")), "prefix").select("conv_id", "parent")
    parent = F.when(F.col("top") == 1, F.lit(zero[0])).when(F.col("top") > 1, F.col("parent"))
    runs = written(spark, runs.join(before, "conv_id", "left").select("conv_id", (F.col("top") - 1).alias("top"), "bottom", parent.alias("parent"), "saved"), "branches")
    # Branches are numbered, so that arcs are whole numbers whatever the ids are.
    numbers = written(spark, runs.select("conv_id", F.monotonically_increasing_id().alias("branch")), "branch-numbers")
    starting = runs.where("parent is not null").groupBy(F.col("parent").alias("conv_id"), F.col("top").alias("depth")).agg(F.count("*").alias("starting"))
    starting = written(spark, starting, "starting")
    busy = starting.select("conv_id", F.col("depth").alias("bottom"), "starting")
    named = numbers.select(F.col("conv_id").alias("parent"), F.col("branch").alias("parent_branch"))
    branches = runs.join(busy, ["conv_id", "bottom"], "left").join(numbers, "conv_id").join(named, "parent", "left").select(
        "conv_id", "branch", F.col("parent_branch").alias("parent"), "top", F.when(F.col("starting").isNull(), 1).otherwise(0).alias("leaves"), "saved"
    )
    branches = written(spark, branches, "branches")
    sums = written(spark, sums_to_end(spark, _tour(branches, branches.count()), ["leaves", "saved"], short), "sums")
    side = {x: sums.where(F.col("arc") % 2 == x).select(F.floor(F.col("arc") / 2).alias("branch"), F.struct("leaves", "saved").alias(f"at_{x}")) for x in (0, 1)}
    below = side[0].join(side[1], "branch").select("branch", *((F.col(f"at_0.{x}") - F.col(f"at_1.{x}")).alias(x) for x in ("leaves", "saved")))
    hung = runs.select("conv_id", F.col("parent"), "top").join(numbers, "conv_id").join(below, "branch").where("parent is not null")
    hung = hung.groupBy(F.col("parent").alias("conv_id"), F.col("top").alias("depth")).agg(
        F.count("*").alias("hung"), F.sum("leaves").alias("hung_leaves"), F.sum("saved").alias("hung_saved")
    )
    tops = runs.select("conv_id", (F.col("top") + 1).alias("depth"), "parent")
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    own = F.lag(F.lit(1), 1, 0).over(Window.partitionBy("conv_id").orderBy(F.desc("depth")))
    hanging = F.coalesce("hung", F.lit(0))
    counted = nodes.join(hung, ["conv_id", "depth"], "left").join(tops, ["conv_id", "depth"], "left").withColumn("n_children", own + hanging)
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(F.coalesce("hung_leaves", F.lit(0)))
    saving = (F.col("n_convs") - 1) * F.col("size") + F.coalesce("hung_saved", F.lit(0))
    first = F.row_number().over(Window.partitionBy("conv_id").orderBy("depth")) == 1
    counted = counted.select(
        "prefix", "conv_id", "depth", F.when(first, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "n_convs",
        F.col("n_children").cast("bigint").alias("n_children"), F.sum(leaf).over(deeper).alias("n_leaves"), F.sum(saving).over(deeper).alias("saved_tokens"),
    )

    ends = steps.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    ends = everyone.join(ends, "conv_id", "left").select("conv_id", F.coalesce("prefix", F.struct(F.lit(0).cast("bigint").alias("one"), F.lit(0).cast("bigint").alias("two"))).alias("prefix"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    blocks = ends.groupBy("prefix", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))
    digests = joined_digests(blocks.select("prefix.*", "block", "ids"), ["one", "two"], "block", "ids", ",")
    digests = digests.select(F.struct("one", "two").alias("prefix"), "digest")
    return counted.join(digests, "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("digest", F.lit(EMPTY)).alias("ends_sha256")
    )
