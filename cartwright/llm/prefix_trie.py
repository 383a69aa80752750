"""What conversations share from their first turn on, as a trie of common beginnings.

Every distinct beginning is a node, and its parent is the beginning without the last turn. Totals over
subtrees come from a centroid decomposition: the node that splits a component most evenly is taken
out, the total of what hangs from it is added to the nodes between it and the component's top, and
the parts are split in turn. Each has at most half the weight, so there are few rounds, however long
a conversation is or however many share a beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.llm.tables import written
from cartwright.operators.running import in_ranges, running_totals

#: So many ids are joined to one text at a time before they are hashed.
IDS_IN_A_TEXT = 1000


def turn_digests(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Each turn as a 128-bit hash of its role and text, ``a`` and ``b``, and the text's length in ``chars``.

    Null roles and texts count as empty. Rows without a conversation are left out.
    """
    said = [F.coalesce(F.col(name), F.lit("")) for name in (role, text)]
    return turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit("b"), *said).alias("b"), F.length(said[1]).cast("long").alias("chars"))


def numbered(digests: DataFrame, place: str) -> DataFrame:
    """The digests with their number in their conversation, from 1, in the order of ``turn``.

    Null turns come first; among equal turns the hashes decide. A long conversation spreads over many tasks.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("a").asc(), F.col("b").asc()]
    return written(running_totals(in_ranges(digests, ["conversation"], order), ["conversation"], order, {place: F.lit(1)}), "places")


def _beginnings(digests: DataFrame) -> DataFrame:
    """For each turn, a hash of its conversation up to there, ``one`` and ``two``, and up to the turn before.

    It is the sum of a hash for every turn and its place, so many tasks can share a long conversation.
    """
    placed = numbered(digests, "depth")
    added = {name: F.xxhash64(of, "depth").cast("decimal(20,0)") for name, of in (("one", "a"), ("two", "b"))}
    sums = running_totals(placed, ["conversation"], [F.col("depth").asc()], added)
    before = {f"{name}_before": F.col(name) - value for name, value in added.items()}
    lengths = written(placed.groupBy("conversation").agg(F.max("depth").alias("length")), "lengths")
    return written(sums.withColumns(before).join(lengths, "conversation")
                   .select("conversation", "depth", "length", "chars", "one", "two", *before), "beginnings")


def _subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """For each node of a forest, the sums of ``values`` over it and all nodes below, as ``all_`` and their names.

    A node is named by ``conv`` and ``depth``; ``weight`` is at least 1 and at least the sum of its
    children's. ``paths`` has for each ``conversation`` and depth the node there and the ``parent`` of that.
    """
    firsts = paths.where("depth = 1").select(F.col("conversation").alias("conv"), F.col("conv").alias("top"))
    zero = {f"more_{name}": F.lit(0).cast("long") for name in values}
    state = written(nodes.select("conv", "depth", "weight", *values).join(firsts, "conv")
                    .withColumns({"top_depth": F.lit(1).cast("long"), **zero, "done": F.lit(False)}), "components")
    component, finished = ["top", "top_depth"], []
    steps = paths.select(F.col("conversation").alias("conv"), (F.col("depth") - 1).alias("centre_depth"),
                         F.col("conv").alias("next"), F.col("parent").alias("centre"))
    while not state.isEmpty():
        wholes = state.where("conv = top and depth = top_depth").select(*component, F.col("weight").alias("whole"))
        # More than half of a component hangs from the nodes of one path; its lower end is the centroid.
        path = state.join(wholes, component).where(2 * F.col("weight") > F.col("whole"))
        centres = written(path.groupBy(*component, "whole").agg(F.max(F.struct("depth", "conv", "weight")).alias("found"))
                          .select(*component, "whole", F.col("found.conv").alias("centre"), F.col("found.depth").alias("centre_depth"),
                                  F.col("found.weight").alias("centre_weight")), "centroids")
        split = state.join(centres, component)
        below = split.where("depth > centre_depth").join(steps, ["conv", "centre_depth", "centre"], "left")
        rest = split.where("depth <= centre_depth").withColumn("next", F.lit(None).cast("long"))
        split = written(rest.unionByName(below).withColumn("done", F.expr("conv = centre and depth = centre_depth")), "split-components")
        totals = split.where("done or next is not null").groupBy(*component).agg(*[F.sum(name).alias(f"all_{name}") for name in values])
        above = F.expr("done or depth < centre_depth and 2 * weight > whole")
        changed = {f"more_{name}": F.when(above, F.col(f"more_{name}") + F.col(f"all_{name}")).otherwise(F.col(f"more_{name}")) for name in values}
        parts = written(split.join(totals, component).select(
            "conv", "depth", F.when(above, F.col("weight") - F.col("centre_weight")).otherwise(F.col("weight")).alias("weight"), *values,
            F.coalesce("next", "top").alias("top"), F.when(F.isnull("next"), F.col("top_depth")).otherwise(F.col("centre_depth") + 1).alias("top_depth"),
            *[value.alias(name) for name, value in changed.items()], "done"), "components")
        finished.append(parts.where("done").select("conv", "depth", *[F.col(f"more_{name}").alias(f"all_{name}") for name in values]))
        state = parts.where("not done")
    return reduce(DataFrame.union, finished, nodes.select("conv", "depth", *[F.col(name).alias(f"all_{name}") for name in values]).limit(0))


def _id_hashes(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, ascending, joined by commas.

    The ids are joined a thousand at a time and hashed as a stream, so no task holds all ids of a node.
    """
    node, order = ["conv", "depth"], [F.col("conversation").asc()]
    counted = running_totals(in_ranges(ends, node, order), node, order, {"place": F.lit(1)})
    ids = F.transform(F.array_sort(F.collect_list("conversation")), lambda id: id.cast("string"))
    texts = (counted.groupBy(*node, F.floor((F.col("place") - 1) / IDS_IN_A_TEXT).alias("at")).agg(F.array_join(ids, ",").alias("ids"))
             .repartition(*node).sortWithinPartitions(*node, "at"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, sha256()
        for batch in batches:
            found = []
            for conv, depth, ids in zip(batch["conv"].to_pylist(), batch["depth"].to_pylist(), batch["ids"].to_pylist()):
                if (conv, depth) == last:
                    state.update(b",")
                elif last:
                    found.append((*last, state.hexdigest()))
                    state = sha256()
                state.update(ids.encode())
                last = conv, depth
            yield _hash_rows(found)
        if last:
            yield _hash_rows([(*last, state.hexdigest())])

    return texts.select(*node, "ids").mapInArrow(hashed, "conv long, depth long, ends_sha256 string")


def _hash_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[at] for row in rows], kind) for at, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
    return pa.RecordBatch.from_arrays(columns, ["conv", "depth", "ends_sha256"])


def prefix_trie(digests: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the beginnings of all conversations, from the empty one at depth 0.

    ``digests`` come from :func:`turn_digests`. ``conversations`` holds the ids of all conversations, if some
    have no turns: those are only in the top node. Ids are whole numbers; repeated rows are repeated
    turns. Without conversations there is no node. Columns:

    * ``conv_id`` and ``depth``: the smallest conversation with this beginning, and its number of turns;
    * ``parent_conv_id``: the ``conv_id`` of the node one turn up, null at the top;
    * ``n_convs``: conversations with this beginning; ``n_children``: its different continuations;
    * ``n_leaves``: nodes without continuation in its subtree;
    * ``saved_tokens``: characters that need no second look if every common beginning in the subtree is
      stored once: of each node's last text, once for each conversation but the first;
    * ``ends_sha256``: a hash of the ids of the conversations that end here.
    """
    everyone = digests.select("conversation") if conversations is None else conversations.toDF("conversation")
    everyone = written(everyone.where("conversation is not null").distinct(), "conversations")
    lowest, count = everyone.agg(F.min("conversation"), F.count("*")).first()
    turns = _beginnings(digests)
    key = ["depth", "one", "two"]
    found = written(turns.groupBy(*key).agg(
        F.min("conversation").alias("conv"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.first("one_before").alias("one_before"),
        F.first("two_before").alias("two_before")), "nodes")
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("one_before"), F.col("two").alias("two_before"),
                         F.col("conv").alias("parent"))
    named = written(found.join(above, ["depth", "one_before", "two_before"], "left"), "named-nodes")
    paths = written(turns.join(named.select(*key, "conv", "parent"), key).select("conversation", "depth", "length", "conv", "parent"), "paths")
    children = named.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = written(named.join(children, ["conv", "depth"], "left").select(
        "conv", "depth", F.coalesce("parent", F.lit(lowest)).cast("long").alias("parent"), "n_convs", "weight",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.isnull("n_children").cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), "trie")
    totals = _subtree_totals(nodes, paths, ["leaves", "saved"])
    top = nodes.agg(F.lit(lowest).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent"),
                    F.lit(count).cast("long").alias("n_convs"), F.count_if(F.col("depth") == 1).alias("n_children"),
                    F.greatest(F.sum("leaves"), F.lit(1)).alias("all_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("all_saved"))
    whole = nodes.join(totals, ["conv", "depth"]).select(*top.columns).union(top.where("n_convs > 0"))
    turnless = everyone.join(paths.select("conversation").distinct(), "conversation", "left_anti")
    ends = (paths.where("depth = length").select("conv", "depth", "conversation")
            .union(turnless.select(F.lit(lowest).cast("long"), F.lit(0).cast("long"), "conversation")))
    return whole.join(_id_hashes(ends), ["conv", "depth"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("all_leaves").alias("n_leaves"), F.col("all_saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))
