"""Crosswalk graphs: transitive resolution of chains and alias groups.

Both are iterative DataFrame jobs: every round is one equi-join and one
aggregate over the whole graph, with pointer jumping so the number of
rounds grows with the logarithm of the longest chain rather than its
length.  Each round's result is checkpointed to cut the lineage, and the
driver only reads one count per round to test convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.session import checkpoint_root


def resolve_chains(crosswalk: DataFrame) -> DataFrame:
    """Follow each entry's old code through the user's crosswalk to its final code.

    From a code with an entry, step to its target while the current code has
    an entry that is not a self-mapping.  ``hops`` counts steps (0 for a
    self-mapping); a path that revisits a code is a cycle, with null
    ``final_code`` and ``hops``.
    """
    checkpoint_root(crosswalk.sparkSession)
    cw = crosswalk.select("user_id", F.col("from_cons_unit").alias("code"), F.col("to_cons_unit").alias("target"))
    sizes = cw.groupBy("user_id").agg(F.count(F.lit(1)).alias("_entries"))
    is_self = F.col("target") == F.col("code")
    terminal = cw.where(is_self).select("user_id", F.col("code").alias("_t"), F.lit(True).alias("_self"))
    # A step from an entry lands on its target; the walk ends there when the
    # target has no entry or maps to itself.
    state = (cw.join(cw.select("user_id", F.col("code").alias("target"), F.lit(True).alias("_has")),
                     ["user_id", "target"], "left")
             .join(terminal.withColumnRenamed("_t", "target"), ["user_id", "target"], "left")
             .join(sizes, "user_id"))
    ends = F.col("_has").isNull() | F.col("_self").isNotNull()
    state = state.select(
        "user_id", "code", "_entries",
        F.when(is_self, F.col("code")).otherwise(F.col("target")).alias("ptr"),
        F.when(is_self, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        (is_self | ends).alias("done"),
        F.lit(False).alias("cycle"),
    ).checkpoint(eager=True)
    while state.where(~F.col("done")).limit(1).count():
        nxt = state.select("user_id", F.col("code").alias("ptr"), F.col("ptr").alias("_ptr2"),
                           F.col("dist").alias("_dist2"), F.col("done").alias("_done2"),
                           F.col("cycle").alias("_cycle2"))
        stepped = state.join(nxt, ["user_id", "ptr"], "left")
        open_ = ~F.col("done")
        new_dist = F.col("dist") + F.col("_dist2")
        finished = open_ & F.col("_done2")
        too_long = open_ & ~F.col("_done2") & (new_dist > F.col("_entries"))
        state = stepped.select(
            "user_id", "code", "_entries",
            F.when(open_, F.col("_ptr2")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(open_, new_dist).otherwise(F.col("dist")).alias("dist"),
            (F.col("done") | finished | too_long).alias("done"),
            (F.col("cycle") | (finished & F.col("_cycle2")) | too_long).alias("cycle"),
        ).checkpoint(eager=True)
    return state.select(
        "user_id", F.col("code").alias("from_cons_unit"),
        F.when(~F.col("cycle"), F.col("ptr")).alias("final_code"),
        F.when(~F.col("cycle"), F.col("dist")).cast("int").alias("hops"),
        F.col("cycle"))


def alias_groups(crosswalk: DataFrame) -> DataFrame:
    """Connected components of each user's crosswalk, links undirected.

    Every round a code takes the smallest label among itself and its
    neighbours, offers that label to the code it was labelled with before, and
    then takes the label of its label.  The offers merge whole groups at once,
    so long chains need few rounds.  ``group_code`` is the smallest code of the
    component.
    """
    checkpoint_root(crosswalk.sparkSession)
    a = crosswalk.select("user_id", F.col("from_cons_unit").alias("v"), F.col("to_cons_unit").alias("w"))
    edges = a.unionByName(a.select("user_id", F.col("w").alias("v"), F.col("v").alias("w"))).distinct()
    edges = edges.checkpoint(eager=True)
    labels = (edges.groupBy("user_id", "v").agg(F.least(F.min("w"), F.first("v")).alias("label"))
              .checkpoint(eager=True))
    changed = 1
    while changed:
        neigh = (edges.join(labels.select("user_id", F.col("v").alias("w"), F.col("label").alias("_nl")),
                            ["user_id", "w"])
                 .groupBy("user_id", "v").agg(F.min("_nl").alias("_nmin")))
        offers = (labels.join(neigh, ["user_id", "v"])
                  .select("user_id", F.col("label").alias("v"), "_nmin").unionByName(neigh)
                  .groupBy("user_id", "v").agg(F.min("_nmin").alias("_nmin")))
        step = (labels.join(offers, ["user_id", "v"], "left")
                .select("user_id", "v", F.least("label", F.coalesce("_nmin", "label")).alias("label")))
        jump = (step.join(step.select("user_id", F.col("v").alias("label"), F.col("label").alias("_ll")),
                          ["user_id", "label"], "left")
                .select("user_id", "v", F.least("label", F.coalesce("_ll", "label")).alias("label")))
        new = jump.checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "_old"), ["user_id", "v"])
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
    sizes = labels.groupBy("user_id", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, ["user_id", "label"])
            .select("user_id", F.col("v").alias("code"), F.col("label").alias("group_code"), "group_size"))
