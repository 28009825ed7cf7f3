"""The group table: ids, teams-first order, inferred parents and child flags.

Group names follow conventions nothing enforces: ``/Team X`` is a team, and
``/X/Unit`` or ``/X - Unit`` belong to X.  A group's parent is the *first
earlier* group, in teams-first order, whose id occurs in the group's name as a
whole word.  Counts of children are not added to parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions import groups as G
from auditlens.functions import timezones as TZ
from auditlens.operators.filters import in_window
from auditlens.operators.ordering import with_position
from auditlens.session import checkpoint_root
from auditlens.settings import DEFAULT_SETTINGS, ReportSettings
from auditlens.sources.audit import distinct_events


def order_key(name: Column | str = "name", settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Sort key putting team names (case-sensitive prefix) first, then code-point order."""
    name = F.col(name) if isinstance(name, str) else name
    team_rank = F.when(name.startswith(settings.team_prefix), 0).otherwise(1)
    return F.struct(team_rank.alias("team_rank"), name.alias("name"))


def group_names(usage_by_group: DataFrame) -> DataFrame:
    """Distinct group names of a usage-by-group result."""
    return usage_by_group.select("name").distinct()


def teams_first_order(names: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``name, position``: teams first, then by name, numbered from 1."""
    keyed = names.select("name", order_key("name", settings).alias("_key"))
    return with_position(keyed, ["_key"]).select("name", "position")


def group_ids(names: DataFrame) -> DataFrame:
    """``name, id`` for each group name."""
    return names.select("name", G.group_id("name").alias("id"))


def group_parents(names: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``name, parent_name``: the first earlier group whose id is a whole word of the name.

    Only the earliest group of each id can ever be chosen (any later group with
    the same id is beaten by it), so candidates are looked up with an
    equi-join of the name's word runs against one row per id.  No pairs of
    groups are formed.
    """
    keyed = names.select(
        "name", G.group_id("name").alias("id"), order_key("name", settings).alias("key")
    )
    first_of_id = keyed.groupBy("id").agg(F.min(F.struct("key", "name")).alias("first"))
    tokens = keyed.select(
        "name", "key", F.explode(G.word_runs("name")).alias("token")
    )
    candidates = tokens.join(first_of_id, tokens["token"] == first_of_id["id"]).where(
        F.col("first.key") < F.col("key")
    )
    chosen = candidates.groupBy("name").agg(F.min("first").alias("parent"))
    return keyed.select("name").join(chosen, "name", "left").select(
        "name", F.col("parent.name").alias("parent_name")
    )


def group_has_children(parents: DataFrame) -> DataFrame:
    """``name, has_children`` from a :func:`group_parents` result."""
    chosen = (
        parents.where(F.col("parent_name").isNotNull())
        .select(F.col("parent_name").alias("name"))
        .distinct()
        .withColumn("has_children", F.lit(True))
    )
    return parents.select("name").join(chosen, "name", "left").select(
        "name", F.coalesce("has_children", F.lit(False)).alias("has_children")
    )


def group_pivot(usage_by_group: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per group: a count per report dataset (0 if none) and a total over all datasets."""
    per_dataset = [
        F.coalesce(
            F.sum(F.when(F.col("dataset") == F.lit(d), F.col("count"))), F.lit(0)
        ).cast("long").alias(d)
        for d in settings.datasets
    ]
    return usage_by_group.groupBy("name").agg(
        *per_dataset, F.sum("count").cast("long").alias("total")
    )


def group_tree(
    usage_by_group: DataFrame,
    settings: ReportSettings = DEFAULT_SETTINGS,
    materialize: bool = True,
) -> DataFrame:
    """Ordered group table: position, id, name, dataset counts, total, parent id, has_children.

    The input (one row per group and dataset) feeds five parts of the table,
    so by default it is checkpointed once rather than recomputed from the log
    per part; pass ``materialize=False`` when it is already cheap to read
    (derived from a checkpointed intermediate).
    """
    if materialize:
        checkpoint_root(usage_by_group.sparkSession)
        usage_by_group = usage_by_group.checkpoint(eager=True)
    names = group_names(usage_by_group)
    parents = group_parents(names, settings)
    flags = group_has_children(parents)
    ids = group_ids(names)
    order = teams_first_order(names, settings)
    pivot = group_pivot(usage_by_group, settings)
    parent_ids = ids.select(F.col("name").alias("parent_name"), F.col("id").alias("parent"))
    return (
        order.join(ids, "name")
        .join(pivot, "name")
        .join(parents, "name")
        .join(parent_ids, "parent_name", "left")
        .join(flags, "name")
        .select(
            "position", "id", "name", *settings.datasets, "total", "parent", "has_children"
        )
    )


def group_ancestry(parents: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``name, root_name, depth``: follow parent links to the top ancestor.

    Pointer doubling: each round replaces a link to an ancestor by that
    ancestor's own link, so chains of length d resolve in about log2(d) joins.
    Parents always come earlier in order, so chains end.  Each round's state
    is checkpointed to the shared checkpoint folder to cut the lineage.
    """
    checkpoint_root(parents.sparkSession)
    state = parents.select(
        "name",
        F.coalesce("parent_name", "name").alias("anc"),
        F.when(F.col("parent_name").isNull(), 0).otherwise(1).alias("depth"),
        F.col("parent_name").isNull().alias("done"),
    )
    for _ in range(max_rounds):
        state = state.checkpoint(eager=True)
        if state.where(~F.col("done")).isEmpty():
            break
        hop = state.select(
            F.col("name").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("depth2"),
            F.col("done").alias("done2"),
        )
        state = state.join(hop, "anc", "left").select(
            "name",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
            F.when(F.col("done"), F.col("depth"))
            .otherwise(F.col("depth") + F.col("depth2"))
            .alias("depth"),
            (F.col("done") | F.col("done2")).alias("done"),
        )
    else:
        raise RuntimeError("group parent links did not resolve; is there a cycle?")
    return state.select("name", F.col("anc").alias("root_name"), F.col("depth").cast("int"))


def group_ancestors(parents: DataFrame) -> DataFrame:
    """``name, ancestor`` for every group with itself and each group above it.

    Each round joins the known steps with themselves, so their reach doubles.
    """
    checkpoint_root(parents.sparkSession)
    up = parents.select(
        "name", F.explode(F.array_compact(F.array("name", "parent_name"))).alias("ancestor")
    ).checkpoint()
    known, found = 0, up.count()
    while found > known:
        further = up.select(F.col("name").alias("ancestor"), F.col("ancestor").alias("top"))
        up = up.join(further, "ancestor").select("name", F.col("top").alias("ancestor"))
        up = up.distinct().checkpoint()
        known, found = found, up.count()
    return up


def group_subtree_usage(
    df: DataFrame, window: TZ.Window, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Usage of each group with everything below it: ``name, searches, own_searches, accounts``.

    An event counts once for a group, however many groups below it the event holds.
    Many events share few distinct sets of groups, so the tree is applied to the sets
    and only counts per set and account are summed up it.
    """
    checkpoint_root(df.sparkSession)
    events = distinct_events(in_window(df, window).select("id", "username", "date_time", "groups"))
    held = F.when(F.size("groups") > 0, F.array_sort(F.array_distinct("groups"))).otherwise(
        F.array(F.lit(settings.ungrouped_label))
    )
    counts = (
        events.groupBy(held.alias("held"), "username").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    names = counts.select("held").distinct().select("held", F.explode("held").alias("name"))
    ancestors = group_ancestors(group_parents(names.select("name").distinct(), settings))
    reached = names.join(ancestors, "name").groupBy("held", "ancestor").agg(
        F.max(F.col("name") == F.col("ancestor")).alias("own")
    )
    return (
        counts.join(reached, "held")
        .groupBy(F.col("ancestor").alias("name"), "username")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("own"))
        .groupBy("name")
        .agg(
            F.sum("n").alias("searches"),
            F.sum("own").alias("own_searches"),
            F.count(F.lit(1)).alias("accounts"),
        )
    )
