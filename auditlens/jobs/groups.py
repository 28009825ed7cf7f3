"""Jobs about groups: ids, order, inferred parents, the group table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.jobs.params import EXAMPLE, JobParams, audit
from auditlens.operators import counts as C
from auditlens.operators import grouptree as GT
from auditlens.operators.filters import in_window
from auditlens.operators.patterns import pattern_pairs
from auditlens.functions import groups as G
from auditlens.session import checkpoint_root


def _window_groups(spark: SparkSession, data_dir: str, p: JobParams) -> DataFrame:
    return C.usage_by_group(audit(spark, data_dir), p.window(), p.settings)


def group_id(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Short id of every group name in the log."""
    names = audit(spark, data_dir).select(F.explode("groups").alias("name")).where(
        F.col("name").isNotNull()
    ).distinct()
    return GT.group_ids(names)


def teams_first_order(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The window's group names, teams first, numbered."""
    return GT.teams_first_order(GT.group_names(_window_groups(spark, data_dir, p)), p.settings)


def group_parent(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Inferred parent of each group name in the window."""
    return GT.group_parents(GT.group_names(_window_groups(spark, data_dir, p)), p.settings)


def group_has_children(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Whether some group in the window chose each group as parent."""
    names = GT.group_names(_window_groups(spark, data_dir, p))
    return GT.group_has_children(GT.group_parents(names, p.settings))


def group_pivot(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Per group: searches per report dataset and in total."""
    return GT.group_pivot(_window_groups(spark, data_dir, p), p.settings)


def group_tree(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The ordered group table with ids, counts and parent links."""
    return GT.group_tree(_window_groups(spark, data_dir, p), p.settings)


def group_ancestry(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Top ancestor and depth of each group in the window."""
    names = GT.group_names(_window_groups(spark, data_dir, p))
    return GT.group_ancestry(GT.group_parents(names, p.settings))


def group_subtree_usage(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Searches and accounts of each group in the window with everything below it."""
    return GT.group_subtree_usage(audit(spark, data_dir), p.window(), p.settings)


def group_catalog(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Every group seen, with events, users and active period."""
    return C.group_catalog(audit(spark, data_dir))


def group_filtered_totals(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """For every group name in the log, the window's searches its text filter finds.

    The names and the counts per group text are checkpointed, so the log is read
    once for each.
    """
    checkpoint_root(spark)
    events = audit(spark, data_dir)
    names = (
        events.select(F.explode("groups").alias("pattern"))
        .where(F.col("pattern").isNotNull())
        .distinct()
        .checkpoint()
    )
    listed = in_window(events, p.window()).select(
        "id", F.filter("groups", lambda g: g.isNotNull()).alias("groups")
    )
    per_text = (
        C.count_events(listed, "groups", name="n")
        .select(G.group_text("groups").alias("text"), "n")
        .checkpoint()
    )
    found = pattern_pairs(names, per_text.select("text")).join(per_text, "text")
    sums = found.groupBy("pattern").agg(F.sum("n").alias("searches"))
    return names.join(sums, "pattern", "left").select(
        F.col("pattern").alias("name"), F.coalesce("searches", F.lit(0)).cast("long").alias("searches")
    )
