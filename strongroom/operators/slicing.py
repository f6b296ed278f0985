"""Source slicing: select a subset of transactions and every source row they reference, directly or transitively.

Traversal follows the model's steps in one direction only, so a customer's other orders are excluded.
Each row is evaluated independently, including superseded rows, and null references match nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date, datetime
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from strongroom.functions.instants import instant
from strongroom.model import Model, Source, Step
from strongroom.operators.frames import fits_broadcast, union_all
from strongroom.operators.joins import (
    selective_semi_join,
    lookup_join,
    most_matching,
    prefilter_by_keys,
)
from strongroom.operators.records import all_not_null, drop_null_keys
from strongroom.session import map_concurrently

SourceFrames = Mapping[Source, DataFrame]
# Persists and returns one source's result, so that later steps do not recompute it.
PersistFn = Callable[[Source, DataFrame], DataFrame]


@dataclass(frozen=True)
class PlannedSlice:
    """The day to slice and the timestamp of the extract to read from each source that has one."""

    day: date
    extract_times: Mapping[Source, datetime]


def slice_sources(
    source_dfs: SourceFrames, model: Model, day: date | None, keep: PersistFn
) -> dict[Source, DataFrame]:
    """Filter each source to the rows reachable from one day's transactions, keeping duplicates and dropping null keys.

    If ``day`` is None, all transactions are kept, but rows that are not reachable from any are still excluded.
    """
    exit_stack = ExitStack()

    def filter_referenced(
        df: DataFrame, keys_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if day is not None:
            return selective_semi_join(df, keys_df.distinct())
        return exit_stack.enter_context(most_matching(df, keys_df.distinct()))

    def rebalance_and_persist(source: Source, df: DataFrame) -> DataFrame:
        # Rebalance large sources, or each of the many scan tasks would write a tiny file.
        return keep(
            source, df if fits_broadcast(source_dfs[source]) else df.hint("rebalance")
        )

    candidate_dfs = {
        source: drop_null_keys(df, source) for source, df in source_dfs.items()
    }
    if day is None:
        with exit_stack:
            return _traverse_references(
                candidate_dfs, model, filter_referenced, (), keep
            )
    candidate_dfs[model.slice_root] = candidate_dfs[model.slice_root].filter(
        col(model.slice_column) == lit(day)
    )
    return _traverse_references(
        candidate_dfs, model, filter_referenced, (), rebalance_and_persist
    )


def prefilter_sources(
    source_dfs: SourceFrames,
    model: Model,
    planned_slices: Sequence[PlannedSlice],
    keep: PersistFn,
) -> dict[Source, DataFrame]:
    """Prefilter each source, in one scan, to its null-key rows and a small superset of the planned slices.

    `slice_sources` produces the same planned slices from the prefiltered rows as from the full sources. A source
    is returned unfiltered if it is small, or if the slices reference too many of its keys.
    """
    large_sources = {
        source for source in model.sources if not fits_broadcast(source_dfs[source])
    }
    result_dfs, visited_dfs = dict(source_dfs), {}
    if not large_sources:
        return result_dfs

    def build_planned_day_predicate(root: Source) -> Column:
        is_planned = lit(False)
        for plan in planned_slices:
            if extract_ts := plan.extract_times.get(root):
                is_planned |= (col("extract_ts") == instant(extract_ts)) & (
                    col(model.slice_column) == lit(plan.day)
                )
        return is_planned

    def get_referenced_keys(step: Step) -> DataFrame:
        """Return the keys that a step references, each paired with the target extracts a slice will look it up in."""
        ts_pairs = {
            (plan.extract_times.get(step.origin), plan.extract_times.get(step.target))
            for plan in planned_slices
        }
        target_times = [
            when(col("extract_ts") == instant(origin_ts), instant(target_ts))
            for origin_ts, target_ts in filter(all, ts_pairs)
        ]
        return (
            drop_null_keys(visited_dfs[step.origin], step.origin)
            .select(
                explode(array(*target_times).cast("array<timestamp>")),
                *step.origin.key_of(step.via),
            )
            .toDF("extract_ts", *step.target.key_of(step.via))
            .dropna()
        )

    def prefilter_source(source: Source) -> None:
        df = source_dfs[source]
        has_null_key = ~all_not_null(source.key)
        if source == model.slice_root:
            filtered_df = df.filter(build_planned_day_predicate(source) | has_null_key)
        elif source in large_sources:
            keys_df = union_all(
                get_referenced_keys(step)
                for step in model.steps
                if step.target == source
            )
            filtered_df = prefilter_by_keys(df, keys_df, also=has_null_key)
        else:
            filtered_df = None
        if filtered_df is not None and source in large_sources:
            filtered_df = result_dfs[source] = keep(source, filtered_df)
        visited_dfs[source] = df if filtered_df is None else filtered_df

    (root,) = (source for source in model.sources if source == model.slice_root)
    prefilter_source(root)
    for level in _dependency_levels(model):
        targets = [
            source for source in model.sources if source in level and source != root
        ]
        map_concurrently(source_dfs[root].sparkSession, prefilter_source, targets)
    return result_dfs


def propagate_earliest_mark(
    source_dfs: SourceFrames,
    model: Model,
    mark: Column,
    keep: PersistFn,
    *,
    with_attributes: bool = False,
) -> dict[Source, DataFrame]:
    """Return each row's key and reference columns, with the minimum ``mark`` propagated to it as ``reached_at``.

    ``mark`` is evaluated on the transactions, and nulls are not propagated. With the transaction
    date as the mark, a single pass finds the first daily slice that contains each row.
    ``with_attributes`` also keeps the columns that the model's satellites need.
    """

    def join_earliest_mark(
        df: DataFrame, keys_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        marks_df = (
            keys_df.filter("reached_at IS NOT NULL")
            .groupBy(*join_keys)
            .agg(F.min("reached_at").alias("reached_at"))
        )
        return lookup_join(df, marks_df, join_keys, "left")

    def select_columns(source: Source) -> DataFrame:
        mark_cols = [mark.alias("reached_at")] if source == model.slice_root else []
        extra_cols = (
            (source.envelope.record_id, *source.attributes) if with_attributes else ()
        )
        return drop_null_keys(source_dfs[source], source).select(
            *source.key, *source.references, *extra_cols, *mark_cols
        )

    return _traverse_references(
        {source: select_columns(source) for source in model.sources},
        model,
        join_earliest_mark,
        ("reached_at",),
        keep,
    )


def _traverse_references(
    source_dfs: SourceFrames,
    model: Model,
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    propagated_cols: tuple[str, ...],
    keep: PersistFn,
) -> dict[Source, DataFrame]:
    """Starting from the transactions, apply ``join_fn`` to each source and the keys that reference it."""
    (root,) = (source for source in model.sources if source == model.slice_root)
    result_dfs = {root: keep(root, source_dfs[root])}

    def visit_source(target: Source) -> DataFrame:
        steps = [step for step in model.steps if step.target == target]
        join_keys = list(target.key_of(steps[0].via))
        keys_df = union_all(
            result_dfs[step.origin]
            .select(*step.origin.key_of(step.via), *propagated_cols)
            .toDF(*join_keys, *propagated_cols)
            for step in steps
        )
        return keep(target, join_fn(source_dfs[target], keys_df, join_keys))

    for level in _dependency_levels(model):
        targets = [
            source for source in model.sources if source in level and source != root
        ]
        result_dfs.update(
            zip(
                targets,
                map_concurrently(source_dfs[root].sparkSession, visit_source, targets),
                strict=True,
            )
        )
    return result_dfs


def _dependency_levels(model: Model) -> Iterator[tuple[Source, ...]]:
    """Yield groups of sources in topological order, each depending only on earlier groups."""
    sorter = TopologicalSorter()
    for step in model.steps:
        sorter.add(step.target, step.origin)
    sorter.prepare()
    while sorter.is_active():
        level = sorter.get_ready()
        yield level
        sorter.done(*level)
