"""Skew-resistant window operations that distribute each key's ordered rows across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in one task, which fails when one symbol or one
partition holds a third of the table. ``Sequences`` splits each key's ordered rows into segments of
bounded size, evaluates windows per segment, and passes only small summaries across boundaries:

* ``borrow`` replicates the few rows next to each boundary, for lags and sliding frames;
* ``compare`` filters rows by lag and lead values, resolving only boundary rows in a second pass;
* ``running`` seeds each segment with the aggregate of the preceding ones, for cumulative aggregates;
* ``runs`` finds runs within each segment (gaps and islands) and merges partial runs across boundaries.

Results are independent of boundary placement.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.defaults import MINUTE
from tickloom.functions.clock import period_number, plus_seconds
from tickloom.functions.columns import (
    ColumnOrName,
    alias_columns,
    as_column,
    is_true,
    int_divide,
    struct_of,
)
from tickloom.primitives.cuts import (
    SEGMENT_COLUMN,
    assign_segments,
    sample_boundaries,
    get_segment_rows,
)

Aggregate = Callable[[str], Column]

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
AggregateSpec = tuple[Aggregate, ColumnOrName]

# Takes the previous and current rows as structs and returns whether they belong to the same run.
RunPredicate = Callable[[Column, Column], Column]

_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class Sequences:
    """A DataFrame with one ordered sequence per key, split into numbered segments.

    The first order column must not be null. ``is_cut`` matches rows whose key may span multiple
    segments, and is ``None`` if no key does. ``has_large_ties`` indicates that more rows share
    the same sort key than fit in one segment.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None
    has_large_ties: bool = False

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        step_seconds: int = MINUTE,
        max_steps: int | None = None,
        look_back: int = 0,
        look_ahead: int = 0,
    ) -> Sequences:
        """Segment by fixed time intervals. Suited to data with at most one row per key and step, such as bars.

        Each segment also includes overlap rows up to ``look_back`` seconds before it and ``look_ahead`` after it.
        """
        segment_rows = get_segment_rows(df)
        segment_seconds = step_seconds * min(segment_rows, max_steps or segment_rows)
        primary_segment = period_number(order_cols[0], segment_seconds)
        if not look_back and not look_ahead:
            return cls(
                _with_segment(df, primary_segment), keys, order_cols, F.lit(True)
            )
        first_segment = period_number(
            plus_seconds(order_cols[0], -look_ahead), segment_seconds
        )
        last_segment = period_number(
            plus_seconds(order_cols[0], look_back), segment_seconds
        )
        exploded_df = df.withColumn(
            SEGMENT_COLUMN, F.explode(F.sequence(first_segment, last_segment))
        )
        return cls(
            exploded_df.withColumn(
                _OVERLAP_COLUMN, F.col(SEGMENT_COLUMN) != primary_segment
            ),
            keys,
            order_cols,
            F.lit(True),
        )

    @classmethod
    def by_number(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> Sequences:
        """Segment by ranges of an integer column that rarely repeats within a key, such as an offset."""
        return cls(
            _with_segment(df, int_divide(order_cols[0], get_segment_rows(df))),
            keys,
            order_cols,
            F.lit(True),
        )

    @classmethod
    def by_sample(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        source: DataFrame | None = None,
    ) -> Sequences:
        """Split only large keys, at sampled boundaries. Suited to raw data with any distribution over time.

        Pass ``source`` to sample a cheaper DataFrame with the same keys and order instead of ``df``.
        """
        key_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.struct(key_hash.alias("key_hash"), *order_cols)
        boundaries = sample_boundaries(df if source is None else source, sort_key)
        single_segment_df = _with_segment(df, F.lit(0))
        if not boundaries:
            return cls(single_segment_df, keys, order_cols, is_cut=None)
        is_split_key = key_hash.isin(
            sorted({boundary.key_hash for boundary in boundaries})
        )
        return cls(
            assign_segments(single_segment_df, sort_key, boundaries),
            keys,
            order_cols,
            is_split_key,
            has_large_ties=len(set(boundaries)) < len(boundaries),
        )

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single segment, including its overlap rows."""
        return Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(*self.order)

    def extend(self, **columns: Column) -> Sequences:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: ColumnOrName) -> Sequences:
        return replace(self, rows=self._own_rows().where(condition))

    def distinct(self) -> Sequences:
        """Deduplicate rows. The last order column must uniquely identify each distinct row.

        Duplicates are adjacent in a sorted segment, so a separate shuffle only pays off when there are very many.
        """
        if self.has_large_ties:
            return replace(self, rows=self.rows.distinct())
        id_col = self.order[-1]
        flagged_df = self.rows.withColumn(
            "_is_copy", F.equal_null(F.lag(id_col).over(self.window), id_col)
        )
        return replace(self, rows=flagged_df.where("NOT _is_copy").drop("_is_copy"))

    def table(self) -> DataFrame:
        """Return the DataFrame with any added columns, dropping overlap rows and segment metadata."""
        return self._own_rows().drop(SEGMENT_COLUMN, _OVERLAP_COLUMN)

    def borrow(self, before: int) -> Sequences:
        """Add overlap rows so ``window`` can look back ``before`` rows across any number of segment boundaries."""
        df = self._own_rows()
        if self.is_cut is None:
            return replace(self, rows=df)
        descending_window = Window.partitionBy(*self.keys, SEGMENT_COLUMN).orderBy(
            *map(F.desc, self.order)
        )
        ranked_df = df.where(self.is_cut).withColumn(
            "_place", F.row_number().over(descending_window)
        )
        tail_df = ranked_df.where(F.col("_place") <= before).drop("_place")
        # Replicate each trailing row to every segment that starts within the next ``before`` rows.
        following_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, before)
        )
        targets_df = tail_df.withColumn(
            SEGMENT_COLUMN,
            F.array_remove(
                F.collect_set(SEGMENT_COLUMN).over(following_window),
                F.col(SEGMENT_COLUMN),
            ),
        )
        overlap_df = targets_df.withColumns(
            {SEGMENT_COLUMN: F.explode(SEGMENT_COLUMN), _OVERLAP_COLUMN: F.lit(True)}
        )
        return replace(self, rows=df.unionByName(overlap_df))

    def compare(self, value_col: str, keep: Column, **offsets: int) -> DataFrame:
        """Add lag and lead values of a non-null column and return the rows that satisfy ``keep``.

        Each keyword maps an output column to a row offset, negative for a lag. Offsets outside the key give null.
        """
        df, window = self._own_rows(), self.window
        neighbours = {
            name: F.lead(value_col, offset).over(window)
            for name, offset in offsets.items()
        }
        if self.is_cut is not None:
            max_offset = max(map(abs, offsets.values()))
            at_boundary = F.isnull(
                F.lead(value_col, -max_offset).over(window)
            ) | F.isnull(F.lead(value_col, max_offset).over(window))
            df = df.withColumns({**neighbours, "_at_cut": at_boundary}).where(
                F.col("_at_cut") | keep
            )
            boundary_window = Window.partitionBy(
                *self.keys, _boundary_partition_key()
            ).orderBy(*self.order)
            neighbours = {
                name: F.coalesce(name, F.lead(value_col, offset).over(boundary_window))
                for name, offset in offsets.items()
            }
        return (
            df.withColumns(neighbours)
            .where(keep)
            .drop(SEGMENT_COLUMN, _OVERLAP_COLUMN, "_at_cut")
        )

    def running(self, exclusive: bool = False, **agg_specs: AggregateSpec) -> Sequences:
        """Add cumulative aggregates per key, excluding the current row if ``exclusive`` is set."""
        df = self._own_rows().withColumns(
            {name: as_column(value) for name, (_, value) in agg_specs.items()}
        )
        agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in agg_specs.items()}
        if self.is_cut is not None:
            preceding_window = (
                Window.partitionBy(*self.keys)
                .orderBy(SEGMENT_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            segment_totals_df = (
                df.where(self.is_cut)
                .groupBy(*self.keys, SEGMENT_COLUMN)
                .agg(*alias_columns(agg_exprs))
            )
            seeds_df = segment_totals_df.withColumns(
                {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
            )
            # Seed rows have null order columns, so they sort first in their segment.
            df = df.unionByName(
                seeds_df.withColumn(_OVERLAP_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        cumulative_window = self.window.rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else 0
        )
        return replace(
            self,
            rows=df.withColumns(
                {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
            ),
        )

    def runs(
        self,
        track: Sequence[str],
        continues: RunPredicate,
        keep: Column | None = None,
        **agg_specs: AggregateSpec,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows whose ``track`` columns satisfy ``continues``.

        The output has the keys, ``first_x`` and ``last_x`` for each tracked column, ``row_count`` and the
        requested aggregates. Only runs that satisfy ``keep`` are returned.
        """
        keep = F.lit(True) if keep is None else keep
        agg_specs = {"row_count": (F.sum, F.lit(1)), **agg_specs}
        endpoint_cols = {
            f"{endpoint}_{name}": F.col(name)
            for name in track
            for endpoint in ("first", "last")
        }
        agg_exprs = _run_aggregates(track, agg_specs)
        # At most two partial runs per segment touch a boundary. Only those can extend into other segments.
        is_candidate = F.col("_at_cut") | keep

        flagged_df = _mark_run_boundaries(
            self._own_rows(), self.window, F.struct(*track), F.struct(*track), continues
        )
        agg_input_df = flagged_df.withColumns(
            {
                **endpoint_cols,
                **{name: as_column(value) for name, (_, value) in agg_specs.items()},
            }
        )
        # Most rows are single-row runs, so filter those early to avoid the cost of aggregating them.
        candidates_df = agg_input_df.where(
            ~(F.col("_starts") & F.col("_ends")) | is_candidate
        )
        runs_df = _merge_runs(
            candidates_df, [*self.keys, SEGMENT_COLUMN], self.order, agg_exprs
        )
        if self.is_cut is not None:
            runs_df = self._join_at_cuts(
                runs_df.where(is_candidate), track, continues, agg_exprs
            )
        return runs_df.where(keep).select(*self.keys, *endpoint_cols, *agg_specs)

    def _join_at_cuts(
        self,
        partial_runs_df: DataFrame,
        track: Sequence[str],
        continues: RunPredicate,
        agg_exprs: list[Column],
    ) -> DataFrame:
        def continues_across_boundary(before: Column, after: Column) -> Column:
            return (before[SEGMENT_COLUMN] != after[SEGMENT_COLUMN]) & continues(
                before, after
            )

        def get_endpoint_row(endpoint: str) -> Column:
            return struct_of(
                **{SEGMENT_COLUMN: SEGMENT_COLUMN},
                **{name: f"{endpoint}_{name}" for name in track},
            )

        keyed_df = partial_runs_df.withColumns(
            {"_inner": _boundary_partition_key(), "_piece": F.col("_run")}
        )
        partition_cols = [*self.keys, "_inner"]
        order_cols = [SEGMENT_COLUMN, "_piece"]
        flagged_df = _mark_run_boundaries(
            keyed_df,
            Window.partitionBy(*partition_cols).orderBy(*order_cols),
            get_endpoint_row("first"),
            get_endpoint_row("last"),
            continues_across_boundary,
        )
        return _merge_runs(flagged_df, partition_cols, order_cols, agg_exprs)

    def _own_rows(self) -> DataFrame:
        return self.rows.where(~F.col(_OVERLAP_COLUMN))


def _with_segment(df: DataFrame, segment: Column) -> DataFrame:
    return df.withColumns({SEGMENT_COLUMN: segment, _OVERLAP_COLUMN: F.lit(False)})


def _boundary_partition_key() -> Column:
    """Return a partition key that co-locates a key's few boundary rows and keeps all others in their segments."""
    return F.when(~F.col("_at_cut"), F.col(SEGMENT_COLUMN))


def _mark_run_boundaries(
    partial_runs_df: DataFrame,
    window: WindowSpec,
    first_row: Column,
    last_row: Column,
    continues: RunPredicate,
) -> DataFrame:
    """Add ``_starts``, ``_ends`` and ``_at_cut`` flags to each partial run, given its first and last rows as structs."""
    neighbours_df = partial_runs_df.withColumns(
        {
            "_before": F.lag(last_row).over(window),
            "_after": F.lead(first_row).over(window),
        }
    )
    prev_row = F.col("_before")
    next_row = F.col("_after")
    return neighbours_df.withColumns(
        {
            "_starts": F.isnull(prev_row) | ~is_true(continues(prev_row, first_row)),
            "_ends": F.isnull(next_row) | ~is_true(continues(last_row, next_row)),
            "_at_cut": F.isnull(prev_row) | F.isnull(next_row),
        }
    )


def _run_aggregates(
    track: Sequence[str], agg_specs: Mapping[str, AggregateSpec]
) -> list[Column]:
    """Build the aggregate expressions that merge flagged partial runs into a single run."""
    endpoint_exprs = {
        f"{endpoint}_{name}": F.max(F.when(is_endpoint, F.col(f"{endpoint}_{name}")))
        for endpoint, is_endpoint in (
            ("first", F.col("_starts")),
            ("last", F.col("_ends")),
        )
        for name in track
    }
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in agg_specs.items()}
    return alias_columns({**endpoint_exprs, **agg_exprs, "_at_cut": F.max("_at_cut")})


def _merge_runs(
    flagged_df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_exprs: list[Column],
) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged_df.withColumn("_run", F.count_if("_starts").over(cumulative_window))
        .groupBy(*partition_cols, "_run")
        .agg(*agg_exprs)
    )
