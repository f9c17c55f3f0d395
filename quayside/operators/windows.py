"""Window functions over groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.workspace import materialize

MIN_SLICE_ROWS = 100_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

_ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be computed per slice, defined by four SQL templates.

    ``local`` computes the result within a slice, ``summary`` aggregates a slice, ``carry`` is a window function
    over a group's slice summaries, and ``combine`` merges the local result with the carry-over value.
    """

    value: str
    local: str
    summary: str
    carry: str
    combine: str


def _make_offset_function(
    value: str, offset_function: str, boundary_aggregate: str
) -> WindowFunction:
    # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row in the slice.
    wrapped_value = "named_struct('value', {value})"
    return WindowFunction(
        value,
        local=f"{offset_function}({wrapped_value}) OVER ({{window}})",
        summary=f"{boundary_aggregate}({wrapped_value}, {{place}})",
        carry=f"{offset_function}({{summary}}) OVER ({{window}})",
        combine="coalesce({local}, {carry}).value",
    )


def _make_running_aggregate(value: str, aggregate: str, combine: str) -> WindowFunction:
    return WindowFunction(
        value,
        local=f"{aggregate}({{value}}) OVER ({{window}} {_ROWS_THROUGH_CURRENT})",
        summary=f"{aggregate}({{value}})",
        carry=f"{aggregate}({{summary}}) OVER ({{window}} {_ROWS_BEFORE_CURRENT})",
        combine=combine,
    )


def lag(value: str) -> WindowFunction:
    """Build a window function that returns ``value`` from the group's previous row."""
    return _make_offset_function(value, "lag", "max_by")


def lead(value: str) -> WindowFunction:
    """Build a window function that returns ``value`` from the group's next row."""
    return _make_offset_function(value, "lead", "min_by")


def running_sum(value: str) -> WindowFunction:
    """Build a running sum per group, including the current row. ``value`` must never be null."""
    return _make_running_aggregate(value, "sum", "{local} + coalesce({carry}, 0)")


def running_min(value: str) -> WindowFunction:
    """Build a running minimum per group, including the current row."""
    return _make_running_aggregate(value, "min", "least({local}, {carry})")


class SlicedWindow:
    """A ``PARTITION BY keys ORDER BY order`` window that splits skewed groups into consecutive slices.

    Slice boundaries are chosen from a sample of ``rows``. Each slice is a separate window partition, and one
    summary row per slice propagates results across boundaries, so results are exact regardless of the sample.
    With no skewed groups, this is a regular window. ``order`` must be unique within a group; nulls sort first.

    ``rows`` is scanned up to twice to choose the boundaries, so it should be cheap to read.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = ", ".join(order)
        self._group = f"struct({', '.join(keys)})"
        self._place = f"struct({self._order})"
        self._max_cuts = SLICES_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._cuts = self._choose_cuts(rows)

    @property
    def is_sliced(self) -> bool:
        return self._cuts is not None

    def add(self, rows: DataFrame, **columns: WindowFunction) -> DataFrame:
        """Add the given window columns to ``rows``, which need not be the DataFrame that was sampled."""
        if not self.is_sliced:
            return rows.selectExpr(
                "*", *self._results(columns, self._keys, carried=False)
            )
        sliced = self.with_slices(rows)
        return sliced.join(
            self._carries(sliced, columns), ["_group", "_slice"], "left"
        ).selectExpr(
            *rows.columns,
            *self._results(columns, [*self._keys, "_slice"], carried=True),
        )

    def _choose_cuts(self, rows: DataFrame) -> DataFrame | None:
        """Return sorted boundaries per skewed group (at most ``_max_cuts`` in total), or None if there are none."""
        row_count = rows.count()
        rows_per_slice = max(MIN_SLICE_ROWS, 2 * row_count // self._max_cuts)
        if row_count <= rows_per_slice:
            return None
        stride = max(rows_per_slice // SAMPLES_PER_SLICE, 1)
        sort_keys = rows.selectExpr(
            f"{self._group} AS _group", f"{self._place} AS place"
        )
        boundaries = (
            sort_keys.filter(f"pmod(xxhash64(_group, place), {stride}) = 0")
            .distinct()
            .selectExpr(
                "*", "row_number() OVER (PARTITION BY _group ORDER BY place) AS rank"
            )
            .filter(f"rank % {SAMPLES_PER_SLICE} = 0")
            .limit(self._max_cuts)
            .groupBy("_group")
            .agg(F.expr("sort_array(collect_list(place)) AS _cuts"))
        )
        boundaries = materialize(boundaries, "window-cuts")
        return None if boundaries.isEmpty() else boundaries

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, by binary search; null in unsliced groups."""
        steps = ", ".join(
            str(2**power) for power in reversed(range(self._max_cuts.bit_length()))
        )
        binary_search = f"""aggregate(
            array({steps}), 0, (seen, step) -> if(get(_cuts, seen + step - 1) <= {self._place}, seen + step, seen))"""
        return (
            rows.selectExpr("*", f"{self._group} AS _group")
            .join(F.broadcast(self._cuts), "_group", "left")
            .selectExpr("*", f"if(_cuts IS NULL, NULL, {binary_search}) AS _slice")
            .drop("_cuts")
        )

    def _carries(
        self, sliced: DataFrame, columns: dict[str, WindowFunction]
    ) -> DataFrame:
        """Return each slice's carry-over values. The result has at most two rows per boundary, so it is broadcast."""
        window = "PARTITION BY _group ORDER BY _slice"
        summaries = [
            F.expr(f.summary.format(value=f.value, place=self._place)).alias(n)
            for n, f in columns.items()
        ]
        carry_exprs = [
            f"{f.carry.format(summary=name, window=window)} AS _carry_{name}"
            for name, f in columns.items()
        ]
        slices = (
            sliced.filter("_slice IS NOT NULL")
            .groupBy("_group", "_slice")
            .agg(*summaries)
        )
        return F.broadcast(slices.selectExpr("_group", "_slice", *carry_exprs))

    def _results(
        self, columns: dict[str, WindowFunction], partition: list[str], carried: bool
    ) -> list[str]:
        window = f"PARTITION BY {', '.join(partition)} ORDER BY {self._order}"
        results = []
        for name, function in columns.items():
            local = function.local.format(value=function.value, window=window)
            result = function.combine.format(
                local=local, carry=f"_carry_{name}" if carried else "NULL"
            )
            results.append(f"{result} AS {name}")
        return results
