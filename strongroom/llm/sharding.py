"""Shard documents by clustering several metadata columns along a Hilbert curve.

A lexicographic sort only enables data skipping on the leading column. Adjacent points on a Hilbert curve are
close in every dimension, so each contiguous curve range covers a narrow range of every column, and readers
can prune on any of them using Parquet min/max statistics.

Every row gets a unique position, including duplicate rows and rows with a null id. Nulls sort first in each
dimension, and a null text has size 1. Ties on the curve are broken by text checksum and then id, so identical
texts in the same cell are adjacent. A shard boundary may still separate them, because balance takes priority.
Empty input produces no shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    broadcast,
    call_function,
    col,
    count,
    crc32,
    expr,
    from_json,
    greatest,
    inline,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
)

from strongroom.functions.arrays import count_leading_matches
from strongroom.llm.columns import evaluate_once, let, row_struct, text_or_empty
from strongroom.llm.ranking import with_global_rank
from strongroom.llm.storage import Workspace, materialize

BALANCE_MODES = ("rows", "bytes")
MAX_DIMENSIONS = 7
# Each dimension is bucketed into 2 ** BITS_PER_DIMENSION equal-frequency cells.
BITS_PER_DIMENSION = 8


def assign_shards(
    docs: DataFrame, dimensions: Sequence[Column | str], shards: int, law: str = "rows"
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``curve_index``, ``shard`` and ``slot`` in that shard.

    Args:
        dimensions: the columns or expressions to cluster by, of any orderable type.
        law: the balancing mode. With ``rows``, shard row counts differ by at most one. With ``bytes``, each
            shard is within one document of an equal share of the total size, where a document's size is the
            UTF-8 byte length of its text plus 1.
    """
    return _assign_shard_slots(
        docs, col("doc_id"), dimensions, shards, law
    ).withColumnRenamed("row", "doc_id")


def write_shards(
    docs: DataFrame,
    output_path: str,
    dimensions: Sequence[Column | str],
    shards: int,
    law: str = "bytes",
    rows_per_file: int = 100_000,
) -> None:
    """Write the rows as Parquet to new ``shard=<n>`` partitions, with one contiguous curve range per file.

    Multiple tasks can write to the same shard. An existing ``shard`` column in the input is replaced.
    """
    assigned_df = _assign_shard_slots(docs, row_struct(), dimensions, shards, law)
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    columns = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "shard"
    ]
    writer = sorted_df.select(*columns, "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(output_path)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert curve index of a point whose coordinates have ``bits`` bits each.

    Each level selects a sub-cube and updates the orientation for the next level, following Hamilton,
    "Compact Hilbert Indices" (2006).
    """
    n_dims = len(coordinates)
    n_corners = 1 << n_dims
    gray_codes = [step ^ (step >> 1) for step in range(n_corners)]
    inverse_gray_codes = lit([gray_codes.index(corner) for corner in range(n_corners)])
    entry_points = lit(
        [gray_codes[(step - 1) & ~1] if step else 0 for step in range(n_corners)]
    )
    directions = lit(
        [
            _count_trailing_ones((step - 1) | 1) % n_dims if step else 0
            for step in range(n_corners)
        ]
    )

    def rotate_left(corner: Column, shift: Column) -> Column:
        shifted = call_function("shiftleft", corner, shift)
        return shifted.bitwiseOR(shiftright(shifted, n_dims)).bitwiseAND(n_corners - 1)

    def build_state(index: Column, entry: Column, rotation: Column) -> Column:
        return struct(
            index.alias("index"), entry.alias("entry"), rotation.alias("turn")
        )

    def update_state(state: Column, level: Column) -> Column:
        corner = sum(
            bit_get(coord, level).cast("int") * (1 << axis)
            for axis, coord in enumerate(coordinates)
        )
        return let(
            inverse_gray_codes[
                rotate_left(corner.bitwiseXOR(state["entry"]), n_dims - state["turn"])
            ],
            lambda step: build_state(
                state["index"] * n_corners + step,
                state["entry"].bitwiseXOR(
                    rotate_left(entry_points[step], state["turn"])
                ),
                (state["turn"] + directions[step] + 1) % n_dims,
            ),
        )

    initial_state = build_state(lit(0).cast("long"), lit(0), lit(1 % n_dims))
    return aggregate(
        sequence(lit(bits - 1), lit(0), lit(-1)), initial_state, update_state
    )["index"]


def _count_trailing_ones(number: int) -> int:
    return (number ^ (number + 1)).bit_length() - 1


def _assign_shard_slots(
    docs: DataFrame,
    payload: Column,
    dimensions: Sequence[Column | str],
    shards: int,
    law: str,
) -> DataFrame:
    if (
        law not in BALANCE_MODES
        or shards < 1
        or not 1 <= len(dimensions) <= MAX_DIMENSIONS
    ):
        raise ValueError(
            f"sharding needs a law of {BALANCE_MODES}, a shard or more, and 1 to {MAX_DIMENSIONS} dimensions"
        )
    axes = {
        f"axis_{i}": col(value) if isinstance(value, str) else value
        for i, value in enumerate(dimensions)
    }
    with Workspace(docs.sparkSession, "sharding") as workspace:
        points_df = workspace.keep(
            docs.select(
                payload.alias("row"),
                (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
                crc32(text_or_empty()).alias("text_crc32"),
                col("doc_id").alias("tie"),
                *[value.alias(axis) for axis, value in axes.items()],
            )
        )
        row_count, total_size = points_df.agg(count("*"), F.sum("size")).first()
        cells = {
            f"cell_{axis}": _cell_index(col(axis), boundaries)
            for axis, boundaries in _compute_quantile_boundaries(
                points_df, list(axes), row_count
            ).items()
        }
        curve_index = hilbert_index([col(cell) for cell in cells], BITS_PER_DIMENSION)
        indexed_df = (
            points_df.select("*", evaluate_once(**cells))
            .withColumn("curve_index", curve_index)
            .drop(*axes, *cells)
        )
        ranked_df = with_global_rank(
            indexed_df, ["curve_index", "text_crc32", "tie"], "size"
        )

    position_sql, total = (
        ("rank", row_count)
        if law == "rows"
        else ("weight_before + size div 2", total_size)
    )
    shard = expr(
        f"int(cast({position_sql} AS decimal(38, 0)) * {shards} div {total or 1})"
    )
    sharded_df = materialize(ranked_df.withColumn("shard", shard), "shards")
    first_ranks_df = sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    # Safe to broadcast: there is only one row per shard.
    return sharded_df.join(broadcast(first_ranks_df), "shard").selectExpr(
        "row", "size", "text_crc32", "curve_index", "shard", "rank - first_rank AS slot"
    )


def _compute_quantile_boundaries(
    points_df: DataFrame, axes: list[str], row_count: int
) -> dict[str, Column]:
    """Return each axis's cell lower bounds as an array of exact quantiles, ranking all axes together."""
    axis_types = {axis: points_df.schema[axis].dataType for axis in axes}
    axis_structs = [
        struct(
            lit(axis_index).alias("number"),
            *[when(lit(a == axis), col(a)).alias(a) for a in axes],
        )
        for axis_index, axis in enumerate(axes)
    ]
    value_counts_df = (
        points_df.select(inline(array(*axis_structs))).groupBy("number", *axes).count()
    )

    def first_cell_sql(offset_sql: str) -> str:
        return f"((weight_before + {offset_sql} - number * {row_count}L) * {1 << BITS_PER_DIMENSION} + {row_count - 1}) div {max(row_count, 1)}"

    # Safe to collect: each axis has at most 2 ** BITS_PER_DIMENSION boundary values.
    quantiles = (
        with_global_rank(value_counts_df, ["number", *axes], "count")
        .withColumn(
            "n_cells", expr(f"int({first_cell_sql('count')} - {first_cell_sql('0')})")
        )
        .filter("n_cells > 0")
        .select("rank", "number", "n_cells", to_json(struct(*axes)).alias("json"))
        .collect()
    )
    boundaries = {}
    for axis_index, axis in enumerate(axes):
        json_values = ",".join(
            row.json
            for row in sorted(quantiles)
            if row.number == axis_index
            for _ in range(row.n_cells)
        )
        boundaries[axis] = from_json(
            lit(f"[{json_values}]"),
            f"array<struct<{axis}: {axis_types[axis].simpleString()}>>",
        )[axis]
    return boundaries


def _cell_index(value: Column, boundaries: Column) -> Column:
    """Return a value's cell index, using the middle cell if it spans several. Null maps to cell 0."""
    n_below = count_leading_matches(
        boundaries, lambda boundary: boundary.isNull() | (boundary < value)
    )
    n_at_or_below = count_leading_matches(
        boundaries, lambda boundary: boundary.isNull() | (boundary <= value)
    )
    return when(value.isNull(), 0).otherwise(
        shiftright(greatest(n_below + n_at_or_below - 1, lit(0)), 1)
    )
