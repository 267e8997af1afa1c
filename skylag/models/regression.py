"""Per-carrier least-squares regression of arrival delay, computed from exact Gram matrices."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null
from skylag.operators.casts import cast_columns

# Maps each predictor column to the output column for its coefficient.
_PREDICTORS = {
    "depdelay": "per_depdelay",
    "taxiout": "per_taxiout",
    "distance": "per_mile",
}


def fit_arrival_delay_models(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Regress ``arrdelay`` on departure delay, taxi-out time and distance for each carrier.

    The coefficients and ``rmse`` are null where the solution is not unique. A single pass over the
    flights computes each carrier's 5 x 5 Gram matrix. It is solved in exact rational arithmetic, so
    detecting collinear predictors needs no numerical tolerance.
    """
    variables = [*_PREDICTORS, "arrdelay"]
    typed_df = cast_columns(flights, dict.fromkeys(variables, "int"))
    gram_df = _compute_gram_matrices(typed_df, "uniquecarrier", variables)
    fitted_df = (
        gram_df.withColumn("flights", F.expr("bigint(matrix[0][0])"))
        .where(F.col("flights") >= min_flights)
        .withColumn("fit", _make_least_squares_udf()("matrix"))
    )
    output_names = ["intercept", *_PREDICTORS.values(), "rmse"]
    output_cols = [F.get("fit", i).alias(name) for i, name in enumerate(output_names)]
    return fitted_df.select("uniquecarrier", "flights", *output_cols)


def _compute_gram_matrices(
    df: DataFrame, key: str, variables: Sequence[str]
) -> DataFrame:
    """Compute the exact Gram ``matrix`` of a constant 1 and the 32-bit ``variables`` per ``key``.

    The sums can overflow 64 bits, and summing decimals row by row is slow. Each partition therefore
    sums the upper and lower 32 bits of the products as longs, and only those partial sums are
    converted to decimals.
    """
    factors = ["1L", *variables]
    indices = range(len(factors))
    products = {
        f"product_{i}_{j}": f"bigint({factors[i]}) * {factors[j]}"
        for i, j in combinations_with_replacement(indices, 2)
    }
    partial_aggs, final_aggs = [], []
    for name, product in products.items():
        partial_aggs += [
            F.expr(f"sum(shiftright({product}, 32)) AS {name}_upper"),
            F.expr(f"sum(({product}) & {2**32 - 1}) AS {name}_lower"),
        ]
        partition_sum = f"CAST({name}_upper AS decimal(19)) * {2**32} + {name}_lower"
        final_aggs.append(F.expr(f"sum({partition_sum}) AS {name}"))
    matrix = F.array(
        *(
            F.array(*(f"product_{min(i, j)}_{max(i, j)}" for j in indices))
            for i in indices
        )
    )
    return (
        df.select(key, *variables, F.spark_partition_id().alias("task"))
        .where(all_not_null(key, *variables))
        .groupBy(key, "task")
        .agg(*partial_aggs)
        .groupBy(key)
        .agg(*final_aggs)
        .select(key, matrix.alias("matrix"))
    )


def _make_least_squares_udf() -> Callable[[str], Column]:
    """Build a UDF that maps a Gram matrix (response variable last) to coefficients and RMSE.

    It is defined locally so that it is pickled by value and executors don't need this package.
    """

    def solve(matrix: Sequence[Sequence[int]]) -> list[float] | None:
        rows = [[Fraction(cell) for cell in row] for row in matrix]
        num_samples = rows[0][0]
        for i in range(len(rows) - 1):
            # In a Gram matrix, a zero pivot can only mean collinear predictors.
            if rows[i][i] == 0:
                return None
            pivot_row = [cell / rows[i][i] for cell in rows[i]]
            rows = [
                [cell - row[i] * p for cell, p in zip(row, pivot_row)] for row in rows
            ]
            rows[i] = pivot_row
        *coefficients, residual_sum_of_squares = (row[-1] for row in rows)
        return [
            *map(float, coefficients),
            float(residual_sum_of_squares / num_samples) ** 0.5,
        ]

    @F.pandas_udf("array<double>")
    def least_squares(matrices: pd.Series) -> pd.Series:
        return matrices.map(solve)

    return least_squares
