"""Column expressions over `array<double>` vectors.

Expressions are unrolled per dimension so Spark can use code generation; higher-order array
functions are interpreted.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(value: float) -> str:
    """Format a finite double as an exact SQL literal. The suffix prevents parsing as a decimal."""
    return f"{float(value)!r}D"


def sql_array(elements: Iterable[str]) -> Column:
    """Build an array column from SQL expressions with one parser call, regardless of length."""
    return F.expr(f"array({', '.join(elements)})")


def all_finite(vector: Column | str) -> Column:
    """Check that the vector is non-empty with no null, NaN or infinite elements. Never null."""
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    no_null_or_nan = ~F.array_contains(vector, float("nan"))
    bounded = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    return F.coalesce(no_null_or_nan & bounded, F.lit(False))


def is_vector(vector: Column | str, dims: int) -> Column:
    """Check that the array contains exactly `dims` finite numbers. Never null."""
    return F.array_size(vector).eqNullSafe(dims) & all_finite(vector)


def squared_distance(left: str, right: str, dims: int) -> Column:
    """Return the squared Euclidean distance between two vectors given as SQL expressions."""
    return F.expr(
        sql_sum(f"pow({left}[{dim}] - {right}[{dim}], 2)" for dim in range(dims))
    )


def sql_sum(terms: Iterable[str], chunk_size: int = 64) -> str:
    """Build a SQL sum of the terms in order, parenthesized in chunks to limit expression depth."""
    terms = list(terms)
    chunks = (
        " + ".join(terms[i : i + chunk_size]) for i in range(0, len(terms), chunk_size)
    )
    return " + ".join(f"({chunk})" for chunk in chunks)


def aggregate_per_dimension(aggregate: str, vector: str, dims: int) -> Column:
    """Apply a SQL aggregate such as `avg` to each dimension and return a vector."""
    return sql_array(f"{aggregate}({vector}[{dim}])" for dim in range(dims))


def scatter(vector: str, dims: int) -> Column:
    """Aggregate the sum of squared distances from the vectors to their mean in a single pass."""
    variance = sql_sum(f"var_pop({vector}[{dim}])" for dim in range(dims))
    return F.count("*") * F.expr(variance)
