"""Least squares on many factors, without leaving Spark's aggregates.

A group's rows are reduced to means and covariances of all pairs of columns,
which merge across tasks like sums. A small solver in column expressions then
inverts the matrix of correlations by elimination, so any number of groups is
fitted in one shuffle of partial states.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A factor whose variance is explained by the others to within this share can't be told apart from them.
DEPENDENT = 1e-10
#: An unexplained share of the outcome's variance below this is rounding.
ROUNDING = 1e-12


def _eliminated(matrix: Column, factors: int) -> Column:
    """The matrix after elimination of the first ``factors`` rows, or null if they depend on one another.

    Their block becomes its inverse, the last column the coefficients, and the
    last corner the share of the outcome's variance that is left.
    """

    def step(m: Column, p: Column) -> Column:
        pivot = m[p][p]

        def cell(v: Column, i: Column, j: Column) -> Column:
            cross = F.when(j == p, -m[i][p] / pivot).otherwise(v - m[i][p] * m[p][j] / pivot)
            return F.when(i != p, cross).when(j == p, 1 / pivot).otherwise(v / pivot)

        swept = F.transform(m, lambda row, i: F.transform(row, lambda v, j: cell(v, i, j)))
        return F.when(pivot > DEPENDENT, swept)

    return F.aggregate(F.sequence(F.lit(0), F.lit(factors - 1)), matrix, step)


def fit_factors(rows: DataFrame, outcome: str, factors: Sequence[str], by: Sequence[str] = (), ridge: float = 0.0) -> DataFrame:
    """One row per group: n, intercept, and arrays ``coefficients`` and ``std_errors`` in the order of ``factors``.

    Also ``intercept_error`` and ``r2``, the share of the outcome's variance
    explained (null if it has none). Only rows with all values count. Groups with
    no more rows than coefficients, or whose factors depend on one another, are
    absent. ``ridge`` adds that share to each factor's variance, which draws
    coefficients towards 0 where rows are few.
    """
    names, k = [*factors, outcome], len(factors)
    whole = rows.dropna(subset=names)
    cells = [F.covar_pop(F.col(names[min(i, j)]).cast("double"), F.col(names[max(i, j)]).cast("double")) for i in range(k + 1) for j in range(k + 1)]
    table = F.array(*(F.array(*cells[i * (k + 1) : (i + 1) * (k + 1)]) for i in range(k + 1)))
    sums = whole.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.avg(F.col(f).cast("double")) for f in names)).alias("_mean"), table.alias("_cov")
    )
    sums = sums.filter(F.col("n") > k + 1)
    spread = F.transform("_cov", lambda row, i: F.when(row[i] > 0, F.sqrt(row[i])).otherwise(1.0))
    sums = sums.withColumn("_sd", spread)
    scaled = F.transform(
        "_cov",
        lambda row, i: F.transform(row, lambda v, j: v / F.col("_sd")[i] / F.col("_sd")[j] + F.when((i == j) & (i < k), ridge).otherwise(0.0)),
    )
    solved = sums.withColumn("_m", _eliminated(scaled, k)).filter(F.col("_m").isNotNull())

    sd, mean, m = F.col("_sd"), F.col("_mean"), F.col("_m")
    places = F.sequence(F.lit(0), F.lit(k - 1))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    noise = F.when(m[k][k] > ROUNDING, m[k][k] * sd[k] * sd[k]).otherwise(0.0) * F.col("n") / (F.col("n") - k - 1)
    # Variance of the mean's part of the intercept: the factors' means through the inverse.
    pull = total(F.transform(places, lambda i: total(F.transform(places, lambda j: mean[i] / sd[i] * m[i][j] * mean[j] / sd[j]))))
    found = solved.withColumns(
        {
            "coefficients": F.transform(places, lambda i: m[i][k] * sd[k] / sd[i]),
            "std_errors": F.transform(places, lambda i: F.sqrt(noise * m[i][i] / F.col("n")) / sd[i]),
            "intercept_error": F.sqrt(noise * (1 + pull) / F.col("n")),
            "r2": F.when(F.col("_cov")[k][k] > 0, 1 - m[k][k]),
        }
    )
    intercept = mean[k] - total(F.transform(places, lambda i: F.col("coefficients")[i] * mean[i]))
    return found.select(*by, "n", intercept.alias("intercept"), "coefficients", "intercept_error", "std_errors", "r2")


def factor_rows(fit: DataFrame, factors: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """A row per coefficient of each fit: (factor, coefficient, std_error, t_value), and the fit's n and r2."""
    entry = lambda name, value, error: F.struct(F.lit(name).alias("factor"), value.alias("coefficient"), error.alias("std_error"))
    entries = [entry("intercept", F.col("intercept"), F.col("intercept_error"))]
    entries += [entry(f, F.col("coefficients")[i], F.col("std_errors")[i]) for i, f in enumerate(factors)]
    rows = fit.select(*by, F.inline(F.array(*entries)), "n", "r2")
    t_value = F.when(F.col("std_error") > 0, F.col("coefficient") / F.col("std_error"))
    return rows.select(*by, "factor", "coefficient", "std_error", t_value.alias("t_value"), "n", "r2")
