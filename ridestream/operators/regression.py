"""Ordinary least squares with three regressors, over all rows or rolling.

A rolling fit covers the last ``max_rows`` rows.  Rows are numbered in order and cut into
blocks of that length, so every window is the end of one block and the start of the next:
each block is fitted together with the block before it, in a task of bounded size.  Sums run
from the border between the blocks outwards and hold only rows of the window, so a wild
value never outlives it.  They are kept around the medians in extended precision, because nearly
collinear inputs (distance and fare) would otherwise lose most digits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestream.functions.shipping import ship_with_tasks
from ridestream.operators.sequence import Running, running

ship_with_tasks(__name__)

COEFFICIENTS = ["beta0", "beta1", "beta2", "beta3", "stderr"]
# The regressors, then the value they explain.
INPUTS = ["x1", "x2", "x3", "y"]
PAIRS = [(i, j) for i in range(4) for j in range(i, 4)]
# Two-sided 0.975 quantile of the standard normal distribution.
Z_975 = 1.959963984540054
# The determinant of the regressors' correlations, below which they count as dependent.
DEPENDENT = 1e-11


def t_quantile_975(dof: np.ndarray) -> np.ndarray:
    """Two-sided 95 % quantile of Student's t with ``dof`` degrees of freedom.

    Cornish-Fisher expansion around the normal quantile (Abramowitz and
    Stegun 26.7.5); the error is below 1e-4 from 11 degrees of freedom on.
    """
    z = Z_975
    terms = [(z ** 3 + z) / 4, (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96,
             (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384,
             (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160]
    return z + sum(term / dof ** k for k, term in enumerate(terms, 1))


def least_squares(n: np.ndarray, means: np.ndarray, cross: np.ndarray, confidence: bool) -> pd.DataFrame:
    """Coefficients and standard error of many fits at once, null where the inputs do not determine them.

    ``means`` has the mean of every input per fit (fits, 4), ``cross`` the sums of products of deviations from
    them, in the order of ``PAIRS``.  With ``confidence``, coefficients that a t-test at
    95 % does not tell from zero are set to zero.
    """
    n = np.asarray(n, np.longdouble)
    full = np.zeros((len(n), 4, 4), np.longdouble)
    for column, (i, j) in enumerate(PAIRS):
        full[:, i, j] = full[:, j, i] = cross[:, column]
    with np.errstate(all="ignore"):
        spread = np.sqrt(np.einsum("kii->ki", full))
        r = full / spread[:, :, None] / spread[:, None, :]
        a, b, c = r[:, 0, 1], r[:, 0, 2], r[:, 1, 2]
        inverse = np.empty((len(n), 3, 3), np.longdouble)
        inverse[:, 0, 0], inverse[:, 1, 1], inverse[:, 2, 2] = 1 - c * c, 1 - b * b, 1 - a * a
        inverse[:, 0, 1] = inverse[:, 1, 0] = b * c - a
        inverse[:, 0, 2] = inverse[:, 2, 0] = a * c - b
        inverse[:, 1, 2] = inverse[:, 2, 1] = a * b - c
        determinant = 1 + 2 * a * b * c - a * a - b * b - c * c
        inverse /= determinant[:, None, None] * spread[:, :3, None] * spread[:, None, :3]
        slopes = np.einsum("kij,kj->ki", inverse, full[:, :3, 3])
        # A constant tip is fitted by the constant alone.
        slopes = np.where(spread[:, 3:] == 0, 0, slopes)
        variance = np.maximum(full[:, 3, 3] - (slopes * full[:, :3, 3]).sum(1), 0) / (n - 4)
        betas = np.column_stack([means[:, 3] - (slopes * means[:, :3]).sum(1), slopes])
        if confidence:
            share = 1 / n + np.einsum("ki,kij,kj->k", means[:, :3], inverse, means[:, :3])
            errors = np.sqrt(variance[:, None] * np.column_stack([share, np.einsum("kii->ki", inverse)]))
            betas = np.where(np.abs(betas) < t_quantile_975(n - 4)[:, None] * errors, 0, betas)
        found = np.column_stack([betas, np.sqrt(variance)]).astype(float)
        usable = (n > 4) & (determinant > DEPENDENT) & np.isfinite(found).all(1)
    return pd.DataFrame(np.where(usable[:, None], found, np.nan), columns=COEFFICIENTS)


def _sums(values: np.ndarray) -> np.ndarray:
    """Running sums of the values and of their products, with a row of zeros before them."""
    terms = np.column_stack([values, *[values[:, i] * values[:, j] for i, j in PAIRS]])
    return np.concatenate([np.zeros((1, terms.shape[1]), np.longdouble), terms.cumsum(0)])


def block_fits(rows: pd.DataFrame, border: int, every: int, max_rows: int, confidence: bool, above: int = 0) -> pd.DataFrame:
    """Fits at every ``every``-th row above the numbers ``border`` and ``above``, over two blocks that meet at ``border``."""
    rows = rows.sort_values("k", ignore_index=True)
    values = rows[INPUTS].to_numpy(np.longdouble)
    centre = np.median(values[np.isfinite(values).all(1)], 0) if len(values) else np.zeros(4)
    centre = np.where(np.isfinite(centre), centre, 0)
    own = (rows["k"] > border).to_numpy()
    with np.errstate(all="ignore"):
        before, after = _sums((values[~own] - centre)[::-1]), _sums((values - centre)[own])
        at = np.flatnonzero(own & ((rows["k"] % every == 0) & (rows["k"] > above)).to_numpy())
        k = rows["k"].to_numpy()[at]
        n = np.minimum(k, max_rows)
        total = after[k - border] + before[n - (k - border)]
        means = total[:, :4] / n[:, None]
        cross = total[:, 4:] - np.column_stack([total[:, i] * means[:, j] for i, j in PAIRS])
    fits = least_squares(n, means + centre, cross, confidence)
    return pd.concat([rows.iloc[at].drop(columns=INPUTS).reset_index(drop=True), fits.assign(n=n.astype("int32"))], axis=1)


def numbered_fits(rows: DataFrame, every: int, max_rows: int, confidence: bool, above: int = 0) -> DataFrame:
    """Rolling fits over rows that carry their number ``k`` (from 1, without gaps) and the inputs as doubles.

    With ``above`` only rows of higher numbers are refitted, and rows that none of their windows reaches may be left out.
    Returns the columns of each refitted row other than the inputs, its coefficients, ``stderr`` and ``n``.
    """
    block = F.floor((F.col("k") - 1) / max_rows)
    # Every row serves its own block and the next one.
    both = rows.select("*", F.explode(F.array(block, block + 1)).alias("_block"))
    kept = [field for field in rows.schema if field.name not in INPUTS]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"{name} double" for name in COEFFICIENTS] + ["n int"])

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        fits = block_fits(group.drop(columns="_block"), int(key[0]) * max_rows, every, max_rows, confidence, above)
        return fits[[*[f.name for f in kept], *COEFFICIENTS, "n"]]

    return both.groupBy("_block").applyInPandas(fit, schema)


def numbered(rows: DataFrame) -> DataFrame:
    """Add the number ``k`` of every row in ``(t, seq)`` order."""
    return running(rows, [], [Running("k", "count", F.lit(1))])


def full_fit(rows: DataFrame) -> DataFrame:
    """One fit over all rows: ``n, beta0..beta3, stderr`` (one row)."""
    found = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(INPUTS)],
                     *[F.covar_pop(INPUTS[i], INPUTS[j]).alias(f"c{i}{j}") for i, j in PAIRS])

    def solve(batches):
        for batch in batches:
            n = batch["n"].to_numpy()
            means = batch[[f"m{i}" for i in range(4)]].to_numpy(np.longdouble)
            cross = batch[[f"c{i}{j}" for i, j in PAIRS]].to_numpy(np.longdouble) * n[:, None]
            yield pd.concat([batch["n"], least_squares(n, means, cross, False)], axis=1)

    return found.mapInPandas(solve, "n long, " + ", ".join(f"{name} double" for name in COEFFICIENTS))
