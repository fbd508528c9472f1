"""Ridge regression from distributed moments.

The temperature model minimizes

    (1/2n) * sum (y - b - w.x)^2  +  (lambda / (2 * sigma_y)) * sum_j (sigma_j * w_j)^2

over the training rows, with population standard deviations: the objective
of Spark ML's ``LinearRegression(regParam=lambda)`` with standardization and
no elastic net. With R the feature correlation matrix and r the
feature-label correlations, ``(R + (lambda / sigma_y) I) beta = r`` and
``w_j = beta_j * sigma_y / sigma_j``.

Everything comes from one aggregation of means and population covariances
(Spark's ``covar_pop`` merges partial moments in a numerically stable way, so
raw epochs near 1.6e9 and device ids near 1e16 lose no precision). The small
system is then solved with Column arithmetic, so the same code fits one global
model or one model per group (``group_by``), entirely on the executors and with
map-side partial aggregation. A held-out set is aggregated in the same pass,
and its error follows from its moments:

    SSE / n = (mean_y - b - w.mean_x)^2 + var_y - 2 w.cov(x, y) + w' Cov(x) w

A feature with zero variance gets weight 0; a constant label gives all
weights 0 and the intercept equals the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_TRAIN = "t_"
_TEST = "h_"


def moment_columns(features: list[str], label: str, cond: Column | None, p: str) -> list[Column]:
    """Aggregates of the rows that meet ``cond``: their number, means, variances and covariances.

    Names begin with ``p``: ``n``, then ``m`` and ``v`` with ``y`` for the label
    or a feature's number, ``cy0`` (feature and label) and ``c0_1`` (two features).
    """
    def v(name: str) -> Column:
        return F.col(name) if cond is None else F.when(cond, F.col(name))

    def spread(name: str) -> Column:
        # Merged partial variances of equal values can end a little above zero.
        return F.when(F.min(v(name)) == F.max(v(name)), F.lit(0.0)).otherwise(F.var_pop(v(name)))

    count = F.count(F.lit(1)) if cond is None else F.count_if(cond)
    aggs = [count.alias(f"{p}n"), F.avg(v(label)).alias(f"{p}my"), spread(label).alias(f"{p}vy")]
    for j, f in enumerate(features):
        aggs.append(F.avg(v(f)).alias(f"{p}m{j}"))
        aggs.append(spread(f).alias(f"{p}v{j}"))
        aggs.append(F.covar_pop(v(f), v(label)).alias(f"{p}cy{j}"))
        for i in range(j):
            aggs.append(F.covar_pop(v(features[i]), v(f)).alias(f"{p}c{i}_{j}"))
    return aggs


def _cov(p: str, i: int, j: int) -> Column:
    if i == j:
        return F.col(f"{p}v{i}")
    a, b = min(i, j), max(i, j)
    return F.col(f"{p}c{a}_{b}")


def solve(df: DataFrame, k: int, reg_param: Column, p: str = _TRAIN) -> DataFrame:
    """Add ``w0..w{k-1}`` (raw-unit weights) and ``b`` (raw intercept)."""
    sy = F.sqrt(F.col(f"{p}vy"))
    s = [F.sqrt(F.col(f"{p}v{j}")) for j in range(k)]
    active = [F.coalesce(s[j] > 0, F.lit(False)) for j in range(k)]
    label_varies = F.coalesce(sy > 0, F.lit(False))
    lam = F.when(label_varies, reg_param / sy).otherwise(F.lit(0.0))

    cols: dict[str, Column] = {}
    for i in range(k):
        for j in range(k):
            if i == j:
                cols[f"_a{i}_{j}"] = F.when(active[i], F.lit(1.0) + lam).otherwise(F.lit(1.0))
            else:
                cols[f"_a{i}_{j}"] = F.when(active[i] & active[j], _cov(p, i, j) / (s[i] * s[j])).otherwise(F.lit(0.0))
        cols[f"_r{i}"] = F.when(active[i] & label_varies, F.col(f"{p}cy{i}") / (s[i] * sy)).otherwise(F.lit(0.0))
    df = df.withColumns(cols)

    # Gaussian elimination; the matrix is symmetric positive definite.
    for piv in range(k):
        step: dict[str, Column] = {}
        for i in range(piv + 1, k):
            factor = F.col(f"_a{i}_{piv}") / F.col(f"_a{piv}_{piv}")
            for j in range(piv + 1, k):
                step[f"_a{i}_{j}"] = F.col(f"_a{i}_{j}") - factor * F.col(f"_a{piv}_{j}")
            step[f"_r{i}"] = F.col(f"_r{i}") - factor * F.col(f"_r{piv}")
        if step:
            df = df.withColumns(step)
    for i in reversed(range(k)):
        acc = F.col(f"_r{i}")
        for j in range(i + 1, k):
            acc = acc - F.col(f"_a{i}_{j}") * F.col(f"_beta{j}")
        df = df.withColumn(f"_beta{i}", acc / F.col(f"_a{i}_{i}"))

    weights = {
        f"w{j}": F.when(active[j] & label_varies, F.col(f"_beta{j}") * sy / s[j]).otherwise(F.lit(0.0))
        for j in range(k)
    }
    df = df.withColumns(weights)
    intercept = F.col(f"{p}my")
    for j in range(k):
        intercept = intercept - F.col(f"w{j}") * F.col(f"{p}m{j}")
    scratch = [c for c in df.columns if c.startswith("_a") or c.startswith("_r") or c.startswith("_beta")]
    return df.withColumn("b", intercept).drop(*scratch)


def mean_square_error(k: int, p: str = _TRAIN) -> Column:
    """Mean squared error of b + w.x on the rows summarized under prefix ``p``."""
    bias = F.col(f"{p}my") - F.col("b")
    for j in range(k):
        bias = bias - F.col(f"w{j}") * F.col(f"{p}m{j}")
    mse = bias * bias + F.col(f"{p}vy")
    for j in range(k):
        mse = mse - F.lit(2.0) * F.col(f"w{j}") * F.col(f"{p}cy{j}")
        for i in range(k):
            mse = mse + F.col(f"w{i}") * F.col(f"w{j}") * _cov(p, i, j)
    return F.greatest(mse, F.lit(0.0))


def fit_ridge(
    rows: DataFrame,
    features: list[str] | tuple[str, ...],
    label: str = "temp_c",
    reg_param: float | list[float] = 0.1,
    group_by: tuple[str, ...] = (),
    holdout: Column | None = None,
) -> DataFrame:
    """Fit the ridge model in one pass over ``rows``.

    ``rows`` must hold finite features and label. ``holdout`` marks held-out
    rows (the rest train); without it every row trains. A list of
    ``reg_param`` values gives one fit per value from the same pass.

    Columns: ``group_by``..., ``reg_param``, ``weights`` (raw units),
    ``intercept`` (raw units), ``centers`` (training feature means),
    ``label_mean``, ``train_rows``, ``test_rows``, ``train_rmse`` and
    ``rmse`` (held out; null without ``holdout``).
    """
    features = list(features)
    k = len(features)
    train_cond = None if holdout is None else ~holdout
    aggs = moment_columns(features, label, train_cond, _TRAIN)
    if holdout is not None:
        aggs += moment_columns(features, label, holdout, _TEST)
    grouped = rows.groupBy(*group_by) if group_by else rows.groupBy()
    moments = grouped.agg(*aggs)

    grid = reg_param if isinstance(reg_param, (list, tuple)) else [reg_param]
    if len(grid) == 1:
        moments = moments.withColumn("reg_param", F.lit(float(grid[0])))
    else:
        moments = moments.withColumn("reg_param", F.explode(F.array(*[F.lit(float(x)) for x in grid])))

    solved = solve(moments, k, F.col("reg_param"))
    out = [
        *group_by,
        "reg_param",
        F.array(*[F.col(f"w{j}") for j in range(k)]).alias("weights"),
        F.col("b").alias("intercept"),
        F.array(*[F.col(f"{_TRAIN}m{j}") for j in range(k)]).alias("centers"),
        F.col(f"{_TRAIN}my").alias("label_mean"),
        F.col(f"{_TRAIN}n").alias("train_rows"),
        (F.col(f"{_TEST}n") if holdout is not None else F.lit(0).cast("bigint")).alias("test_rows"),
        F.sqrt(mean_square_error(k, _TRAIN)).alias("train_rmse"),
        (F.sqrt(mean_square_error(k, _TEST)) if holdout is not None else F.lit(None).cast("double")).alias("rmse"),
    ]
    return solved.select(*out)


def range_columns(features: list[str], label: str, cond: Column | None, p: str) -> list[Column]:
    """The least (``l``) and greatest (``u``) value of the label and each feature, which ``merged_moments`` needs."""
    named = {"y": label} | {str(j): name for j, name in enumerate(features)}
    values = {tag: F.col(name) if cond is None else F.when(cond, F.col(name)) for tag, name in named.items()}
    return [f(v).alias(f"{p}{x}{tag}") for tag, v in values.items() for x, f in (("l", F.min), ("u", F.max))]


def merged_moments(moments: DataFrame, k: int, source: str, target: str, over: WindowSpec | None = None) -> DataFrame:
    """The moments of several sets of rows taken together, without their rows.

    Each input row holds one set's ``moment_columns`` and ``range_columns`` under
    the prefix ``source``. With a window ``over``, each row gets those of its
    frame under ``target`` besides its own; without, all sets give one row.
    One small row goes to the driver: the overall means, which sums are taken
    around so that raw epochs and ids keep their precision.
    """
    tags = ["y", *map(str, range(k))]
    n = F.col(f"{source}n")
    means = moments.agg(*[(F.sum(n * F.col(f"{source}m{t}")) / F.sum(n)).alias(t) for t in tags]).first()
    away = {t: F.col(f"{source}m{t}") - F.lit(means[t] or 0.0) for t in tags}
    pairs = {f"v{t}": (t, t) for t in tags} | {f"cy{j}": ("y", str(j)) for j in range(k)}
    pairs |= {f"c{i}_{j}": (str(i), str(j)) for j in range(k) for i in range(j)}
    added = {"n": n} | {f"s{t}": n * away[t] for t in tags}
    added |= {f"q{name}": n * (F.col(f"{source}{name}") + away[a] * away[b]) for name, (a, b) in pairs.items()}
    totals = {name: F.coalesce(_over(F.sum(value), over), F.lit(0)) for name, value in added.items()}
    for t in tags:
        totals |= {f"l{t}": _over(F.min(f"{source}l{t}"), over), f"u{t}": _over(F.max(f"{source}u{t}"), over)}
    columns = [value.alias(target + name) for name, value in totals.items()]
    summed = moments.agg(*columns) if over is None else moments.select("*", *columns)

    count = F.nullif(F.col(f"{target}n"), F.lit(0))
    shift = {t: F.col(f"{target}s{t}") / count for t in tags}
    merged = {f"{target}m{t}": F.lit(means[t] or 0.0) + shift[t] for t in tags}
    for name, (a, b) in pairs.items():
        spread = F.col(f"{target}q{name}") / count - shift[a] * shift[b]
        same = [F.col(f"{target}l{t}") == F.col(f"{target}u{t}") for t in (a, b)]
        merged[target + name] = F.when(same[0] | same[1], F.lit(0.0)).otherwise(spread)
    return summed.withColumns(merged).drop(*[target + name for name in added if name != "n"])


def _over(total: Column, window: WindowSpec | None) -> Column:
    return total if window is None else total.over(window)
