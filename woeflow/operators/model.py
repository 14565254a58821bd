"""Model fitting and variable selection on aggregates.

Every fit reduces the data to sufficient statistics in Spark and solves a
k x k system on the driver (k = number of terms):

* logistic regression: Newton / IRLS, each iteration one aggregate of the
  gradient, Hessian and log-likelihood; several candidate models share one
  pass;
* linear regression, VIF: one Gram-matrix aggregate, then sub-matrix algebra;
* correlations: one aggregate of pairwise moments (Pearson) or of moments of
  mid-ranks (Spearman).

Rows are first grouped into distinct (features, target) combinations with a
weight, which collapses WOE matrices (few distinct values per column) to a
small table. When that table is proven small (``LOCAL_ROWS``), the Newton
passes run on its arrays in the driver; otherwise the weighted table is cached as
blocks of a matrix, and each pass adds up the sums of all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from woeflow.functions.ordering import running_sums

LOCAL_ROWS = 200_000
NEWTON_TOL = 1e-8
NEWTON_MAXITER = 35


def normal_two_sided_p(z: float) -> float:
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_1_sf(stat: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    if stat is None or math.isnan(stat):
        return float("nan")
    return math.erfc(math.sqrt(max(stat, 0.0) / 2.0))


def _matrix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of numeric rows as one row-major matrix in a binary value."""
    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], names=["block"])


class WeightedDesign:
    """Complete rows of ``columns`` and ``target`` grouped into weighted
    distinct combinations."""

    def __init__(self, df: DataFrame, columns: list[str], target: str,
                 local_rows: int = LOCAL_ROWS):
        self.columns = list(columns)
        self.target = target
        clean = df.select(*[F.col(c).cast("double").alias(c) for c in columns],
                          F.col(target).cast("double").alias(target)).dropna()
        grouped = clean.groupBy(*columns, target).agg(F.count(F.lit(1)).cast("double").alias("_w"))
        # One pass: fetch at most local_rows + 1 combinations; more than the
        # limit means the table stays distributed.
        pdf = grouped.limit(local_rows + 1).toPandas()
        self.local = len(pdf) <= local_rows
        self.distinct_rows = len(pdf) if self.local else None
        if self.local:
            self.X = pdf[self.columns].to_numpy(dtype=float) if self.columns else np.zeros(
                (len(pdf), 0))
            self.y = pdf[target].to_numpy(dtype=float)
            self.w = pdf["_w"].to_numpy(dtype=float)
            self.df = None
        else:
            self.df = grouped.mapInArrow(_matrix_blocks, "block binary").persist()
        self.n = float(self._total(lambda X, y, w: np.array([w.sum()]))[0])

    def _total(self, statistics: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over all rows of the flat array that ``statistics`` makes of
        some rows' columns, target and weights."""
        if self.local:
            return statistics(self.X, self.y, self.w)
        k = len(self.columns)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch.column(0):
                    rows = np.frombuffer(block.as_buffer(), float).reshape(-1, k + 2)
                    own = statistics(rows[:, :k], rows[:, k], rows[:, k + 1])
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        parts = self.df.mapInArrow(add_up, "total binary").collect()
        return np.sum([np.frombuffer(r["total"], float) for r in parts], axis=0)

    def release(self):
        if self.df is not None:
            self.df.unpersist()

    def has_infinite(self, columns: list[str]) -> list[str]:
        found = self._total(lambda X, y, w: np.isinf(X).sum(axis=0).astype(float))
        return [c for c in columns if found[self.columns.index(c)]]

    # -- logistic sufficient statistics ------------------------------------
    def logit_sums(self, models: list[list[str]], betas: list[np.ndarray]):
        """(log-likelihood, gradient, Hessian) of each model at its betas."""
        places = [[self.columns.index(t) for t in terms] for terms in models]

        def sums(X: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
            out = []
            for own, beta in zip(places, betas):
                x = np.column_stack([np.ones(len(y)), X[:, own]])
                with np.errstate(over="ignore", invalid="ignore"):
                    eta = x @ beta
                    p = 1.0 / (1.0 + np.exp(-eta))
                    ll = np.sum(w * (y * eta - (np.logaddexp(0.0, eta))))
                    out += [[ll], x.T @ (w * (y - p)), ((x * (w * p * (1 - p))[:, None]).T @ x).ravel()]
            return np.concatenate(out)

        flat, out = self._total(sums), []
        for own in places:
            k = len(own) + 1
            out.append((float(flat[0]), flat[1:1 + k], flat[1 + k:1 + k + k * k].reshape(k, k)))
            flat = flat[1 + k + k * k:]
        return out

    # -- Gram matrix ---------------------------------------------------------
    def gram(self, columns: list[str], intercept: bool) -> np.ndarray:
        """Weighted X'X of ``columns`` (with a leading ones column if asked)."""
        own, k = [self.columns.index(c) for c in columns], len(columns) + intercept

        def products(X: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
            x = np.column_stack([np.ones((len(w), int(intercept))), X[:, own]])
            # An infinite WOE makes some entries NaN; the VIF and OLS steps
            # report those regressions as undefined.
            with np.errstate(invalid="ignore"):
                return ((x * w[:, None]).T @ x).ravel()

        return self._total(products).reshape(k, k)


@dataclass
class LogitResult:
    terms: list[str]
    params: np.ndarray
    bse: np.ndarray
    llf: float
    converged: bool
    ok: bool = True
    error: str = ""
    names: list[str] = field(default_factory=list)

    @property
    def aic(self) -> float:
        return 2.0 * len(self.params) - 2.0 * self.llf

    @property
    def pvalues(self) -> dict[str, float]:
        return {n: normal_two_sided_p(b / s if s else float("nan"))
                for n, b, s in zip(self.names, self.params, self.bse)}

    def rows(self) -> list[tuple]:
        """(term, coef, std_err, z, p_value, aic) per term; a failed fit has
        no estimates, so its coefficients are NaN."""
        out = []
        for n, b, s in zip(self.names, self.params, self.bse):
            if not self.ok:
                b = float("nan")
            z = b / s if s and not math.isnan(s) else float("nan")
            out.append((n, float(b), float(s), float(z), normal_two_sided_p(z), float(self.aic)))
        return out


def fit_logits(design: WeightedDesign, models: list[list[str]], tol: float = NEWTON_TOL,
               maxiter: int = NEWTON_MAXITER,
               starts: list[np.ndarray | None] | None = None) -> list[LogitResult]:
    """Unpenalised logistic regressions with intercept, fitted together:
    each Newton iteration is one pass over the data for every model still
    iterating. A singular Hessian or a non-finite step marks a failed fit."""
    n_models = len(models)
    betas = [np.zeros(len(m) + 1) if (starts is None or starts[i] is None) else
             np.array(starts[i], dtype=float) for i, m in enumerate(models)]
    active = list(range(n_models))
    done: dict[int, LogitResult] = {}
    last: dict[int, tuple] = {}
    for _ in range(maxiter + 1):
        if not active:
            break
        sums = design.logit_sums([models[i] for i in active], [betas[i] for i in active])
        still = []
        for i, (ll, g, H) in zip(active, sums):
            last[i] = (ll, g, H)
            try:
                if not (np.all(np.isfinite(H)) and np.all(np.isfinite(g)) and math.isfinite(ll)):
                    raise np.linalg.LinAlgError("non-finite statistics")
                step = np.linalg.solve(H, g)
            except np.linalg.LinAlgError as exc:
                done[i] = LogitResult(models[i], betas[i], np.full(len(betas[i]), np.nan), ll,
                                      False, ok=False, error=str(exc),
                                      names=["intercept", *models[i]])
                continue
            betas[i] = betas[i] + step
            if np.max(np.abs(step)) <= tol:
                done[i] = None
            else:
                still.append(i)
        active = still
    # Final statistics at the fitted parameters.
    finals = [i for i in range(n_models) if i not in done or done[i] is None]
    if finals:
        sums = design.logit_sums([models[i] for i in finals], [betas[i] for i in finals])
        for i, (ll, g, H) in zip(finals, sums):
            converged = i in done
            try:
                cov = np.linalg.inv(H)
                bse = np.sqrt(np.diag(cov))
                ok = bool(np.all(np.isfinite(betas[i])) and math.isfinite(ll))
            except np.linalg.LinAlgError as exc:
                bse, ok = np.full(len(betas[i]), np.nan), False
            done[i] = LogitResult(models[i], betas[i], bse, ll, converged, ok=ok,
                                  names=["intercept", *models[i]])
    return [done[i] for i in range(n_models)]


def fit_logit(design: WeightedDesign, terms: list[str], **kw) -> LogitResult:
    return fit_logits(design, [terms], **kw)[0]


def select_forward_aic(design: WeightedDesign, candidates: list[str], initial: list[str] | None = None,
                       tol: float = 0.05, max_n_feature: int = 200):
    """Forward selection in list order.

    Starting from ``initial`` terms, visit each candidate once: fit the
    current terms plus it; if its AIC is lower than the current AIC, accept
    it, then remove every term whose p-value exceeds ``tol`` and refit to
    refresh the AIC. Fits that fail or don't converge skip the candidate. Stops adding at
    ``max_n_feature`` terms. Returns ``(log rows, final terms)``.
    """
    current = list(initial or [])
    last = fit_logit(design, current)
    current_aic = last.aic if last.ok else float("inf")
    log = []
    for step, cand in enumerate(candidates, start=1):
        if len(current) >= max_n_feature:
            break
        if cand in current:
            log.append((step, cand, False, current_aic, sorted(current)))
            continue
        # The terms chosen so far start where they were last fitted, which saves passes.
        start = np.append(last.params, 0.0) if last.ok and last.converged else None
        trial = fit_logit(design, current + [cand], starts=[start])
        accepted = False
        if trial.ok and trial.converged and trial.aic < current_aic:
            accepted, last = True, trial
            pv = trial.pvalues
            keep = [t for t in current + [cand] if not (pv.get(t, 0.0) > tol)]
            if keep != current + [cand]:
                last = fit_logit(design, keep)
                current_aic = last.aic if last.ok else trial.aic
            else:
                current_aic = trial.aic
            current = keep
        log.append((step, cand, accepted, float(current_aic), sorted(current)))
    return log, current


def select_stepwise_pvalue(design: WeightedDesign, candidates: list[str], entry: float = 0.05,
                           stay: float = 0.05) -> list[str]:
    """Stepwise selection: enter the outside term with the smallest
    likelihood-ratio p below ``entry``; then remove the inside term with the
    largest Wald p above ``stay``. Stops when nothing changes or a term set
    repeats. Candidate fits of one step share Newton passes."""
    current: list[str] = []
    seen = {tuple()}
    base = fit_logit(design, current)
    while True:
        changed = False
        outside = [c for c in candidates if c not in current]
        if outside:
            fits = fit_logits(design, [current + [c] for c in outside])
            best, best_p = None, None
            for c, f in zip(outside, fits):
                if not (f.ok and f.converged):
                    continue
                p = chi2_1_sf(2.0 * (f.llf - base.llf))
                if best_p is None or p < best_p:
                    best, best_p = c, p
            if best is not None and best_p < entry:
                current = current + [best]
                changed = True
        fit = fit_logit(design, current)
        pv = {t: fit.pvalues[t] for t in current} if fit.ok else {}
        if pv:
            worst = max(current, key=lambda t: (pv[t], t))
            if pv[worst] > stay:
                current = [t for t in current if t != worst]
                changed = True
                fit = fit_logit(design, current)
        base = fit
        key = tuple(sorted(current))
        if not changed:
            break
        if key in seen:
            break
        seen.add(key)
    return current


def vif_from_gram(G: np.ndarray, names: list[str]) -> dict[str, float]:
    """Uncentred VIF of each column against the others (no intercept):
    1 / (1 - R^2) = G_jj / RSS_j; +inf when column j is in the span of the
    others; NaN when a column involved holds a non-finite value (an
    infinite WOE), since that regression is undefined."""
    out = {}
    k = len(names)
    for j in range(k):
        others = [i for i in range(k) if i != j]
        gjj = G[j, j]
        if not others:
            out[names[j]] = 1.0 if math.isfinite(gjj) else float("nan")
            continue
        Goo = G[np.ix_(others, others)]
        goj = G[others, j]
        if not (math.isfinite(gjj) and np.all(np.isfinite(Goo)) and np.all(np.isfinite(goj))):
            out[names[j]] = float("nan")
            continue
        beta = np.linalg.lstsq(Goo, goj, rcond=None)[0]
        rss = gjj - goj @ beta
        out[names[j]] = float("inf") if rss <= 1e-10 * max(gjj, 1e-300) else float(gjj / rss)
    return out


def select_backward_vif(design: WeightedDesign, columns: list[str], threshold: float = 5.0):
    """Drop the highest-VIF column (ties: the last name in ascending order)
    until no defined VIF exceeds ``threshold``. One Gram aggregate serves
    every step."""
    G = design.gram(columns, intercept=False)
    names = list(columns)
    while len(names) > 1:
        idx = [columns.index(c) for c in names]
        vifs = vif_from_gram(G[np.ix_(idx, idx)], names)
        defined = [v for v in vifs.values() if not math.isnan(v)]
        # An undefined (NaN) VIF never exceeds the threshold.
        top = max(defined) if defined else float("nan")
        if not top > threshold:
            break
        worst = sorted([n for n, v in vifs.items() if v == top])[-1]
        names = [n for n in names if n != worst]
    return names


def ols_from_gram(G: np.ndarray, n: float):
    """OLS with intercept from the Gram matrix of [1, X..., y]: returns
    (coefficients, adjusted R^2)."""
    k = G.shape[0] - 1
    Gxx, gxy, yy = G[:k, :k], G[:k, k], G[k, k]
    beta = np.linalg.lstsq(Gxx, gxy, rcond=None)[0]
    rss = yy - 2 * beta @ gxy + beta @ Gxx @ beta
    ybar = G[0, k] / n
    tss = yy - n * ybar * ybar
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    p = k - 1
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p - 1) if n - p - 1 > 0 else float("nan")
    return beta, float(adj)


def select_forward_ols(G: np.ndarray, n: float, blocks: dict[str, list[int]]):
    """Forward selection by adjusted R^2 on a Gram matrix whose index 0 is
    the intercept and last index the response. ``blocks`` maps a candidate
    name to its column indices (a dummy-coded text column is one block).
    Each round adds the best candidate (ties to the greatest name) while it
    strictly improves the score, starting from 0."""
    k = G.shape[0] - 1
    selected: list[str] = []
    score = 0.0
    while True:
        best, best_adj = None, None
        for name in sorted(blocks):
            if name in selected:
                continue
            idx = [0] + [i for s in selected + [name] for i in blocks[s]] + [k]
            _, adj = ols_from_gram(G[np.ix_(idx, idx)], n)
            if math.isnan(adj):
                continue
            if best_adj is None or adj >= best_adj:
                best, best_adj = name, adj
        if best is None or not best_adj > score:
            break
        selected.append(best)
        score = best_adj
    idx = [0] + [i for s in selected for i in blocks[s]] + [k]
    beta, adj = ols_from_gram(G[np.ix_(idx, idx)], n)
    return selected, beta, adj


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on the pair's complete rows
    (NULL when either side has zero variance there); one aggregate."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        aggs += [F.count(x), F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)]
    row = list(df.agg(*aggs).collect()[0])
    out = []
    for i, (a, b) in enumerate(pairs):
        c = _correlation(*row[4 * i: 4 * i + 4])
        out.append((a, b, c))
        if a != b:
            out.append((b, a, c))
    return df.sparkSession.createDataFrame(out, "var_a string, var_b string, corr double")


def _correlation(n: int, var_x: float, var_y: float, covar: float) -> float | None:
    """Correlation from centred moments: NULL for no rows or zero variance, NaN
    when infinite values make it undefined."""
    if not n or var_x == 0 or var_y == 0:
        return None
    if not all(map(math.isfinite, (var_x, var_y, covar))):
        return float("nan")
    return covar / math.sqrt(var_x) / math.sqrt(var_y)


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman correlation of every ordered pair: values replaced by their
    average ranks among the pair's complete rows, then Pearson.

    Per pair, rows collapse to a joint histogram; mid-ranks come from
    distributed running counts over each side's value histogram.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for i, (a, b) in enumerate(pairs)
    ])).alias("s")).select("s.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    joint = exploded.groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c")).persist()
    try:
        mom = _rank_moments(joint)
    finally:
        joint.unpersist()
    by_pair = {r["pair"]: r for r in mom}
    out = []
    for i, (a, b) in enumerate(pairs):
        r = by_pair.get(i)
        val = None
        if r is not None:
            n, middle = float(r["n"]), (r["n"] + 1) / 2
            spread = [r[k] / n - middle * middle for k in ("sxx", "syy", "sxy")]
            # Equal ranks have no spread but for rounding.
            val = _correlation(n, *[0 if v < 1e-12 * middle * middle else v for v in spread[:2]], spread[2])
        out.append((a, b, val))
        if a != b:
            out.append((b, a, val))
    return df.sparkSession.createDataFrame(out, "var_a string, var_b string, corr double")


def _rank_moments(joint: DataFrame) -> list:
    """Moments of the mid-ranks of each pair's joint histogram
    ``(pair, x, y, c)``; both sides are ranked in one distributed pass."""
    hx = joint.groupBy("pair", F.col("x").alias("v")).agg(F.sum("c").alias("cnt"))
    hy = joint.groupBy("pair", F.col("y").alias("v")).agg(F.sum("c").alias("cnt"))
    sides = (hx.withColumn("side", F.lit("x"))
             .unionByName(hy.withColumn("side", F.lit("y"))))
    cum = running_sums(sides, ["pair", "side"], [F.col("v").asc()], {"_cum": F.col("cnt")})
    ranks = cum.select("pair", "side", "v",
                       (F.col("_cum") - F.col("cnt") + (F.col("cnt") + 1) / 2.0).alias("r"))
    rx = ranks.where(F.col("side") == "x").select(
        F.col("pair").alias("_px"), F.col("v").alias("_vx"), F.col("r").alias("rx"))
    ry = ranks.where(F.col("side") == "y").select(
        F.col("pair").alias("_py"), F.col("v").alias("_vy"), F.col("r").alias("ry"))
    ranked = (joint.join(rx, (F.col("pair") == F.col("_px")) & (F.col("x") == F.col("_vx")))
              .join(ry, (F.col("pair") == F.col("_py")) & (F.col("y") == F.col("_vy"))))
    c = F.col("c").cast("double")
    mom = ranked.groupBy("pair").agg(
        F.sum(c).alias("n"), F.sum(c * F.col("rx")).alias("sx"), F.sum(c * F.col("ry")).alias("sy"),
        F.sum(c * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(c * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(c * F.col("rx") * F.col("ry")).alias("sxy")).collect()
    return mom
