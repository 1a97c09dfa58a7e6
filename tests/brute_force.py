"""Plain NumPy versions of the binning and WoE rules, for comparison on small tables."""

from __future__ import annotations

import math

import numpy as np


def edges(x_sorted: np.ndarray, n: int) -> list[float]:
    m = len(x_sorted)
    out = []
    for k in range(n + 1):
        p = k * (m - 1)
        lo, rem = divmod(p, n)
        v = float(x_sorted[lo])
        if rem:
            v = v + (float(x_sorted[lo + 1]) - v) * (rem / n)
        out.append(v)
    return out


def assign(x: np.ndarray, cuts: list[float]) -> np.ndarray:
    """0-based bin of (cuts[k-1], cuts[k]]; the first bin also holds cuts[0]."""
    return np.maximum(np.searchsorted(np.asarray(cuts), x, side="left") - 1, 0)


def monotone(x: np.ndarray, y: np.ndarray, max_bins: int = 20):
    """Returns (n, bins) with bins as (lower, upper, count, events, min, max)."""
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    for n in range(max_bins, 1, -1):
        e = edges(xs, n)
        if len(set(e)) != n + 1:
            continue
        b = assign(xs, e)
        counts = np.bincount(b, minlength=n)[:n]
        if (counts == 0).any():
            continue
        ev = np.bincount(b, weights=ys, minlength=n)[:n]
        d = [np.sign(ev[k] * counts[k - 1] - ev[k - 1] * counts[k]) for k in range(1, n)]
        if all(s > 0 for s in d) or all(s < 0 for s in d) or all(s == 0 for s in d):
            return n, [(e[k], e[k + 1], int(counts[k]), int(ev[k]), float(xs[b == k].min()),
                        float(xs[b == k].max())) for k in range(n)]
    mn, mx = float(xs[0]), float(xs[-1])
    med = edges(xs, 2)[1]
    pts = {mn, med, mx}
    if len(pts) == 2:
        pts = {1.0, mn / 2, med, mx}
    pts = sorted(pts)
    inner = pts[1:-1]
    bounds = [None] + inner + [None]
    out = []
    for j in range(len(inner) + 1):
        lo, hi = bounds[j], bounds[j + 1]
        mask = np.ones(len(xs), bool)
        if lo is not None:
            mask &= xs > lo
        if hi is not None:
            mask &= xs <= hi
        if mask.any():
            out.append((lo, hi, int(mask.sum()), int(ys[mask].sum()), float(xs[mask].min()),
                        float(xs[mask].max())))
    return len(out), out


def _avg_ranks(v: np.ndarray) -> np.ndarray:
    order = np.argsort(v, kind="stable")
    ranks = np.empty(len(v))
    i = 0
    while i < len(v):
        j = i
        while j + 1 < len(v) and v[order[j + 1]] == v[order[i]]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def rank_correlations(x: np.ndarray, y: np.ndarray, max_bins: int = 20) -> dict:
    """Spearman rho of bin mean vs event rate for each usable n (None when rates are all equal)."""
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    out = {}
    for n in range(2, max_bins + 1):
        e = edges(xs, n)
        if len(set(e)) != n + 1:
            continue
        b = assign(xs, e)
        counts = np.bincount(b, minlength=n)[:n]
        if (counts == 0).any():
            continue
        means = np.bincount(b, weights=xs, minlength=n)[:n] / counts
        rates = np.bincount(b, weights=ys, minlength=n)[:n] / counts
        if len(set(rates)) == 1:
            out[n] = None
            continue
        rx, ry = _avg_ranks(means), _avg_ranks(rates)
        out[n] = float(np.corrcoef(rx, ry)[0, 1])
    return out


def woe_rows(counts_events: list[tuple[int, int]]):
    """(woe, contribution) per bin and the IV, with the pure-bin and 0/0 rules."""
    te = sum(e for _, e in counts_events)
    tn = sum(c - e for c, e in counts_events)
    rows = []
    for c, e in counts_events:
        de = e / te if te else None
        dn = (c - e) / tn if tn else None
        if de is None or dn is None or (de == 0 and dn == 0):
            rows.append((None, None))
        elif de == 0 or dn == 0:
            rows.append((0.0, 0.0))
        else:
            w = math.log(de / dn)
            rows.append((w, (de - dn) * w))
    iv = sum(r[1] for r in rows if r[1] is not None)
    return rows, iv
