"""NumPy kernels that run inside Spark tasks on Arrow batches.

Each kernel handles one bounded bucket of rows that Spark has already
partitioned and shuffled; none of them sees a whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Upper bound on the size of the matrices built per step (elements).
_BLOCK = 4_000_000
# Pairs that are screened per step, and corpus rows that a query is compared with at a time: few
# enough for the processor's cache.
_STEP = 2_000_000
_ROWS = 2048
# Share of the corpus rows from which a bin is laid out with a weight for every row.
_COMMON = 0.02
# Pairs whose exact distances are taken at a time.
_PAIRS = 1 << 10


def _flat(col):
    """Offsets and flat values of a list column."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    offsets = np.asarray(arr.offsets, dtype=np.int64)
    values = arr.values.to_numpy(zero_copy_only=False)
    return offsets - offsets[0], values[offsets[0]:offsets[-1]]


def round_half_up(x: float, digits: int) -> float:
    """Round a double half away from zero the way Spark's ``round`` does.

    Spark rounds the shortest decimal text of the double, so a value printed
    as ``0.9687499995`` rounds to ``0.96875`` at 9 decimals.
    """
    if not math.isfinite(x):
        return x
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q) + 0.0


def decimal_distance(mins: np.ndarray, digits: int) -> float:
    """``1 - sum(mins)`` computed exactly on the weights' decimal text, rounded half up.

    Weights come from text records, so their shortest decimal text is the
    value as written; summing those decimals exactly settles values that fall
    on a rounding boundary the way the written numbers say.
    """
    total = sum((Decimal(repr(x)) for x in mins.tolist()), Decimal(0))
    out = (Decimal(1) - total).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(out) + 0.0


def decimal_distances(mins: np.ndarray, starts: np.ndarray, digits: int) -> np.ndarray:
    """``decimal_distance`` of every run of ``mins``; a run ends where the next one starts.

    Weights up to 1 with up to 15 decimals are summed as whole numbers, others one run at a time.
    """
    one = 10 ** 15
    ticks = np.rint(mins * one)
    plain = np.logical_and.reduceat((ticks / one == mins) & (ticks <= one), starts) & (digits < 15)
    rest = one - np.add.reduceat(np.where(ticks <= one, ticks, 0).astype(np.int64), starts)
    unit = 10 ** max(15 - digits, 1)
    out = np.sign(rest) * ((np.abs(rest) + unit // 2) // unit) / 10.0 ** digits + 0.0
    for i in np.flatnonzero(~plain).tolist():
        out[i] = decimal_distance(mins[starts[i]:starts[i + 1] if i + 1 < len(starts) else None], digits)
    return out


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class _Overlaps:
    """Overlaps of sparse queries with all corpus rows of a bucket.

    They are screened in whole ticks, rounded up: the overlap of a pair is at most its ticks, and
    less than one tick per shared bin below them; a pair without ticks shares nothing.  Bins that
    many rows have are laid out with a weight for each row, the entries of others are listed by bin.
    """

    def __init__(self, q_bins: pa.ChunkedArray, q_weights: pa.ChunkedArray, h_bins: pa.ChunkedArray,
                 h_weights: pa.ChunkedArray, order: np.ndarray):
        """The corpus rows are known by their place in ``order``."""
        self.order, self.n, self.queries = order, len(h_bins), len(q_bins)
        self.h_off, self.h_bins = _flat(h_bins)
        self.h_weights = _flat(h_weights)[1]
        self.q_off, self.q_bins = _flat(q_bins)
        self.q_weights = _flat(q_weights)[1]
        place = np.empty(self.n, dtype=np.int64)
        place[order] = np.arange(self.n)
        h_row, self.q_row = np.repeat(place, np.diff(self.h_off)), np.repeat(np.arange(self.queries), np.diff(self.q_off))
        most = int(min(np.diff(self.h_off).max(), np.diff(self.q_off).max()))
        largest = min(np.bincount(h_row, self.h_weights, 1).max(), np.bincount(self.q_row, self.q_weights, 1).max())
        self.kind = np.uint16 if most < 1 << 14 else np.uint32
        self.top = np.iinfo(self.kind).max
        self.scale = (self.top - most - 2) / max(largest, 1e-9)
        self.span = 1 + max(int(self.q_bins.max(initial=0)), int(self.h_bins.max(initial=0)))
        self._lay_out(h_row)
        # The bins of every query that occur in the corpus rows.
        pos = np.searchsorted(self.used, self.q_bins)
        met = np.flatnonzero(np.append(self.used, -1)[pos] == self.q_bins)
        self.met_pos, self.met_ticks = pos[met], self.in_ticks(self.q_weights[met])
        self.met_off = np.searchsorted(self.q_row[met], np.arange(self.queries + 1))
        # Ticks that the overlap of a pair can have too many.
        self.excess = np.minimum(np.diff(self.met_off), most) + 1

    def _lay_out(self, rows: np.ndarray) -> None:
        bins = self.h_bins.astype(np.min_scalar_type(self.span))  # short numbers are sorted faster
        by_bin = np.argsort(bins, kind="stable")
        used, first = np.unique(bins[by_bin], return_index=True)
        self.used, self.first = used.astype(np.int64), np.append(first, len(bins))
        self.rows, self.ticks = rows[by_bin], self.in_ticks(self.h_weights[by_bin])
        counts = np.diff(self.first)
        common = counts > _COMMON * self.n
        self.line = np.where(common, np.cumsum(common) - 1, -1)
        self.width, lines = min(_ROWS, self.n), common.sum()
        self.blocks = np.zeros((-(-self.n // self.width), lines, self.width), self.kind)
        entries = np.flatnonzero(np.repeat(common, counts))
        block, row = np.divmod(self.rows[entries], self.width)
        place = (block * lines + np.repeat(self.line[common], counts[common])) * self.width + row
        self.blocks.reshape(-1)[place] = self.ticks[entries]

    def in_ticks(self, weights: np.ndarray) -> np.ndarray:
        return np.minimum(np.ceil(weights * self.scale), self.top).astype(self.kind)

    def steps(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """The ticks of queries ``a`` to ``b``, a row for each, with ``a`` and ``b``."""
        step = max(1, _STEP // max(self.n, self.span))
        for a in range(0, self.queries, step):
            b = min(a + step, self.queries)
            part = slice(self.met_off[a], self.met_off[b])
            yield a, b, self._ticks(self.met_pos[part], self.met_ticks[part], self.met_off[a:b + 1] - self.met_off[a])

    def _ticks(self, pos: np.ndarray, ticks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        out = np.zeros((len(bounds) - 1, self.n), self.kind)
        line = self.line[pos]
        common = np.flatnonzero(line >= 0)
        lines, limits = line[common], ticks[common][:, None]
        ends = np.searchsorted(common, bounds).tolist()
        held = np.empty((max(np.diff(ends)), self.width), self.kind)
        for i, table in enumerate(self.blocks):
            found = out[:, i * self.width:(i + 1) * self.width]
            for q, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    met = table.take(lines[start:end], axis=0, out=held[:end - start], mode="clip")
                    np.minimum(met, limits[start:end], out=met)
                    np.add.reduce(met[:, :found.shape[1]], axis=0, dtype=self.kind, out=found[q])
        rare = np.flatnonzero(line < 0)
        counts = self.first[pos[rare] + 1] - self.first[pos[rare]]
        entries = _expand(self.first[pos[rare]], counts)
        query = np.searchsorted(bounds, rare, side="right") - 1
        np.add.at(out.reshape(-1), np.repeat(query * self.n, counts) + self.rows[entries],
                  np.minimum(self.ticks[entries], np.repeat(ticks[rare], counts)))
        return out

    def distances(self, a: int, b: int, queries: np.ndarray, rows: np.ndarray, digits: int) -> np.ndarray:
        """Rounded distances of pairs of a query, counted from ``a`` and below ``b``, and a corpus row."""
        part = slice(self.q_off[a], self.q_off[b])
        limits = np.zeros((b - a) * self.span)
        limits[(self.q_row[part] - a) * self.span + self.q_bins[part]] = self.q_weights[part]
        out = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS):
            pairs = slice(start, start + _PAIRS)
            first = self.h_off[self.order[rows[pairs]]]
            size = self.h_off[self.order[rows[pairs]] + 1] - first
            entries = _expand(first, size)
            minima = np.minimum(self.h_weights[entries], limits[
                np.repeat(queries[pairs] * self.span, size) + self.h_bins[entries]])
            pair = np.repeat(np.arange(len(size)), size)
            scaled = (1.0 - np.bincount(pair, minima, minlength=len(size))) * 10.0 ** digits
            exact = np.floor(scaled + 0.5) / 10.0 ** digits + 0.0
            # Only a value within rounding noise of a half unit needs the exact sum.
            near = (np.abs(scaled - np.floor(scaled) - 0.5) < 1e-4) & (size > 0)
            if near.any():
                exact[near] = decimal_distances(minima[near[pair]], np.cumsum(size[near]) - size[near], digits)
            out[pairs] = exact
        return out


def _kth_floor(shared: np.ndarray, keep: int) -> np.ndarray:
    """A value per row that at least ``keep`` of its entries reach, close to the highest such value."""
    n = shared.shape[1]
    width = max(1, n // (16 * keep))
    best = shared[:, :n // width * width].reshape(len(shared), width, -1).max(axis=1)
    return np.partition(best, best.shape[1] - keep, axis=1)[:, best.shape[1] - keep]


def score_bucket(left: pa.Table, right: pa.Table, dim: int, top_n: int,
                 digits: int) -> pa.Table:
    """Best ``top_n`` corpus rows per query row of one bucket.

    ``left``: ``k1, k2`` (query key), ``qbins``, ``qw`` (sparse query).
    ``right``: ``id``, ``path`` (null for a text record), ``hbins``, ``hw`` (sparse
    corpus row), ``copies``.
    Distance is ``1 - sum_i min(q_i, h_i)`` rounded half up to ``digits``
    decimals, the sum being the exactly rounded sum of the minima, so no
    summation order can move a distance across a rounding boundary.  Ranking
    is by distance, then id and path by code point; a row repeated ``copies`` times may
    fill that many ranks.  Candidates are screened by small whole numbers that bound
    their sum (see ``_Overlaps``), then the survivors are scored exactly.  Returns ``k1, k2, id, path, distance``.  With a column ``homes`` in ``right``, that is
    returned as well, and so are all rows that equal the last in distance and id.
    With times ``at`` in ``left`` and ``since`` in ``right``, a query does not see rows
    that are newer than itself.
    """
    fields = [("k1", pa.int64()), ("k2", pa.int64()), ("id", pa.string()),
              ("path", pa.string()), ("distance", pa.float64())]
    tied = "homes" in right.column_names
    if tied:
        fields.append(("homes", pa.list_(pa.int32())))
    schema = pa.schema(fields)
    nq, nh = left.num_rows, right.num_rows
    if nq == 0 or nh == 0:
        return schema.empty_table()
    ids, paths = right.column("id").to_pylist(), right.column("path").to_pylist()
    names = [(name, path is not None, path) for name, path in zip(ids, paths)]
    order = np.array(sorted(range(nh), key=names.__getitem__), dtype=np.int64)
    # From here on a corpus row is known by its place in the order of names.
    name_rank = np.arange(nh)
    if tied:  # equal names get the same number
        name_rank = np.cumsum([i > 0 and names[order[i]] != names[order[i - 1]] for i in range(nh)])
    copies = np.minimum(right.column("copies").to_numpy().astype(np.int64), top_n)[order]
    keep = min(top_n, nh)

    k1 = left.column("k1").to_numpy()
    k2 = left.column("k2").to_numpy()
    overlaps = _Overlaps(left.column("qbins"), left.column("qw"), right.column("hbins"), right.column("hw"), order)
    # Two rounding units more, within which exact distances decide.
    slack = overlaps.excess + math.ceil(2.0 * 10.0 ** -digits * overlaps.scale)

    timed = "since" in right.column_names
    if timed:
        at, since = left.column("at").to_numpy(), right.column("since").to_numpy()[order]

    out_q, out_row, out_d = [], [], []
    for a, b, shared in overlaps.steps():
        hidden = since[None, :] > at[a:b, None] if timed else None
        if timed:
            shared[hidden] = 0
        floor = _kth_floor(shared, keep).astype(np.int64) - slack[a:b]
        # Rows that share nothing are all equally far: the first by name are enough.
        r_idx, h_idx = np.divmod(np.flatnonzero(shared >= np.maximum(floor, 1).astype(shared.dtype)[:, None]), nh)
        for r in np.flatnonzero(floor <= 0).tolist():
            apart = np.flatnonzero((shared[r] == 0) & ~hidden[r] if timed else shared[r] == 0)
            if len(apart) > keep:
                apart = apart[:np.searchsorted(name_rank[apart], name_rank[apart[keep - 1]], side="right")]
            r_idx, h_idx = np.append(r_idx, np.full(len(apart), r)), np.append(h_idx, apart)
        exact = overlaps.distances(a, b, r_idx, h_idx, digits)
        # Rank survivors exactly: by row, distance, name; keep top_n per row.
        srt = np.lexsort((h_idx, exact, r_idx))
        srt = np.repeat(srt, copies[h_idx[srt]])
        r_sorted = r_idx[srt]
        start = np.searchsorted(r_sorted, r_sorted, side="left")
        chosen = (np.arange(len(srt)) - start) < top_n
        if tied:
            last = srt[np.minimum(start + top_n, np.searchsorted(r_sorted, r_sorted, side="right")) - 1]
            chosen |= (exact[srt] == exact[last]) & (name_rank[h_idx[srt]] == name_rank[h_idx[last]])
        pick = srt[chosen]
        out_q.append(a + r_idx[pick])
        out_row.append(order[h_idx[pick]])
        out_d.append(exact[pick])
    query, row = np.concatenate(out_q), pa.array(np.concatenate(out_row))
    columns = [pa.array(k1[query], pa.int64()), pa.array(k2[query], pa.int64()), right.column("id").take(row),
               right.column("path").take(row), pa.array(np.concatenate(out_d), pa.float64())]
    if tied:
        columns.append(right.column("homes").take(row))
    return pa.table(columns, schema=schema)


def close_pairs(left: pa.Table, right: pa.Table, threshold: float, digits: int) -> pa.Table:
    """``ia, ib, distance`` of all pairs of rows with different ids that are within ``threshold``.

    Both tables hold ``id, bins, weights``; distances are those of ``score_bucket``.
    """
    schema = pa.schema([("ia", pa.string()), ("ib", pa.string()), ("distance", pa.float64())])
    if not len(left) or not len(right):
        return schema.empty_table()
    overlaps = _Overlaps(left.column("bins"), left.column("weights"), right.column("bins"), right.column("weights"),
                         np.arange(len(right)))
    least = max(0, math.floor((1.0 - threshold - 10.0 ** -digits) * overlaps.scale) - 1)
    found = []
    for a, b, shared in overlaps.steps():
        if least > overlaps.top:
            break
        query, row = np.divmod(np.flatnonzero(shared >= overlaps.kind(least)), len(right))
        distance = overlaps.distances(a, b, query, row, digits)
        near = distance <= threshold
        found.append(pa.table([left.column("id").take(pa.array(a + query[near])), right.column("id").take(
            pa.array(row[near])), pa.array(distance[near])], schema=schema))
    pairs = pa.concat_tables([schema.empty_table(), *found])
    return pairs.filter(pc.not_equal(pairs.column("ia"), pairs.column("ib")))


def round_array(x: np.ndarray, digits: int) -> np.ndarray:
    """Vectorised ``round_half_up``: fast path, exact text-based rounding near ties."""
    scaled = x * 10.0 ** digits
    out = np.floor(scaled + 0.5) / 10.0 ** digits
    frac = scaled - np.floor(scaled)
    near = np.abs(frac - 0.5) < 1e-4
    for i in np.flatnonzero(near):
        out.flat[i] = round_half_up(float(x.flat[i]), digits)
    return out + 0.0


def route_batch(batch: pa.RecordBatch, centers: np.ndarray, norms: np.ndarray,
                cluster_ids: np.ndarray, nprobe: int, digits: int) -> tuple:
    """Nearest ``nprobe`` centers of each sparse row of a batch.

    ``centers`` is ``float64[k, dim]``.  Squared distance is
    ``|h|^2 + |c|^2 - 2 h.c``; the dot products come from one matrix product
    per block of rows (each block made dense only while it is multiplied).
    Distances are rounded to ``digits`` and ties go to the lower cluster id.
    Returns ``(clusters, sqdists)`` as ``[rows, min(nprobe, k)]`` arrays.
    """
    off, bins = _flat(batch.column("_bins"))
    _, w = _flat(batch.column("_w"))
    bins = bins.astype(np.int64)
    n = batch.num_rows
    k, dim = centers.shape
    keep = min(nprobe, k)
    rows_all = np.repeat(np.arange(n), np.diff(off))
    h2 = np.bincount(rows_all, weights=w * w, minlength=n)
    d = np.empty((n, k))
    ct = np.ascontiguousarray(centers.T)
    step = max(1, _BLOCK // max(1, dim))
    for a in range(0, n, step):
        b = min(n, a + step)
        dense = np.zeros((b - a, dim))
        lo, hi = off[a], off[b]
        dense[rows_all[lo:hi] - a, bins[lo:hi]] = w[lo:hi]
        d[a:b] = h2[a:b, None] + norms[None, :] - 2.0 * (dense @ ct)
    d = round_array(d, digits)
    order = np.lexsort((np.broadcast_to(cluster_ids, d.shape), d), axis=1)[:, :keep]
    return cluster_ids[order], np.take_along_axis(d, order, axis=1)
