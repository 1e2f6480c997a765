"""Plain Python and NumPy helpers that run inside Spark tasks.

The module is shipped to executors by value, so Python workers do not need
the package installed.  Keep it free of Spark imports.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def fold_one(text: str, form: str) -> str:
    """Decompose ``text`` and drop its combining marks.

    ``NFKD`` mode drops every character with a non-zero combining class (the
    cleaning rule); ``NFD`` mode drops characters of category ``Mn`` (the
    retrieval rule, which leaves ligatures alone).
    """
    decomposed = unicodedata.normalize(form, text)
    if form == "NFKD":
        return "".join(c for c in decomposed if not unicodedata.combining(c))
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


def fold_series(values: pd.Series, form: str) -> pd.Series:
    """Fold a batch of strings, computing each distinct value once."""
    present = values.dropna()
    mapping = {v: fold_one(v, form) for v in pd.unique(present)}
    return values.map(mapping)


def fold_token_series(values: pd.Series, form: str) -> pd.Series:
    """Fold every string of every array in a batch."""
    cache: dict[str, str] = {}

    def fold_list(tokens):
        if tokens is None:
            return None
        out = []
        for t in tokens:
            if t is None:
                out.append(None)
                continue
            f = cache.get(t)
            if f is None:
                f = fold_one(t, form)
                cache[t] = f
            out.append(f)
        return out

    return values.map(fold_list)


def unit_word_sums(texts: pd.Series, places: dict[str, int], vectors: np.ndarray) -> pd.Series:
    """For each list of words, the sum of their vectors scaled to unit length; null if it is zero."""
    def unit(words):
        known = [] if words is None else [places[w] for w in words if w in places]
        total = vectors[known].sum(axis=0)
        norm = np.sqrt(total @ total)
        return total / norm if norm > 0 else None
    return texts.map(unit)


class BestFinds:
    """The ``k`` finds of lowest cost for each of ``n`` rows, while candidates come by in the order that settles ties."""

    def __init__(self, n: int, k: int):
        self.k, self.seen, self.ids = k, 0, []
        self.cost = np.full((n, k), np.inf)
        self.place = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, row: np.ndarray, cost: np.ndarray, column: np.ndarray) -> None:
        """Offer candidates ``column`` of the present batch to the rows."""
        touched, at = np.unique(row, return_inverse=True)
        rows = np.concatenate([np.repeat(np.arange(len(touched)), self.k), at])
        costs = np.concatenate([self.cost[touched].ravel(), cost])
        places = np.concatenate([self.place[touched].ravel(), self.seen + column])
        order = np.lexsort((places, costs, rows))
        first = np.searchsorted(rows[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(self.k)]
        self.cost[touched], self.place[touched] = costs[best], places[best]

    def passed(self, ids: pa.Array) -> None:
        """The present batch, whose ids are ``ids``, has gone by."""
        self.ids.append(ids)
        self.seen += len(ids)

    def tables(self, qids: pa.Array, rows_at_once: int = 8192):
        """The finds of all rows, some rows at a time."""
        ids = pa.chunked_array(self.ids).combine_chunks()
        for start in range(0, len(self.cost), rows_at_once):
            row, column = np.nonzero(np.isfinite(self.cost[start:start + rows_at_once]))
            row += start
            yield pa.RecordBatch.from_arrays([qids.take(pa.array(row)), ids.take(pa.array(self.place[row, column])),
                                              pa.array(self.cost[row, column])], names=["qid", "cid", "dist"])


def search_parts(batches, start):
    """Run one search per ``_part`` over rows sorted by part, with its queries before its candidates.

    ``start(queries)`` returns an object with ``compare(candidates)`` and ``found()``, which yields batches.
    """
    part, asked, search = None, [], None
    for batch in batches:
        parts, sides = (batch.column(c).to_numpy() for c in ("_part", "_side"))
        cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(sides) != 0)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(parts)]):
            if low == high:
                continue
            if parts[low] != part:
                if search:
                    yield from search.found()
                part, asked, search = parts[low], [], None
            piece = batch.slice(low, high - low)
            if sides[low] == 0:
                asked.append(piece)
            elif search or asked:
                search = search or start(pa.Table.from_batches(asked).combine_chunks())
                asked = []
                search.compare(piece)
    if search:
        yield from search.found()


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


class NearestVectors:
    """The exact ``k`` nearest candidates of each query vector by squared distance.

    Distances are sums of squared differences in float64, rounded to
    ``decimals`` if given.  A product of matrices gives them roughly; only what
    may be among the nearest is then computed exactly.
    """

    def __init__(self, queries: pa.Table, k: int, exclude_self: bool, decimals: int | None, rows_at_once: int = 32):
        self.qids = queries.column("qid").combine_chunks()
        self.own = self.qids.to_numpy(zero_copy_only=False) if exclude_self else None
        self.vectors = _matrix(queries.column("vec").combine_chunks())
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.k, self.decimals, self.rows_at_once = k, decimals, rows_at_once
        self.best = BestFinds(len(self.vectors), k)

    def _rough(self, q: np.ndarray, turned: np.ndarray) -> np.ndarray:
        """Squared distances less the query's own square; the last row of ``turned`` has the candidates' squares."""
        doubled = np.hstack([-2 * q, np.ones((len(q), 1))])
        if np.count_nonzero(q) * 16 > q.size:
            return doubled @ turned
        out = np.empty((len(q), turned.shape[1]))
        for k, row in enumerate(doubled):
            used = np.flatnonzero(row)
            np.dot(row[used], turned[used], out=out[k])
        return out

    def compare(self, candidates: pa.RecordBatch) -> None:
        ids = None if self.own is None else candidates.column("cid").to_numpy(zero_copy_only=False)
        vectors = _matrix(candidates.column("vec"))
        squares = np.einsum("ij,ij->i", vectors, vectors)
        turned = np.vstack([vectors.T, squares])
        step = 0.0 if self.decimals is None else 10.0 ** -self.decimals
        for start in range(0, len(self.vectors), self.rows_at_once):
            at = slice(start, start + self.rows_at_once)
            q, qq = self.vectors[at], self.squares[at]
            rough = self._rough(q, turned)
            if self.own is not None:
                rough[self.own[at][:, None] == ids[None]] = np.inf
            slack = 1e-9 * (qq + squares.max()) + 1e-12
            # Candidates come in the order of their ids, so a later one must be nearer by a whole step.
            limit = self.best.cost[at, -1] - qq - step / 2 + slack
            if np.isinf(limit).any() and rough.shape[1] > self.k:
                limit = np.minimum(limit, np.partition(rough, self.k - 1, axis=1)[:, self.k - 1] + step + slack)
            near = rough <= np.minimum(limit, np.finfo(float).max)[:, None]
            row, column = np.divmod(np.flatnonzero(near), near.shape[1])
            if len(row):
                apart = vectors[column] - q[row]
                exact = np.einsum("ij,ij->i", apart, apart)
                self.best.add(start + row, exact if self.decimals is None else np.round(exact, self.decimals), column)
        self.best.passed(candidates.column("cid"))

    def found(self):
        return self.best.tables(self.qids)


class BestWorded:
    """The ``k`` texts with the highest word score for each query.

    A query has ``palabras`` with their weights ``pesos``; a candidate has the
    words of its text, repeats included.  ``dist`` is the negative score.
    """

    TEXTS_AT_ONCE = 20_000

    def __init__(self, queries: pa.Table, k: int, mean_words: float, saturation: float, length_share: float, decimals: int):
        self.qids = queries.column("qid").combine_chunks()
        asked, weights = (queries.column(c).combine_chunks() for c in ("palabras", "pesos"))
        codes = asked.flatten().dictionary_encode()
        self.words, code, weight = codes.dictionary, codes.indices.to_numpy(), weights.flatten().to_numpy()
        self.weights = np.zeros(len(self.words))
        self.weights[code] = weight
        self.ends = np.cumsum(asked.value_lengths().to_numpy())
        self.starts, self.code = self.ends - asked.value_lengths().to_numpy(), code
        self.k, self.mean_words, self.saturation, self.length_share = k, mean_words, saturation, length_share
        self.scale = 10.0 ** decimals
        self.best, self.waiting = BestFinds(len(self.qids), k), []

    def _values(self, texts: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """For each asked word in the texts, which texts have it and what it gives them."""
        lengths = texts.value_lengths().to_numpy()
        code = pc.fill_null(pc.index_in(texts.flatten(), value_set=self.words), -1).to_numpy()
        text = np.repeat(np.arange(len(lengths)), lengths)[code >= 0]
        both, times = np.unique(code[code >= 0].astype(np.int64) * len(lengths) + text, return_counts=True)
        word, text = both // len(lengths), both % len(lengths)
        damped = self.saturation * (1 - self.length_share + self.length_share * lengths[text] / self.mean_words)
        value = self.weights[word] * (self.saturation + 1) * times / (times + damped)
        cuts = np.flatnonzero(np.diff(word, prepend=-1))
        return {int(word[a]): (text[a:b], value[a:b]) for a, b in zip(cuts, [*cuts[1:], len(word)])}

    def compare(self, candidates: pa.RecordBatch) -> None:
        self.waiting.append(candidates.select(["cid", "palabras"]))
        if sum(map(len, self.waiting)) >= self.TEXTS_AT_ONCE:
            self._score()

    def _score(self) -> None:
        texts, self.waiting = pa.Table.from_batches(self.waiting).combine_chunks(), []
        n, values = len(texts), self._values(texts.column("palabras").combine_chunks())
        highest = np.zeros(len(self.words))
        for word, (_, value) in values.items():
            highest[word] = value.max()
        everywhere = {}
        for word, (text, value) in values.items():
            if len(text) * 32 > n:
                everywhere[word] = np.zeros(n)
                everywhere[word][text] = value
        # Only queries whose words could together beat their present last find are scored.
        reach = np.concatenate(([0.0], np.cumsum(highest[self.code])))
        reach = reach[self.ends] - reach[self.starts]
        limit = np.maximum(-self.best.cost[:, -1], 0.0) + 0.5 / self.scale - 1e-9
        rows, columns, costs = [], [], []
        for query in np.flatnonzero(reach + 1e-9 >= limit).tolist():
            score = np.zeros(n)
            for word in self.code[self.starts[query]:self.ends[query]].tolist():
                if word in everywhere:
                    score += everywhere[word]
                elif word in values:
                    text, value = values[word]
                    score[text] += value
            column = np.flatnonzero(score >= limit[query])
            total = score[column]
            if len(column) > 4 * self.k:
                last = np.partition(total, len(column) - self.k)[len(column) - self.k]
                good = total >= last - 1 / self.scale
                column, total = column[good], total[good]
            if not len(column):
                continue
            cost = -np.floor(total * self.scale + 0.5) / self.scale
            first = np.argsort(cost, kind="stable")[:self.k]
            first = first[cost[first] < 0]
            rows.append(np.full(len(first), query))
            columns.append(column[first])
            costs.append(cost[first])
        if sum(map(len, rows)):
            self.best.add(np.concatenate(rows), np.concatenate(costs), np.concatenate(columns))
        self.best.passed(texts.column("cid").combine_chunks())

    def found(self):
        if self.waiting:
            self._score()
        return self.best.tables(self.qids)


def add_products(places, values, basis: np.ndarray, total: np.ndarray, rows_at_once: int = 4096) -> None:
    """Add ``r (r . basis)`` to ``total`` for every sparse row ``r``.

    ``places`` and ``values`` are Arrow lists, one per row; no row is empty.
    """
    for start in range(0, len(places), rows_at_once):
        at, value = places[start:start + rows_at_once], values[start:start + rows_at_once]
        first = np.concatenate(([0], np.cumsum(at.value_lengths().to_numpy(zero_copy_only=False))))
        place, number = at.flatten().to_numpy(), value.flatten().to_numpy()
        seen = np.add.reduceat(basis[place] * number[:, None], first[:-1], axis=0)
        spread = np.repeat(seen, np.diff(first), axis=0) * number[:, None]
        order = np.argsort(place, kind="stable")
        cuts = np.flatnonzero(np.concatenate(([True], np.diff(place[order]) > 0)))
        total[place[order][cuts]] += np.add.reduceat(spread[order], cuts, axis=0)


def nearest_pivots(frame: pd.DataFrame, pivots: dict[int, np.ndarray], chunk: int = 1024) -> pd.DataFrame:
    """Add the nearest pivot of the same length, ``_cell``, and its distance, ``_reach``, to vectors ``_vec``."""
    cell, reach = np.zeros(len(frame), np.int32), np.zeros(len(frame))
    for dim, rows in frame.groupby("_dim").indices.items():
        points = pivots[int(dim)]
        for start in range(0, len(rows), chunk):
            at = rows[start:start + chunk]
            vectors = np.array([frame["_vec"].iat[i] for i in at], np.float64).reshape(len(at), int(dim))
            products = vectors @ points.T
            cell[at] = np.argmin((points ** 2).sum(axis=1) - 2 * products, axis=1)
            reach[at] = np.sqrt(((vectors - points[cell[at]]) ** 2).sum(axis=1))
    return frame.assign(_cell=cell, _reach=reach)


def versions_in_force(deliveries: list[tuple]) -> list[tuple]:
    """Those of (received, id, visit time, ...) that were a visit's latest version at some moment, in order.

    Of deliveries received together only the latest counts.  On equal visit
    times the one received first, then the smaller id, stays.
    """
    ordered = sorted(deliveries, key=lambda d: d[1])
    ordered.sort(key=lambda d: d[2], reverse=True)
    ordered.sort(key=lambda d: d[0])
    kept: list[tuple] = []
    for delivery in ordered:
        if not kept or delivery[2] > kept[-1][2]:
            kept.append(delivery)
    return kept
