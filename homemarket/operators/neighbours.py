"""Final stage of the comparable sales search: k-nearest neighbours among the bounded set of candidates in one box."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homemarket.functions.geometry import MEAN_EARTH_RADIUS_METRES

# Distances that round to the same millimetre are ties, so the search radius needs a small margin.
TIE_TOLERANCE_METRES = 0.002

_LEAF_SIZE = 64
_SEARCH_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 20
_DAY_BITS = 34


def nearest_in_box(
    searches: pa.Table,
    sales: pa.Table,
    count: int,
    within_metres: float,
    within_days: int,
) -> pa.Table:
    """Append ``comps``: the ``count`` nearest sales within each search's time window and ``reach``, nearest first."""
    queries = _Places(searches)
    candidates = _Places(sales)
    tree = _KDTree(candidates, within_days)
    reach = searches["reach"].to_numpy().copy()
    id_rank = pc.rank(sales["row_id"]).to_numpy()

    def top_k(search: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
        """Return the nearest sales in each search's nodes as arrays of search, sale, distance and zero-based rank."""
        start, size = tree.in_window(node, queries.day[search])
        if size.sum() > _PAIR_BATCH_SIZE and search[0] < search[-1]:
            left = search <= (search[0] + search[-1]) // 2
            return [
                *map(
                    np.concatenate,
                    zip(
                        top_k(search[left], node[left]),
                        top_k(search[~left], node[~left]),
                    ),
                )
            ]
        sale = tree.sales[
            np.repeat(start + size - size.cumsum(), size) + np.arange(size.sum())
        ]
        search = np.repeat(search, size)
        distances = queries.metres(search, candidates, sale)
        matches = np.flatnonzero(distances <= np.minimum(reach[search], within_metres))
        matches = matches[
            np.lexsort(
                (
                    id_rank[sale[matches]],
                    np.rint(distances[matches] * 1000),
                    search[matches],
                )
            )
        ]
        rank = np.arange(len(matches)) - np.searchsorted(
            search[matches], search[matches]
        )
        return [
            values[rank < count]
            for values in (search[matches], sale[matches], distances[matches], rank)
        ]

    results = []
    for batch in np.array_split(
        np.arange(len(searches)), len(searches) // _SEARCH_BATCH_SIZE + 1
    ):
        search, _, distances, rank = top_k(batch, tree.near_node(queries, batch, count))
        is_kth = rank == count - 1
        np.minimum.at(reach, search[is_kth], distances[is_kth] + TIE_TOLERANCE_METRES)
        results.append(top_k(*tree.leaves_within(queries, batch, reach)))
    search, sale, distances, _ = map(np.concatenate, zip(*results))
    comps = {
        "comp_row_id": sales["row_id"].take(sale).combine_chunks(),
        "comp_close_price": sales["close_price"].take(sale).combine_chunks(),
        "distance_m": pa.array(distances),
        "days_before": pa.array(queries.day[search] - candidates.day[sale]),
    }
    offsets = np.searchsorted(search, np.arange(len(searches) + 1)).astype(np.int32)
    comp_lists = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([*comps.values()], [*comps])
    )
    return searches.append_column("comps", comp_lists)


class _Places:
    """Sale coordinates and close days. Euclidean distance between ``points`` never exceeds great-circle distance."""

    def __init__(self, sales: pa.Table):
        self.day = sales["day"].to_numpy().astype(np.int64)
        self.latitude, self.longitude = (
            sales[name].to_numpy().astype(float) for name in ("latitude", "longitude")
        )
        lat_rad = np.radians(self.latitude)
        lon_rad = np.radians(self.longitude)
        self.parallel = np.cos(lat_rad)
        unit_vectors = (
            self.parallel * np.cos(lon_rad),
            self.parallel * np.sin(lon_rad),
            np.sin(lat_rad),
        )
        self.points = MEAN_EARTH_RADIUS_METRES * np.column_stack(unit_vectors)

    def metres(
        self, indices: np.ndarray, other_places: "_Places", other: np.ndarray
    ) -> np.ndarray:
        lat_term = np.sin(
            np.radians(other_places.latitude[other] - self.latitude[indices]) / 2
        )
        lon_term = np.sin(
            np.radians(other_places.longitude[other] - self.longitude[indices]) / 2
        )
        haversine = (
            lat_term * lat_term
            + self.parallel[indices]
            * other_places.parallel[other]
            * lon_term
            * lon_term
        )
        return np.arcsin(np.sqrt(np.minimum(haversine, 1))) * (
            2 * MEAN_EARTH_RADIUS_METRES
        )


class _KDTree:
    """K-d tree of sales, split at the median of the widest axis. Node 1 is the root; n has children 2n and 2n+1."""

    def __init__(self, places: _Places, within_days: int):
        size = len(places.day)
        self._depth = (size // _LEAF_SIZE).bit_length()
        self._within_days = within_days
        order, levels = np.arange(size), []
        for depth in range(self._depth + 1):
            segment = (np.arange(size) << depth) // size
            points = places.points[order]
            offsets = np.searchsorted(segment, np.arange(1 << depth))
            low = np.minimum.reduceat(points, offsets)
            high = np.maximum.reduceat(points, offsets)
            keys = ((segment + (1 << depth)) << _DAY_BITS) + places.day[order]
            key_order = np.argsort(keys)
            levels.append((low, high, keys[key_order], order[key_order]))
            order = order[
                np.lexsort(
                    (
                        points[np.arange(size), (high - low).argmax(axis=1)[segment]],
                        segment,
                    )
                )
            ]
        self._low, self._high, self._keys, self.sales = map(
            np.concatenate, zip(*levels)
        )

    def in_window(
        self, node: np.ndarray, day: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset into ``sales`` and the count of each node's sales in the lookback window before ``day``."""
        end_key = (node << _DAY_BITS) + day
        start = np.searchsorted(self._keys, end_key - self._within_days)
        return start, np.searchsorted(self._keys, end_key) - start

    def _gap(self, node: np.ndarray, points: np.ndarray) -> np.ndarray:
        axis_distances = np.maximum(
            np.maximum(self._low[node - 1] - points, points - self._high[node - 1]), 0
        )
        return np.sqrt(np.einsum("...i,...i", axis_distances, axis_distances))

    def near_node(self, queries: _Places, search: np.ndarray, count: int) -> np.ndarray:
        """For each search, keep descending to the nearest child with at least ``count`` sales in its time window."""
        node = np.ones_like(search)
        day = queries.day[search, None]
        points = queries.points[search, None]
        for _ in range(self._depth):
            children = 2 * node[:, None] + (0, 1)
            distances = np.where(
                self.in_window(children, day)[1] >= count,
                self._gap(children, points),
                np.inf,
            )
            node = np.where(
                np.isfinite(distances).any(axis=1),
                2 * node + distances.argmin(axis=1),
                node,
            )
        return node

    def leaves_within(
        self, queries: _Places, search: np.ndarray, reach: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (search, leaf) pairs for all leaves within each search's radius ``reach``, in search order."""
        node = np.ones_like(search)
        for _ in range(self._depth):
            search = np.repeat(search, 2)
            node = (2 * node[:, None] + (0, 1)).ravel()
            in_radius = self._gap(node, queries.points[search]) <= reach[search]
            search, node = search[in_radius], node[in_radius]
        return search, node
