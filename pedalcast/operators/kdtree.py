"""Task-local nearest-neighbor search over sites, using a k-d tree backed by numpy arrays."""

import numpy as np
import pyarrow as pa

# The site id of each leaf, and the node coordinates and offer bitmasks of each level.
KDTree = tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]

# Query points traverse the tree in batches of this size to bound memory usage.
_QUERY_BATCH_SIZE = 2048


def build_tree(sites: pa.Table) -> KDTree:
    """Build a k-d tree from ``site``, ``x``, ``y`` and the ``offers`` bitmask.

    Node ``i`` has children ``2i`` and ``2i + 1``. Its coordinates are its bounding box (left,
    right, bottom, top) and the position of one sample site. Its bitmasks are the union of all its
    sites' offers and the sample site's own offers.
    """
    ids, x, y, offers = (
        sites[name].to_numpy() for name in ("site", "x", "y", "offers")
    )
    indices = _contenders(ids, x + 1j * y, offers)
    if not len(indices):
        return ids, []
    depth = max(1, (len(indices) - 1).bit_length())
    indices = np.resize(indices, 2**depth)
    levels = []
    for level in range(depth + 1):
        indices = indices.reshape(2**level, -1)
        xs, ys = x[indices], y[indices]
        left = xs.min(1)
        right = xs.max(1)
        bottom = ys.min(1)
        top = ys.max(1)
        split_coords = np.where((right - left >= top - bottom)[:, None], xs, ys)
        indices = np.take_along_axis(indices, split_coords.argsort(1), 1)
        sample = indices[:, indices.shape[1] // 2]
        coords = np.stack([left, right, bottom, top, x[sample], y[sample]])
        bitmasks = np.stack([np.bitwise_or.reduce(offers[indices], 1), offers[sample]])
        levels.append((coords, bitmasks))
    return ids[indices.ravel()], levels[1:]


def search(
    tree: KDTree, x: pa.Array, y: pa.Array, needs: pa.Array, other_spot: bool
) -> pa.Array:
    """Return each point's nearest ``site`` matching ``needs`` and its ``distance``, or null."""
    x, y, needs = (values.to_numpy(zero_copy_only=False) for values in (x, y, needs))
    ids, levels = tree
    distance = np.full(len(x), np.nan)
    site = np.full(len(x), np.iinfo(np.int64).max)
    valid_indices = np.flatnonzero(np.isfinite(x) & np.isfinite(y) & bool(levels))
    for start in range(0, len(valid_indices), _QUERY_BATCH_SIZE):
        batch = valid_indices[start : start + _QUERY_BATCH_SIZE]
        point, leaf, radius = _find_nearest_leaves(
            levels, x[batch], y[batch], needs[batch], other_spot
        )
        distance[batch[point]] = radius[point]
        np.minimum.at(site, batch[point], ids[leaf])
    not_found = pa.array(np.isnan(distance))
    return pa.StructArray.from_arrays(
        [distance, site], ["distance", "site"], mask=not_found
    )


def _contenders(ids: np.ndarray, coords: np.ndarray, offers: np.ndarray) -> np.ndarray:
    """Return the indices of sites that can win a tie: the lowest id per location and offer bit."""
    order = np.lexsort((ids, coords.imag, coords.real))
    coords, offers = coords[order], offers[order]
    is_candidate = np.zeros(len(ids), bool)
    for bit in range(int(offers.max(initial=0)).bit_length()):
        matching = np.flatnonzero(offers >> bit & 1)
        is_candidate[matching[np.diff(coords[matching], prepend=np.nan) != 0]] = True
    return order[is_candidate]


def _find_nearest_leaves(
    levels: list, x: np.ndarray, y: np.ndarray, needs: np.ndarray, other_spot: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query point, nearest leaf) index pairs and each point's nearest distance.

    All points traverse the tree together. A node is pruned once its bounding box is beyond the
    point's search radius, an upper bound on the distance to a matching site. That bound comes from
    a matching sample site, or otherwise from the farthest corner of a box with a match.
    """
    radius = np.full(len(x), np.inf)
    point = np.arange(len(x))
    node = np.zeros(len(x), int)
    for coords, offers in levels:
        point = point.repeat(2)
        node = (2 * node[:, None] + (0, 1)).ravel()
        left, right, bottom, top, sample_x, sample_y = coords.take(node, axis=1)
        node_matches, sample_matches = (offers.take(node, axis=1) & needs[point]) != 0
        px, py = x[point], y[point]
        box_dist = _euclidean_norm(px - px.clip(left, right), py - py.clip(bottom, top))
        sample_dist = _euclidean_norm(px - sample_x, py - sample_y)
        corner_dist = _euclidean_norm(
            np.maximum(px - left, right - px), np.maximum(py - bottom, top - py)
        )
        if other_spot:
            node_matches &= corner_dist > 0
            sample_matches &= sample_dist > 0
            # If a box contains the query point, its only match may be at that excluded location.
            corner_dist[box_dist == 0] = np.inf
        bound = np.where(
            sample_matches, sample_dist, np.where(node_matches, corner_dist, np.inf)
        )
        np.minimum.at(radius, point, bound)
        active = np.flatnonzero(node_matches & (box_dist <= radius[point]))
        point, node = point[active], node[active]
    return point, node, radius


def _euclidean_norm(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(dx * dx + dy * dy)
