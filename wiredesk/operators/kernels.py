"""NumPy and Arrow kernels that run in Python workers, each on a bounded chunk of data partitioned by Spark."""

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100

# Block sizes for matrix multiplication. They bound task memory regardless of how the entries are distributed.
_FEATURES_PER_STRIP = 512
_ITEMS_PER_STRIP = 2048
_ROWS_PER_BAND = 128
_PRODUCTS_PER_CHUNK = 200_000

# Dense multiplication is cheaper for features that need more than this many products.
MAX_SPARSE_PRODUCTS = 2048


def connected_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each 0-based node with the smallest node in its connected component, given edges (``left``, ``right``)."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges (``a``, ``b``), yield every ``node`` with its component's smallest node as ``root``."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        ).sort()
        left, right = (
            pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in "ab"
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(connected_component_labels(left, right, len(nodes))),
            }
        )


class SparseColumns:
    """A CSC matrix with ``height`` rows, built from row indices (``places``) and ``weights`` per ``feature``."""

    def __init__(self, table: pa.Table, height: int):
        self.height = height
        self.lengths = pc.list_value_length(table["places"]).to_numpy().astype(np.int64)
        self._features = table["feature"].combine_chunks()
        self._ends = np.cumsum(self.lengths)
        self._places, self._weights = (
            pc.list_flatten(table[name]).to_numpy() for name in ("places", "weights")
        )

    def find(self, features: pa.ChunkedArray) -> np.ndarray:
        """Return the column index of each feature, or -1 if it is absent."""
        return pc.index_in(features, self._features).fill_null(-1).to_numpy()

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position in ``columns``, row index and weight of every entry in the given columns."""
        lengths = self.lengths[columns]
        col_pos = np.repeat(np.arange(len(columns)), lengths)
        offsets = (
            np.arange(len(col_pos))
            + (self._ends[columns] - np.cumsum(lengths))[col_pos]
        )
        return col_pos, self._places[offsets], self._weights[offsets]


# Left-side columns and right-side entries for a subset of the features.
MatrixBlock = tuple[SparseColumns, pa.Table]


def runs(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows into (key value, batches) pairs. The input must be sorted by the integer column ``key``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, starts = np.unique(batch[key].to_numpy(), return_index=True)
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return groupby(
        chain.from_iterable(map(split_by_key, batches)),
        lambda batch: batch[key][0].as_py(),
    )


def iter_matrix_blocks(
    batches: Iterable[pa.RecordBatch], height: int
) -> Iterator[MatrixBlock]:
    """Yield one block per ``piece``. Within each, left-side rows (those with ``places``) must come first."""
    for _, block_batches in runs(batches, "piece"):
        table = pa.Table.from_batches(block_batches)
        num_left_rows = np.count_nonzero(
            pc.list_value_length(table["places"]).to_numpy()
        )
        yield SparseColumns(table[:num_left_rows], height), table[num_left_rows:]


def _multiply(
    left: SparseColumns,
    items: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    dots: np.ndarray,
) -> None:
    """Accumulate into ``dots`` the dot products of ``left`` with the right vectors, given in coordinate format."""
    num_items = dots.shape[1]
    items, columns, weights = (
        values[columns >= 0] for values in (items, columns, weights)
    )
    is_dense = (
        np.bincount(columns, minlength=len(left.lengths)) * left.lengths
        > MAX_SPARSE_PRODUCTS
    )
    dense_cols = np.flatnonzero(is_dense)
    dense_idx = np.where(is_dense, np.cumsum(is_dense) - 1, -1)[columns]

    for start in range(0, len(dense_cols), _FEATURES_PER_STRIP):
        strip = dense_cols[start : start + _FEATURES_PER_STRIP]
        a = np.zeros((len(strip), left.height))
        b = np.zeros((len(strip), num_items))
        col_pos, row_idx, left_weights = left.entries(strip)
        a[col_pos, row_idx] = left_weights
        strip_entries = np.flatnonzero(
            (dense_idx >= start) & (dense_idx < start + len(strip))
        )
        b[dense_idx[strip_entries] - start, items[strip_entries]] = weights[
            strip_entries
        ]
        for row_start in range(0, left.height, _ROWS_PER_BAND):
            row_slice = slice(row_start, row_start + _ROWS_PER_BAND)
            dots[row_slice] += a[:, row_slice].T @ b

    sparse_entries = np.flatnonzero(dense_idx < 0)
    chunk_ids = np.cumsum(left.lengths[columns[sparse_entries]]) // _PRODUCTS_PER_CHUNK
    for chunk in np.split(sparse_entries, np.flatnonzero(np.diff(chunk_ids)) + 1):
        col_pos, row_idx, left_weights = left.entries(columns[chunk])
        np.add.at(
            dots.reshape(-1),
            row_idx * num_items + items[chunk][col_pos],
            left_weights * weights[chunk][col_pos],
        )


def tile_products(
    left: SparseColumns, right: pa.Table, size: int, blocks: Iterable[MatrixBlock] = ()
) -> pa.Table:
    """Return ``dots`` against the whole right tile for each left row (``place``) that shares a feature with it.

    ``blocks`` holds additional features of the same vectors. Their products accumulate into a single matrix.
    """
    dots = np.zeros((left.height, size))
    for left, right in chain([(left, right)], blocks):
        _multiply(
            left,
            right["place"].to_numpy(),
            left.find(right["feature"]),
            right["weight"].to_numpy(),
            dots,
        )
    row_idx = np.flatnonzero(dots.any(axis=1))
    # Compact the nonzero rows in place, since fancy indexing would copy the matrix.
    for dst, src in enumerate(row_idx):
        dots[dst] = dots[src]
    return pa.table(
        {
            "place": pa.array(row_idx, pa.int32()),
            "dots": pa.ListArray.from_arrays(
                np.arange(len(row_idx) + 1) * size, dots[: len(row_idx)].reshape(-1)
            ),
            "others": pa.nulls(len(row_idx), pa.list_(right["item"].type)),
            "norms": pa.nulls(len(row_idx), pa.list_(pa.float64())),
        }
    )


def best_products(
    left: SparseColumns, right: pa.Table, count: int, tolerance: float
) -> pa.Table:
    """Return top-``count`` nearest-neighbor candidates (``others``) and their ``dots`` for each left row (``place``).

    Right vectors must be complete. They are scored by dot product over norm; the caller resolves ties within
    ``tolerance``. Items are processed in name order, so one that only ties the cutoff from earlier strips is dropped.
    """
    names = pc.unique(right["item"]).sort()
    items = pc.index_in(right["item"], names).to_numpy()
    columns = left.find(right["feature"])
    weights = right["weight"].to_numpy()
    norms = np.sqrt(np.bincount(items, weights * weights, len(names)))

    top_scores = np.zeros((left.height, count))
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(names), _ITEMS_PER_STRIP):
        end = min(start + _ITEMS_PER_STRIP, len(names))
        strip_entries = np.flatnonzero((items >= start) & (items < end))
        dots = np.zeros((left.height, end - start))
        _multiply(
            left,
            items[strip_entries] - start,
            columns[strip_entries],
            weights[strip_entries],
            dots,
        )
        scores = dots / norms[start:end]
        cutoff = top_scores[:, :1]
        top_scores = np.partition(np.hstack([top_scores, scores]), -count, axis=1)[
            :, -count:
        ].copy()
        row_idx, item_idx = np.nonzero(
            (scores > cutoff) & (scores >= top_scores[:, :1] - tolerance)
        )
        candidates.append((row_idx, item_idx + start, dots[row_idx, item_idx]))

    row_idx, item_idx, dots = map(np.concatenate, zip(*candidates))
    selected = np.flatnonzero(
        dots / norms[item_idx] >= top_scores[row_idx, 0] - tolerance
    )
    selected = selected[np.argsort(row_idx[selected])]
    row_idx, starts = np.unique(row_idx[selected], return_index=True)
    values = {
        "dots": dots[selected],
        "others": names.take(item_idx[selected]),
        "norms": norms[item_idx[selected]],
    }
    lists = {
        name: pa.ListArray.from_arrays(np.append(starts, len(selected)), flat)
        for name, flat in values.items()
    }
    return pa.table({"place": pa.array(row_idx, pa.int32()), **lists})


def to_labelled_batches(table: pa.Table, **labels: int) -> list[pa.RecordBatch]:
    """Append ``labels`` as constant integer columns and split the table into small record batches."""
    for name, label in labels.items():
        table = table.append_column(
            name, pa.array(np.full(len(table), label, np.int32))
        )
    return table.to_batches(_ROWS_PER_BAND)
