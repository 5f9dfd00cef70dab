"""The map-side step of `connected_components`, which finds components within a partition."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Process this many Arrow batches at a time to limit task memory.
MAX_BUFFERED_BATCHES = 100


def local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each code to the code with the lowest priority value in its local component."""
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        priorities = np.concatenate([edges["priority_a"], edges["priority_b"]])
        order = np.argsort(priorities, kind="stable")
        node_ids = np.empty_like(order)
        node_ids[order], codes = pd.factorize(endpoints[order])
        roots = label_components(*np.split(node_ids, 2), len(codes))
        yield pd.DataFrame({"code": codes, "leader": codes[roots]})


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the lowest node id in its component, given edges `src` to `dst`."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
