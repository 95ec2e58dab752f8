"""Connected components of links within one task."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``size`` rows over the links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def with_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` of ``local_components`` after more links a-b, so that they needn't all be held at once."""
    return local_components(len(label), np.concatenate([np.arange(len(label)), a]), np.concatenate([label, b]))
