"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

LEAF_SIZE = 16


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, using seven half-size products per recursion level.

    Odd dimensions are zero-padded. Arithmetic wraps modulo 2**64, so an entry is exact whenever its final value fits
    in int64, even if intermediate sums overflow.
    """
    if min(*left.shape, right.shape[1]) <= leaf_size:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = multiply(a11 + a22, b11 + b22, leaf_size)
    m2 = multiply(a21 + a22, b11, leaf_size)
    m3 = multiply(a11, b12 - b22, leaf_size)
    m4 = multiply(a22, b21 - b11, leaf_size)
    m5 = multiply(a11 + a12, b22, leaf_size)
    m6 = multiply(a21 - a11, b11 + b12, leaf_size)
    m7 = multiply(a12 - a22, b21 + b22, leaf_size)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: left.shape[0], : right.shape[1]]


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    padded = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    return [
        quadrant for half in np.vsplit(padded, 2) for quadrant in np.hsplit(half, 2)
    ]
