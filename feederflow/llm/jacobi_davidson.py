"""Leading eigenpairs of a symmetric operator known only by its products."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Products = Callable[[np.ndarray], np.ndarray]


def _minres(products: Products, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one system per column, by ``steps`` MINRES steps.

    All columns advance together, so a step costs one call of ``products``.
    """
    dot = lambda a, b: np.einsum("ij,ij->j", a, b)
    over = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    found, rest = np.zeros_like(right), right.copy()
    way, image = right, products(right)
    earlier: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(steps):
        size = dot(image, image)
        part = over(dot(rest, image), size)
        found += part * way
        rest -= part * image
        if step == steps - 1:
            break
        earlier = [(way, image), *earlier[:1]]
        way, image = image, products(image)
        for old_way, old_image in earlier:
            share = over(dot(image, old_image), dot(old_image, old_image))
            way, image = way - share * old_way, image - share * old_image
    return found


def _added(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the span of ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new


def leading_eigenpairs(products: Products, size: int, count: int, inner_steps: int = 4, tolerance: float = 2e-14, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors in columns.

    Each round takes the best eigenpairs within the search space. A pair whose
    residual is within ``tolerance`` of the largest eigenvalue is locked; for
    every other one, MINRES solves the correction equation on the complement of
    all pairs, and the solution widens the search space. Raises if ``rounds``
    do not suffice.
    """
    count = min(count, size)
    most = max(8 * count, 48)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, min(size, 2 * count))))[0]
    image = products(basis)
    for _ in range(rounds):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        if basis.shape[1] > most:  # restart from the best part of the space
            turn = turn[:, : 3 * count]
            basis, image, values, turn = basis @ turn, image @ turn, values[: 3 * count], np.eye(3 * count)
        theta, pairs = values[:count], basis @ turn[:, :count]
        residual = image @ turn[:, :count] - pairs * theta
        open_pairs = np.linalg.norm(residual, axis=0) > tolerance * max(theta[0], 0)
        if not open_pairs.any() or basis.shape[1] == size:
            return theta, pairs
        outside = lambda x: x - pairs @ (pairs.T @ x)
        shifted = lambda x: outside(products(outside(x)) - x * theta[open_pairs])
        new = _added(basis, _minres(shifted, -outside(residual[:, open_pairs]), inner_steps))
        if not new.shape[1]:
            return theta, pairs
        basis, image = np.hstack([basis, new]), np.hstack([image, products(new)])
    raise RuntimeError(f"eigenpairs did not settle in {rounds} rounds")
