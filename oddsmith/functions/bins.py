"""Equal-width probability bins.

Edge ``i`` is the double product ``i * (1 / n_bins)``, as in NumPy. Rounding puts some edges just
above their decimal value, so with ten bins 0.3, 0.6 and 0.7 belong to bins 2, 5 and 6. Bins are
therefore assigned by comparing against the edges rather than with ``floor(p * n_bins)``.
"""


def bin_edge(index: str, n_bins: int | str) -> str:
    """Return the lower edge of a bin; the edge after the last bin is exactly 1.

    Throughout this module, ``n_bins`` is an integer or a SQL expression.
    """
    if isinstance(n_bins, int) and n_bins < 1:
        raise ValueError("n_bins must be at least 1")
    return f"IF({index} = {n_bins}, 1D, ({index}) * (1D / {n_bins}))"


def bin_center(index: str, n_bins: int | str) -> str:
    """Return the midpoint of a bin's edges."""
    return f"({bin_edge(index, n_bins)} + {bin_edge(f'{index} + 1', n_bins)}) / 2"


def bin_index(probability: str, n_bins: int | str, closed: str = "left") -> str:
    """Return the zero-based bin index of a probability. Bins include their ``closed`` edge.

    0 always falls in the first bin and 1 in the last.
    """
    comparison_op = {"left": ">=", "right": ">"}[closed]
    nearest_edge = f"int(rint({probability} * {n_bins}))"
    index = f"{nearest_edge} - IF({probability} {comparison_op} {bin_edge(nearest_edge, n_bins)}, 0, 1)"
    return f"greatest(0, least({n_bins} - 1, {index}))"
