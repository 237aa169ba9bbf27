"""Row-wise statistics over a small number of columns or expressions."""

from collections.abc import Iterable, Sequence


def total(terms: Iterable[str]) -> str:
    """Sum the terms from left to right."""
    return f"({' + '.join(terms)})"


def median(terms: Sequence[str]) -> str:
    """Compute the exact median of the terms."""
    sorted_terms = f"sort_array(array({', '.join(terms)}))"
    return f"(({sorted_terms}[{(len(terms) - 1) // 2}] + {sorted_terms}[{len(terms) // 2}]) / 2)"


def correlation_p_value(r: str, degrees_of_freedom: int) -> str:
    """Compute the two-sided t-test p-value of ``r`` under the null hypothesis of zero correlation.

    For integer degrees of freedom, Student's t CDF is a finite series in 1 - r^2
    (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    one_minus_r2 = f"(1 - {r} * {r})"
    is_odd = degrees_of_freedom % 2
    series = "0"
    for term in range(degrees_of_freedom // 2, 0, -1):
        series = f"(1 + {(2 * term - 1 + is_odd) / (2 * term + is_odd)}D * {one_minus_r2} * {series})"
    central_prob = (
        f"(asin(abs({r})) + abs({r}) * sqrt({one_minus_r2}) * {series}) * 2 / pi()"
        if is_odd
        else f"abs({r}) * {series}"
    )
    return f"greatest(1 - {central_prob}, 0D)"
