"""Tail probabilities, computed in the JVM by the Commons Math library that ships with Spark."""

_COMMONS_MATH_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom, the normal approximation is more accurate than the t formula.
_NORMAL_APPROXIMATION_DOF = 1e9


def _call_commons_math(class_name: str, method: str, *args: str) -> str:
    sql_args = ", ".join(f"double({arg})" for arg in args)
    return f"double(try_reflect('{_COMMONS_MATH_PACKAGE}.{class_name}', '{method}', {sql_args}))"


def normal_two_sided_p_value(z: str) -> str:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return _call_commons_math("Erf", "erfc", f"abs({z}) / sqrt(2)")


def chi_square_p_value(statistic: str) -> str:
    """Return the upper-tail p-value of a chi-square statistic with one degree of freedom."""
    return normal_two_sided_p_value(f"sqrt({statistic})")


def student_t_two_sided_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` under Student's t distribution."""
    beta_x = f"({dof}) / ({dof} + pow({t}, 2))"
    exact_p_value = _call_commons_math(
        "Beta", "regularizedBeta", beta_x, f"({dof}) / 2", "0.5"
    )
    return f"IF({dof} > {_NORMAL_APPROXIMATION_DOF}, {normal_two_sided_p_value(t)}, {exact_p_value})"


def binomial_two_sided_p_value(successes: str, failures: str) -> str:
    """Return the two-sided p-value of the exact binomial test with success probability 0.5."""
    max_count = f"greatest({successes}, {failures})"
    min_count = f"least({successes}, {failures})"
    one_sided_p_value = _call_commons_math(
        "Beta", "regularizedBeta", "0.5", max_count, f"{min_count} + 1"
    )
    return f"least(1D, 2 * {one_sided_p_value})"
