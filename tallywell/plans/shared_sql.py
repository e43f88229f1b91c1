"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Sequence

ORDERS = "SELECT DISTINCT * FROM purchases"

FIRST_VISITS = """
SELECT user_id, ts AS first_ts, ts::DATE AS first_date, channel, device, country
FROM visits
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, visit_id) = 1
"""

PROFILES = f"""
SELECT *, user_id IN (SELECT user_id FROM purchases) AS is_payer FROM ({FIRST_VISITS})
"""

PARTICIPANTS = """
SELECT user_id, min(test_name) AS test_name, min(arm) AS arm, min(enrolled_on) AS enrolled_on
FROM enrolments
GROUP BY user_id
HAVING count(DISTINCT (test_name, arm)) = 1
"""


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for double-precision division that yields null for a zero denominator."""
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0))"


def money(amount: str) -> str:
    """Return SQL that casts a monetary amount to ``DECIMAL(28, 2)``, treating null as 0."""
    return f"coalesce({amount}, 0)::DECIMAL(28, 2)"


def correlation(x: str, y: str) -> str:
    """Return a SQL aggregate for Pearson correlation, null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def normalize_text(text: str) -> str:
    """Return SQL that normalizes case, punctuation and whitespace, and maps Cyrillic yo to ye."""
    lowercased = f"replace(lower({text}), 'ё', 'е')"
    return rf"trim(regexp_replace({lowercased}, '[^\p{{L}}\p{{N}}]+', ' ', 'g'))"


def numbered_steps(steps: Sequence[str]) -> str:
    """Return a query that numbers funnel steps and lists the events required to reach each."""
    return f"""
    SELECT step::INT AS step, {list(steps)}[step] AS event_type, {list(steps)}[:step] AS required
    FROM range(1, {len(steps) + 1}) numbers(step)
    """


def arm_funnels(steps: Sequence[str], horizon_days: int | None = None) -> str:
    """Return a query that counts participants and converted users per test, arm and step.

    A user converts at a step by completing it and all earlier steps, in any order.
    """
    horizon_filter = (
        "" if horizon_days is None else f"AND e.ts < p.enrolled_on + {horizon_days}"
    )
    return f"""
    SELECT test_name, arm, step, event_type, count(*) AS participants,
           count(*) FILTER (list_has_all(done, required)) AS users
    FROM (
        SELECT p.user_id, test_name, arm, list(e.event_type) AS done
        FROM ({PARTICIPANTS}) p
        LEFT JOIN app_log e ON e.user_id = p.user_id AND e.ts >= p.enrolled_on {horizon_filter}
        GROUP BY ALL
    ), ({numbered_steps(steps)})
    GROUP BY ALL
    """


def _integrate_p_value(log_density: str, lower_bound: str, tails: int) -> str:
    """Return SQL for a p-value, integrating a density in ``x`` from ``lower_bound`` to infinity.

    Uses exp-sinh quadrature.
    """
    log_offset = "pi() / 2 * sinh(i / 128)"
    log_pdf = f"list_transform([{lower_bound} + exp({log_offset})], lambda x: {log_density})[1]"
    term = f"exp({log_pdf} + {log_offset}) * pi() / 2 * cosh(i / 128) / 128"
    tail_area = (
        f"{tails} * list_sum(list_transform(range(-600, 601), lambda i: {term}))"
    )
    clamped_p = "CASE WHEN p < 1e-12 THEN 0 WHEN p > 1 THEN 1 ELSE p END"
    return f"list_transform([{tail_area}], lambda p: {clamped_p})[1]"


def normal_p_value(z: str) -> str:
    """Return SQL for the two-sided p-value of a standard normal statistic."""
    return _integrate_p_value("-x * x / 2 - ln(2 * pi()) / 2", f"abs({z})", tails=2)


def student_p_value(t: str, dof: str) -> str:
    """Return SQL for the two-sided p-value of a Student's t statistic."""
    log_norm = f"lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - ln({dof} * pi()) / 2"
    return _integrate_p_value(
        f"{log_norm} - ({dof} + 1) / 2 * ln(1 + x * x / {dof})", f"abs({t})", tails=2
    )


def chi2_p_value(chi2: str, dof: str) -> str:
    """Return SQL for the upper-tail p-value of a chi-squared statistic."""
    log_density = (
        f"({dof} / 2 - 1) * ln(x) - x / 2 - {dof} / 2 * ln(2) - lgamma({dof} / 2)"
    )
    return _integrate_p_value(log_density, chi2, tails=1)


def two_proportion_z(successes_a: str, n_a: str, successes_b: str, n_b: str) -> str:
    """Return SQL for the pooled two-proportion z statistic."""
    pooled = ratio(f"{successes_a} + {successes_b}", f"{n_a} + {n_b}")
    std_error = (
        f"sqrt({pooled} * (1 - {pooled}) * ({ratio('1', n_a)} + {ratio('1', n_b)}))"
    )
    return ratio(f"{ratio(successes_a, n_a)} - {ratio(successes_b, n_b)}", std_error)


def mann_whitney(samples: str, group_keys: str) -> str:
    """Return a query for the Mann-Whitney U statistic and p-value per group, using rank sums.

    The ``samples`` table must have ``value`` and ``in_a`` columns.
    """
    variance = f"n_a * n_b / 12 * (n + 1 - {ratio('tie_term', 'n * (n - 1)')})"
    z = ratio("greatest(abs(u - n_a * n_b / 2) - 0.5, 0)", f"sqrt({variance})")
    return f"""
    SELECT {group_keys}, u, {normal_p_value("z")} AS u_p_value
    FROM (
        SELECT *, {z} AS z
        FROM (
            SELECT {group_keys}, count(*) AS n, count(*) FILTER (in_a) AS n_a, n - n_a AS n_b,
                   sum(lowest_rank + (ties - 1) / 2) FILTER (in_a) - n_a * (n_a + 1) / 2 AS u,
                   sum(ties * ties - 1) AS tie_term
            FROM (
                SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY value) AS lowest_rank,
                       count(*) OVER (PARTITION BY {group_keys}, value) AS ties
                FROM {samples}
                WHERE value IS NOT NULL
            )
            GROUP BY {group_keys}
        )
        WHERE n_a > 0 AND n_b > 0
    )
    """
