"""Gibbs sampling of seating arrangements in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating only through the table count of each dish (word type), so one Gibbs step resamples
all of a dish's customers (tokens) jointly and keeps only that count. Given a new-table weight ``x``, ``c``
customers occupy ``t`` tables with probability proportional to ``S(c, t) * x ** t``, where the generalized
Stirling number ``S`` sums over all such seatings (Teh, 2006).
"""

import numpy as np

from loadshift.llm.arrays import runs

# Above this customer count, table counts are sampled from a saddle-point approximation of the exact distribution.
MAX_EXACT_CUSTOMERS = 256

_CHOICE_BATCH_SIZE = 1 << 18


def sample_new_table_weights(
    tables: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable, which makes its dishes conditionally independent.

    Its mean is the standard new-table weight, ``strength + discount * tables``.
    """
    return rng.gamma(strength / discount + tables, discount)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight."""
    tables = np.minimum(customers, 1)
    weights = np.maximum(weights, 1e-100)
    exact_indices = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_indices = exact_indices[
        np.argsort(customers[exact_indices].astype(np.int16), kind="stable")
    ]
    stirling = log_stirling(int(customers[exact_indices].max(initial=1)), discount)
    for start, stop in zip(*runs(customers[exact_indices])):
        count = customers[exact_indices[start]]
        for batch in np.array_split(
            exact_indices[start:stop], (stop - start) * count // _CHOICE_BATCH_SIZE + 1
        ):
            logits = stirling[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(weights[batch])
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[batch] = 1 + (
                cumulative < rng.random(len(batch)) * cumulative[-1]
            ).sum(axis=0)
    is_large = customers > MAX_EXACT_CUSTOMERS
    tables[is_large] = _sample_large_table_counts(
        customers[is_large], weights[is_large], discount, rng
    )
    return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute ``log S(c, t)`` up to ``max_customers`` by recurrence: each customer starts a table or joins one."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for count in range(1, max_customers):
        log_s[count + 1, 1 : count + 1] = log_s[count, 1 : count + 1]
        log_s[count + 1, 1 : count + 1] += np.log(
            count - discount * np.arange(1, count + 1)
        )
        log_s[count + 1, 1:] = np.logaddexp(log_s[count + 1, 1:], log_s[count, :-1])
    return log_s


def _sample_large_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts using a saddle-point approximation.

    Tables after the first follow a Poisson process, exponentially tilted so that its expected customer count
    equals the number of remaining customers.
    """
    remaining_customers = customers - 1.0
    low = np.full(len(remaining_customers), -200.0)
    high = np.zeros(len(remaining_customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_target = (
            weights * -np.expm1(mid) * np.exp((discount - 1) * mid)
            > remaining_customers
        )
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = weights / discount * -np.expm1(discount * low)
    variance = np.maximum(
        mean - remaining_customers / (1 + (1 - discount) * np.expm1(-low)), 0.0
    )
    samples = mean + (rng.poisson(mean) - mean) * np.sqrt(variance / mean)
    return np.clip(np.rint(samples).astype(np.int64) + 1, 1, customers)
