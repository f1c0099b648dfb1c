"""Allocate cells of points to centers under two-group proportionality constraints.

Cell c has `sizes[c]` points from group `group_ids[c]` (0 or 1), and assigning one to center j
costs `costs[c, j]`. A center with group counts t is feasible if `constraints @ t >= 0`, where
`constraints` is a 2 x 2 matrix.
"""

import numpy as np

# Relative duality gap at which the fractional solver stops.
PRECISION = 1e-7
MAX_STEPS = 500


def plan_quotas(
    costs: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray, min_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return integer quotas per (cell, center) and dual prices per (group, center).

    Every center gets at least `min_ratio` times each group's overall share, to within one point.
    The plan costs no more than the optimal fractional plan that satisfies every constraint.
    """
    group_masks = np.array([group_ids == 0, group_ids == 1])
    constraints = np.eye(2) - min_ratio * (group_masks @ sizes / sizes.sum())[:, None]
    quotas = _assign_to_cheapest(costs, sizes)
    if (constraints @ (group_masks @ quotas) >= 0).all():
        return quotas, np.zeros((2, costs.shape[1]))
    extra_costs = costs - costs.min(axis=1, keepdims=True)
    scale = np.average(extra_costs.mean(axis=1), weights=sizes) or 1.0
    totals, prices = _solve_fractional_plan(
        extra_costs / scale, sizes / sizes.sum(), group_ids, constraints
    )
    totals = _restore_feasibility(
        totals * (group_masks @ sizes / totals.sum(axis=1))[:, None], constraints
    )
    for mask, total, price in zip(group_masks, totals, prices):
        quotas[mask] = _solve_integer_plan(
            extra_costs[mask] / scale, sizes[mask], total, price
        )
    return quotas, prices * scale


def _assign_to_cheapest(costs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sizes[:, None] * (costs.argmin(axis=1)[:, None] == np.arange(costs.shape[1]))


def _restore_feasibility(totals: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Blend in just enough of the uniform allocation to offset rounding error in large totals."""
    uniform = totals.mean(axis=1, keepdims=True)
    deficit = np.maximum(-constraints @ totals, 0)
    return totals + (deficit / (deficit + constraints @ uniform)).max() * (
        uniform - totals
    )


def _solve_fractional_plan(
    costs: np.ndarray, sizes: np.ndarray, group_ids: np.ndarray, constraints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return optimal totals and dual prices per (group, center).

    Uses a primal-dual barrier method starting from the uniform allocation, which is feasible. Each
    Newton step eliminates the per-cell variables, leaving a linear system in the 2 K multipliers.
    """
    k = costs.shape[1]
    group_masks = np.array([group_ids == 0, group_ids == 1])
    flows = np.outer(sizes, np.full(k, 1 / k))
    multipliers = np.ones((2, k))
    surplus = constraints @ (group_masks @ flows)
    reduced_costs = costs + 1
    for _ in range(MAX_STEPS):
        gap = np.vdot(flows, reduced_costs) + np.vdot(surplus, multipliers)
        if gap <= PRECISION * max(np.vdot(flows, costs), PRECISION):
            return group_masks @ flows, -constraints.T @ multipliers
        barrier_param = 0.25 * gap / (flows.size + surplus.size)
        scaling = flows / reduced_costs
        shares = scaling / scaling.sum(axis=1, keepdims=True)
        base_step = barrier_param / reduced_costs - flows
        residual = sizes[:, None] - (flows + base_step).sum(axis=1, keepdims=True)
        base_step += shares * residual

        system = np.diag((surplus / multipliers).ravel())
        for mask, weights in zip(group_masks, constraints.T):
            coupling = scaling[mask].T @ shares[mask] * (1 - np.eye(k))
            system += np.kron(
                np.outer(weights, weights), np.diag(coupling.sum(axis=1)) - coupling
            )
        rhs = barrier_param / multipliers - constraints @ (
            group_masks @ (flows + base_step)
        )
        system[np.diag_indices(2 * k)] *= 1 + 1e-14
        d_multipliers = np.linalg.solve(system, rhs.ravel()).reshape(2, k)

        correction = (constraints.T @ d_multipliers)[group_ids]
        correction -= (shares * correction).sum(axis=1, keepdims=True)
        d_surplus = (barrier_param - surplus * d_multipliers) / multipliers - surplus
        d_reduced_costs = -correction - residual / scaling.sum(axis=1, keepdims=True)
        _apply_step((flows, base_step + scaling * correction), (surplus, d_surplus))
        _apply_step((reduced_costs, d_reduced_costs), (multipliers, d_multipliers))
    raise ArithmeticError(f"the prices did not settle in {MAX_STEPS} steps")


def _apply_step(*updates: tuple[np.ndarray, np.ndarray]) -> None:
    """Apply (values, delta) updates in place, with a shared step size that keeps them positive."""
    max_decrease = max((-delta / values).max() for values, delta in updates)
    for values, delta in updates:
        values += delta / max(1.0, max_decrease / 0.9)


def _solve_integer_plan(
    costs: np.ndarray, sizes: np.ndarray, totals: np.ndarray, prices: np.ndarray
) -> np.ndarray:
    """Find one group's min-cost integer quotas matching each center's total, rounded up or down.

    Points are reassigned along shortest paths between centers, first to satisfy the totals and
    then to reduce cost.
    """
    # Quantize costs to integers so sums are exact and rounding cannot create negative cycles.
    resolution = (costs.max() + np.abs(prices).max()) / 2**42 or 1.0
    costs = np.rint(costs / resolution)
    k = len(totals)
    quotas = _assign_to_cheapest(costs + np.rint(prices / resolution), sizes)
    low, high = np.floor(totals), np.ceil(totals)
    while True:
        cell_ids, center_ids = np.nonzero(quotas)
        move_costs = costs[cell_ids] - costs[cell_ids, center_ids][:, None]
        edge_costs = np.full((k, k), np.inf)
        np.minimum.at(edge_costs, center_ids, move_costs)
        lengths, next_hop = _shortest_paths(edge_costs)

        counts = quotas.sum(axis=0)
        source_gain = 1 * (counts > high) - (counts <= low)
        sink_gain = 1 * (counts < low) - (counts >= high)
        feasibility_gain = np.where(
            np.isfinite(lengths), source_gain[:, None] + sink_gain, -1
        )
        np.fill_diagonal(feasibility_gain, -1)
        max_gain = feasibility_gain.max()
        node, sink = divmod(
            np.where(feasibility_gain == max_gain, lengths, np.inf).argmin(), k
        )
        if max_gain < 0 or (max_gain == 0 and lengths[node, sink] >= 0):
            return quotas

        amount = int(max(1, min(counts[node] - high[node], low[sink] - counts[sink])))
        moves = []
        while node != sink:
            next_node = next_hop[node, sink]
            cell = cell_ids[
                np.where(center_ids == node, move_costs[:, next_node], np.inf).argmin()
            ]
            moves.append((cell, node, next_node))
            amount = min(amount, quotas[cell, node])
            node = next_node
        for cell, node, next_node in moves:
            quotas[cell, [node, next_node]] += (-amount, amount)


def _shortest_paths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all-pairs shortest path lengths and next hops between centers (Floyd-Warshall)."""
    next_hop = np.indices(lengths.shape)[1]
    for via in range(len(lengths)):
        via_lengths = lengths[:, [via]] + lengths[via]
        next_hop = np.where(via_lengths < lengths, next_hop[:, [via]], next_hop)
        lengths = np.minimum(lengths, via_lengths)
    return lengths, next_hop
