"""DuckDB SQL fragments shared by the queries. They favor clarity over speed."""


def squared_distance(left: str, right: str) -> str:
    return f"list_sum(list_transform({left}, lambda v, d: (v - {right}[d]) * (v - {right}[d])))"


def is_vector(dims: int | str) -> str:
    finite_count = "len(list_filter(features, lambda v: isfinite(v)))"
    return f"len(features) = {dims} AND {finite_count} = {dims}"


def is_valid(dims: int | str) -> str:
    return f"grp IS NOT NULL AND {is_vector(dims)}"


def coordinates(vector: str, alias: str = "coord") -> str:
    """Build SELECT expressions that unnest a vector into rows of `dim` and `alias`."""
    return f"(generate_subscripts({vector}, 1) - 1)::INT AS dim, unnest({vector}) AS {alias}"


def center_set(name: str) -> str:
    return f"(SELECT cluster_no, center FROM start_centers WHERE center_set = '{name}')"


def assigned(points: str, centers: str) -> str:
    """Build a subquery adding `cluster_no`, `cost` and `dist` for the nearest center in the named set."""
    return f"""(
        SELECT * EXCLUDE (best), best.cluster_no, best.cost, sqrt(best.cost) AS dist
        FROM (
            SELECT p.*, list_min(list_transform(every_center, lambda c: struct_pack(
                cost := {squared_distance("features", "c.center")}, cluster_no := c.cluster_no
            ))) AS best
            FROM {points} p, (SELECT list(c) AS every_center FROM {center_set(centers)} c)
        )
    )"""


def residents(group_column: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT resident_id, sex, community, {group_column} AS grp,
                   [age_years::DOUBLE, schooling_years, weekly_hours, income::DOUBLE, commute_km]
                       AS features
            FROM residents
        ) WHERE {is_valid(5)}
    )"""


def scales(points: str) -> str:
    """Build a single-row subquery with lists of per-feature `means` and standard `deviations`."""
    return f"""(
        SELECT list(mean ORDER BY dim) AS means, list(deviation ORDER BY dim) AS deviations
        FROM (
            SELECT dim, avg(coord) AS mean,
                   if(min(coord) = max(coord), 0, stddev_pop(coord)) AS deviation
            FROM (SELECT {coordinates("features")} FROM {points}) GROUP BY dim
        )
    )"""


def standardized(points: str) -> str:
    return f"""(
        SELECT p.* REPLACE (list_transform(features, lambda v, d:
            if(deviations[d] = 0, 0, (v - means[d]) / deviations[d])) AS features)
        FROM {points} p, {scales(points)}
    )"""


COUNTS = "count(*) AS n, count(*) FILTER (grp = 'A') AS n_a, count(*) FILTER (grp = 'B') AS n_b"

POINTS = f"(SELECT * FROM points WHERE {is_valid(7)})"
PICKUPS = f"(SELECT * FROM (SELECT *, [lat, lon] AS features FROM pickups) WHERE {is_valid(2)})"
EMBEDDINGS = f"""(
    SELECT * FROM (
        SELECT vec_id, embedding::DOUBLE[] AS features,
               CASE WHEN label < 8 THEN 'A' WHEN label >= 8 THEN 'B' END AS grp
        FROM embeddings
    ) WHERE {is_valid(64)}
)"""
ASSIGNED_POINTS = assigned(POINTS, "k100")
ASSIGNED_PICKUPS = assigned(PICKUPS, "depots")

CHECKED_LINES = r"""(
    SELECT *, CASE
        WHEN dims IS NULL THEN 'unlisted'
        WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
        WHEN len(fields) <> dims + 1 THEN 'width'
        WHEN len(list_filter(features, lambda v: isfinite(v))) < dims THEN 'number'
        ELSE 'good' END AS status
    FROM (
        SELECT *, string_split(line_text, ',') AS fields, fields[-1] AS grp,
               list_transform(string_split(line_text, ',')[:-2], lambda f: CASE
                   WHEN regexp_full_match(f, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
                   THEN try_cast(f AS DOUBLE) END) AS features
        FROM point_lines LEFT JOIN datasets USING (dataset)
    )
)"""

BOTH_METHODS = "(VALUES ('fair'), ('standard')) methods(method)"

# Interpolation factor from a cluster's group A mean (0) to its group B mean (1) at group weight g.
_TOWARDS_B = "((1 - g) * c.beta / (g * c.alpha + (1 - g) * c.beta))"


def fits(runs: str, starts: str, points: str) -> str:
    """Build a recursive WITH clause that fits one k-means model per `run` and `method`.

    `runs` selects run, method, iterations and tolerance; `starts` selects run, cluster_no and
    center; and `points` selects run, features, grp and weight. Defines the CTEs `history` (the
    centers after each `round_no`, with gamma, max_move and x) and `fitted` (the final iteration).
    """
    return f"""
    WITH RECURSIVE
    runs(run, method, iterations, tolerance) AS MATERIALIZED ({runs}),
    starts(run, cluster_no, center) AS MATERIALIZED ({starts}),
    run_points(run, features, grp, weight) AS MATERIALIZED ({points}),
    members AS MATERIALIZED (
        SELECT *, row_number() OVER () AS member_no,
               weight / sum(weight) OVER (PARTITION BY run, method, grp) AS share
        FROM run_points JOIN runs USING (run)
    ),
    history AS (
        SELECT run, method, 0 AS round_no, cluster_no, center,
               0.5::DOUBLE AS gamma, 'inf'::DOUBLE AS max_move, 0::DOUBLE AS x
        FROM starts JOIN runs USING (run)
        UNION ALL (
            WITH live AS (
                SELECT * FROM history JOIN runs USING (run, method)
                WHERE round_no < iterations AND max_move > tolerance
            ), nearest AS (
                SELECT * FROM members JOIN (
                    SELECT member_no,
                           min(({squared_distance("features", "center")}, cluster_no))[2]
                               AS cluster_no
                    FROM members JOIN live USING (run, method) GROUP BY member_no
                ) USING (member_no)
            ), per_dim AS (
                SELECT run, method, cluster_no, dim,
                       coalesce(sum(share) FILTER (grp = 'A'), 0) AS alpha,
                       coalesce(sum(share) FILTER (grp = 'B'), 0) AS beta,
                       fsum(coord * weight) / sum(weight) AS mu,
                       fsum(coord * weight) FILTER (grp = 'A')
                           / sum(weight) FILTER (grp = 'A') AS a,
                       fsum(coord * weight) FILTER (grp = 'B')
                           / sum(weight) FILTER (grp = 'B') AS b
                FROM (SELECT *, {coordinates("features")} FROM nearest) GROUP BY ALL
            ), clusters AS (
                SELECT run, method, cluster_no, max(alpha) AS alpha, max(beta) AS beta,
                       list(mu ORDER BY dim) AS mu,
                       list(coalesce(a, b) ORDER BY dim) AS mu_a,
                       list(coalesce(b, a) ORDER BY dim) AS mu_b,
                       coalesce(sum((a - b) ^ 2), 0) AS gap
                FROM per_dim GROUP BY ALL
            ), fixed AS (
                SELECT run, method,
                       sum(if(grp = 'A', share * {squared_distance("features", "mu_a")}, 0)) AS a,
                       sum(if(grp = 'B', share * {squared_distance("features", "mu_b")}, 0)) AS b
                FROM nearest JOIN clusters USING (run, method, cluster_no) GROUP BY ALL
            ), mixed AS (
                SELECT run, method,
                       coalesce(list(struct_pack(alpha, beta, gap)) FILTER (gap > 0), []) AS mixed
                FROM clusters GROUP BY ALL
            ), balance AS (
                SELECT run, method, CASE method WHEN 'a_only' THEN 1 WHEN 'b_only' THEN 0 ELSE
                    list_reduce(
                        list_transform(range(1, 10), lambda t: 0.5::DOUBLE ^ (t + 1)),
                        lambda g, step: g + step * list_transform([struct_pack(
                            a := list_sum([a] || list_transform(mixed, lambda c:
                                c.alpha * c.gap * {_TOWARDS_B} ^ 2)),
                            b := list_sum([b] || list_transform(mixed, lambda c:
                                c.beta * c.gap * (1 - {_TOWARDS_B}) ^ 2))
                        )], lambda f:
                            if(abs(f.a - f.b) > 1e-12 * greatest(f.a, f.b), sign(f.a - f.b), 0))[1],
                        0.5::DOUBLE
                    ) END AS g
                FROM fixed JOIN mixed USING (run, method)
            ), placed AS (
                SELECT run, method, round_no, cluster_no, center, coalesce(g, 0.5) AS gamma,
                       if(gap > 0, sqrt(gap) * {_TOWARDS_B}, 0) AS x,
                       CASE WHEN method = 'standard' THEN coalesce(mu, center)
                            WHEN g * alpha + (1 - g) * beta > 0 THEN
                                list_transform(mu_a, lambda v, d: v + (mu_b[d] - v) * {_TOWARDS_B})
                            ELSE center END AS moved
                FROM live
                LEFT JOIN balance USING (run, method)
                LEFT JOIN clusters c USING (run, method, cluster_no)
            )
            SELECT run, method, round_no + 1, cluster_no, moved, gamma,
                   sqrt(max({squared_distance("moved", "center")}) OVER (PARTITION BY run, method)),
                   x
            FROM placed
        )
    ),
    fitted AS (
        SELECT * FROM history QUALIFY round_no = max(round_no) OVER (PARTITION BY run, method)
    )"""


def single_fit(
    points: str,
    center_set_name: str,
    iterations: int,
    methods: str = "(VALUES ('fair')) methods(method)",
    tolerance: float = -1,
    weight: str = "1",
) -> str:
    """Build the `fits` clause for one set of points and one named set of initial centers."""
    return fits(
        f"SELECT 0, method, {iterations}, {tolerance} FROM {methods}",
        f"SELECT 0, cluster_no, center FROM {center_set(center_set_name)}",
        f"SELECT 0, features, grp, {weight} FROM {points}",
    )


def scores(points: str = "run_points", centers: str = "fitted") -> str:
    """Build the `scored`, `label_costs` and `scores` CTEs to append to the `fits` WITH clause."""
    return f"""
    numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS point_no FROM {points}),
    scored AS (
        SELECT * EXCLUDE (best), best[1] AS cost, best[2] AS cluster_no FROM (
            SELECT run, method, round_no, point_no, grp,
                   min(({squared_distance("features", "center")}, cluster_no)) AS best
            FROM numbered JOIN {centers} USING (run) GROUP BY ALL
        )
    ),
    label_costs AS (
        SELECT run, method, round_no, grp, count(*) AS n, avg(cost) AS cost FROM scored GROUP BY ALL
    ),
    scores AS (
        SELECT run, method, round_no, sum(n)::BIGINT AS n,
               coalesce(max(n) FILTER (grp = 'A'), 0) AS n_a,
               coalesce(max(n) FILTER (grp = 'B'), 0) AS n_b,
               max(cost) FILTER (grp = 'A') AS cost_a, max(cost) FILTER (grp = 'B') AS cost_b,
               sum(n * cost) / sum(n) AS cost_all, max(cost) AS phi
        FROM label_costs GROUP BY ALL
    )"""
