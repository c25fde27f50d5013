"""DuckDB SQL for brute-force k-means on the embeddings, comparing every vector in each iteration."""

_ASSIGN_CTE = """members_{step} AS MATERIALIZED (
    SELECT vec_id, cluster, CAST(sum((value - centre) * (value - centre)) AS BIGINT) AS distance
    FROM components JOIN centroids_{step} USING (place)
    GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

# Integer division truncates towards zero, so subtract 1 on a negative remainder to get the floor.
_UPDATE_CENTROIDS_CTE = """centroids_{following} AS MATERIALIZED (
    SELECT cluster, place, coalesce(total // n - CAST(total % n < 0 AS INTEGER), centre) AS centre
    FROM centroids_{step} LEFT JOIN (
        SELECT cluster, place, CAST(sum(value) AS BIGINT) AS total, count(*) AS n
        FROM members_{step} JOIN components USING (vec_id)
        GROUP BY cluster, place
    ) USING (cluster, place)
)"""

_ITERATION_CTES = ", ".join(
    f"{_ASSIGN_CTE}, {_UPDATE_CENTROIDS_CTE}".format(step=i, following=i + 1)
    for i in range(10)
)

EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('3:' || vec_id)) AS draw_no
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), components AS MATERIALIZED (
    SELECT vec_id, draw_no, unnest(range(64)) AS place,
        CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS value
    FROM usable
), centroids_0 AS MATERIALIZED (
    SELECT CAST(draw_no - 1 AS INTEGER) AS cluster, place, value AS centre
    FROM components WHERE draw_no <= 8
), {_ITERATION_CTES}, {_ASSIGN_CTE.format(step=10)}, digests AS (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_10 GROUP BY cluster
)
SELECT vec_id, cluster, distance,
    CAST(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
    CAST(sum(distance) OVER () AS BIGINT) AS inertia,
    centroid_sha256
FROM members_10 JOIN digests USING (cluster)
"""
