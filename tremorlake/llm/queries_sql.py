"""DuckDB reference SQL for the corpus queries that are straightforward to express in SQL."""

URL_VERDICTS = """
WITH rules(verdict, rule_host, rule_path) AS (VALUES
  ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
  ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BEST_INNER_PRODUCTS = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
  FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
  SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
  FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
  WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def _kmeans_iteration_sql(number: int) -> str:
    """Build the CTEs for one k-means iteration: assign subvectors to their nearest centroids and update codebooks."""
    return f"""
assigned{number} AS MATERIALIZED (
  SELECT vec_id, label, part, entry, sum((x - centre) * (x - centre)) AS distance
  FROM components JOIN books{number} USING (part, position) GROUP BY vec_id, label, part, entry
  QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1),
books{number + 1} AS MATERIALIZED (
  SELECT part, entry, position, coalesce(floor(sum(x) / count(x))::BIGINT, any_value(centre)) AS centre
  FROM books{number} LEFT JOIN (assigned{number} JOIN components USING (vec_id, part)) USING (part, entry, position)
  GROUP BY part, entry, position)"""


EMBEDDING_CODES = f"""
WITH kept AS (SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
components AS MATERIALIZED (
  SELECT vec_id, label, position * 8 // len(embedding) AS part, position,
         floor(4096 * embedding[position + 1]::DOUBLE)::BIGINT AS x
  FROM (SELECT *, unnest(range(len(embedding))) AS position FROM kept)),
books0 AS MATERIALIZED (
  SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, position, x AS centre
  FROM components QUALIFY entry < 16),
{",".join(map(_kmeans_iteration_sql, range(7)))}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, position)) FROM books6) AS codebooks_sha256
FROM assigned6 GROUP BY vec_id, label
"""
