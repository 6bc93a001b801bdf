WITH watched AS (
  SELECT DISTINCT w.user_id, w.product_id FROM watchlists w JOIN products p ON p.id = w.product_id),
watchers AS (SELECT product_id, count(*) AS n FROM watched GROUP BY product_id),
shared AS (
  SELECT a.product_id, b.product_id AS also_id, count(*) AS shared
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  JOIN products p ON p.id = b.product_id AND p.status = 'ACTIVE' AND p.end_time > TIMESTAMPTZ '2026-11-01 00:00:00+00'
  GROUP BY a.product_id, b.product_id),
ranked AS (
  SELECT s.product_id, s.also_id, s.shared,
         row_number() OVER (PARTITION BY s.product_id ORDER BY s.shared DESC, w.n, s.also_id) AS rank
  FROM shared s JOIN watchers w ON w.product_id = s.also_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, also_id, shared FROM ranked WHERE rank <= 5
