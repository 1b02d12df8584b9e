-- score_given_summaries: reference result in DuckDB over the input tables.
WITH valid AS (
  SELECT * FROM lifetime_summaries
  WHERE frequency IS NOT NULL AND recency IS NOT NULL AND NOT isnan(recency)
    AND tenure IS NOT NULL AND NOT isnan(tenure)
    AND frequency >= 0 AND tenure > 0
    AND NOT (recency < 0 OR recency > tenure OR (recency <> 0 AND frequency = 0))
    AND NOT ((frequency > 0 AND (monetary IS NULL OR isnan(monetary) OR monetary <= 0))
             OR (monetary IS NOT NULL AND NOT isnan(monetary) AND monetary < 0))
),
model_input AS (SELECT customer_id, CAST(frequency AS DOUBLE) AS x, recency AS tx, tenure AS T, monetary AS m FROM valid),
horizons AS (SELECT * FROM (SELECT * FROM (VALUES (1e0), (4e0), (12e0), (4.345e0), (8.69e0), (13.035e0))) h(t)),
grid AS (
  SELECT s.customer_id, h.t, s.x, s.tx, s.T,
         0.793e0 + 2.426e0 + s.x - 1 AS c,
         h.t / (4.414e0 + s.T + h.t) AS z,
         j.range AS j
  FROM model_input s, horizons h, range(0, 1500) j
),
terms AS (
  SELECT customer_id, t, j,
         sum(ln(abs(((0.793e0 + 2.426e0 - 1 - 0.243e0) + j) * ((0.793e0 - 1) + j) * z / ((c + j) * (j + 1))))) OVER w AS ln_term,
         sum(CASE WHEN ((0.793e0 + 2.426e0 - 1 - 0.243e0) + j) * ((0.793e0 - 1) + j) < 0 THEN 1 ELSE 0 END) OVER w AS negatives
  FROM grid
  WINDOW w AS (PARTITION BY customer_id, t ORDER BY j ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
series AS (
  SELECT customer_id, t, 1 + sum(CASE WHEN negatives % 2 = 1 THEN -exp(ln_term) ELSE exp(ln_term) END) AS f
  FROM terms GROUP BY customer_id, t
),
expected AS (
  SELECT s.customer_id, e.t,
         CASE WHEN e.t = 0 THEN 0e0 ELSE
           (0.793e0 + 2.426e0 + s.x - 1) / (0.793e0 - 1)
           * (1 - pow(1 - e.t / (4.414e0 + s.T + e.t), (0.793e0 - 1)) * e.f)
           / (1 + CASE WHEN s.x > 0 THEN 0.793e0 / (2.426e0 + s.x - 1)
                        * pow((4.414e0 + s.T) / (4.414e0 + s.tx), 0.243e0 + s.x) ELSE 0 END)
         END AS y
  FROM series e JOIN model_input s ON s.customer_id = e.customer_id
),
wide AS (
  SELECT customer_id,
         max(y) FILTER (WHERE t = 1e0) AS y1, max(y) FILTER (WHERE t = 4e0) AS y4,
         max(y) FILTER (WHERE t = 12e0) AS y12,
         max(y) FILTER (WHERE t = 4.345e0) AS m1, max(y) FILTER (WHERE t = 8.69e0) AS m2,
         max(y) FILTER (WHERE t = 13.035e0) AS m3
  FROM expected GROUP BY customer_id
),
scores AS (
  SELECT i.customer_id, w.y1, w.y4, w.y12, CASE WHEN 6.25e0 * x + (3.74e0 - 1) > 0 THEN 6.25e0 * (15.44e0 + CASE WHEN x = 0 THEN 0 ELSE x * m END) / (6.25e0 * x + (3.74e0 - 1)) END AS spend,
         CASE WHEN 6.25e0 * x + (3.74e0 - 1) > 0 THEN 6.25e0 * (15.44e0 + CASE WHEN x = 0 THEN 0 ELSE x * m END) / (6.25e0 * x + (3.74e0 - 1)) END * (w.m1 / 1.01e0 + (w.m2 - w.m1) / pow(1.01e0, 2) + (w.m3 - w.m2) / pow(1.01e0, 3)) AS clv
  FROM model_input i JOIN wide w USING (customer_id)
)
SELECT customer_id, y1 AS expected_purc_1_week, y4 AS expected_purc_1_month, y12 AS expected_purc_3_month,
       spend AS expected_average_profit, clv
FROM scores
