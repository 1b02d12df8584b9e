-- summary_validation: reference result in DuckDB over the input tables.
SELECT customer_id, reason IS NULL AS valid, reason
FROM (
  SELECT customer_id,
         CASE
           WHEN frequency IS NULL OR recency IS NULL OR isnan(recency)
                OR tenure IS NULL OR isnan(tenure) THEN 'missing_value'
           WHEN frequency < 0 THEN 'bad_frequency'
           WHEN tenure <= 0 THEN 'bad_tenure'
           WHEN recency < 0 OR recency > tenure OR (recency <> 0 AND frequency = 0) THEN 'bad_recency'
           WHEN (frequency > 0 AND (monetary IS NULL OR isnan(monetary) OR monetary <= 0))
                OR (monetary IS NOT NULL AND NOT isnan(monetary) AND monetary < 0) THEN 'bad_monetary'
         END AS reason
  FROM lifetime_summaries
)
