SELECT return_reason, count(DISTINCT claim_id) AS claims, avg(lag) AS avg_lag, CAST(max(lag) AS INT) AS max_lag,
       count(*) FILTER (WHERE lag < 0) AS negative_lags
FROM (SELECT *, CAST(CAST(reported_at AS DATE) - ship_date AS INT) AS lag FROM returns_detail
      WHERE ship_date IS NOT NULL) d
GROUP BY 1
