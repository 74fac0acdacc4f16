SELECT side, account, count(*) FILTER (age = 1) AS cnt_1h, count(*) FILTER (age <= 6) AS cnt_6h,
  count(*) FILTER (age <= 24) AS cnt_24h, coalesce(sum(amount) FILTER (age <= 24), 0) AS amt_sum_24h,
  3600e0 * min(age) AS time_since_last_s
FROM (SELECT *, max(step) OVER () + 1 - step AS age FROM {parts/sides} WHERE step IS NOT NULL)
GROUP BY side, account
