-- History per side, account and step, by joining each to its rows instead of using a window.
WITH sides AS {parts/sides}
SELECT now.side, now.account, now.step,
  count(past.side) FILTER (now.step IS NULL OR now.step - past.step <= 1) AS cnt_1h,
  count(past.side) FILTER (now.step IS NULL OR now.step - past.step <= 6) AS cnt_6h,
  count(past.side) AS cnt_24h, coalesce(sum(past.amount), 0) AS amt_sum_24h
FROM (SELECT DISTINCT side, account, step FROM sides) now
LEFT JOIN sides past ON past.side = now.side AND past.account IS NOT DISTINCT FROM now.account
  AND (now.step - past.step BETWEEN 1 AND 24 OR (now.step IS NULL AND past.step IS NULL))
GROUP BY ALL
