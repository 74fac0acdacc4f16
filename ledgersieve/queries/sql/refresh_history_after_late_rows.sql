WITH late AS (
  SELECT unnest(['orig', 'dest']) AS side, unnest([name_orig, name_dest]) AS account, step, amount
  FROM {parts/new_transactions}
)
SELECT h.side, h.account, h.step, cnt_24h AS old_cnt_24h, cnt_24h + count(*) AS new_cnt_24h,
  amt_sum_24h AS old_amt_sum_24h, amt_sum_24h + coalesce(sum(amount), 0) AS new_amt_sum_24h
FROM {parts/account_history} h
JOIN late ON late.side = h.side AND late.account IS NOT DISTINCT FROM h.account AND h.step - late.step BETWEEN 1 AND 24
GROUP BY h.side, h.account, h.step, cnt_24h, amt_sum_24h
