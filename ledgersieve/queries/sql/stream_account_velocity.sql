SELECT name_dest, step, count(*) AS n, dest_cnt_1h, dest_cnt_6h, dest_cnt_24h, dest_amt_sum_24h
FROM {receiver_velocity} WHERE step IS NOT NULL GROUP BY ALL
