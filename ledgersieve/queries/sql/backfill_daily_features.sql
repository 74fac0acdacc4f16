SELECT event_time::DATE AS event_date, count(*) AS n, count(*) FILTER (label = 1) AS frauds,
  sum(orig_cnt_24h)::BIGINT AS sum_orig_cnt_24h, sum(dest_cnt_24h)::BIGINT AS sum_dest_cnt_24h,
  sum(pair_cnt_24h)::BIGINT AS sum_pair_cnt_24h, sum(orig_time_since_last_s) AS sum_orig_time_since_last_s,
  sum(dest_time_since_last_s) AS sum_dest_time_since_last_s
FROM {build_feature_table} GROUP BY event_date
