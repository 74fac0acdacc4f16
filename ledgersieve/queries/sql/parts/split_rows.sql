WITH bounds AS {parts/cutoffs}
SELECT *, CASE WHEN event_time < (SELECT t1 FROM bounds) THEN 'train'
               WHEN event_time < (SELECT t2 FROM bounds) THEN 'valid' ELSE 'test' END AS split
FROM timed WHERE event_time IS NOT NULL
