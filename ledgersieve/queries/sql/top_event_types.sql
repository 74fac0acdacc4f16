SELECT row_number() OVER (ORDER BY count(*) DESC, type NULLS LAST)::INT AS rank, type AS event_type, count(*) AS n
FROM raw_txns GROUP BY type QUALIFY rank <= 10
