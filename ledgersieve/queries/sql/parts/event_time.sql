TIMESTAMP '2020-01-01' + step * INTERVAL 1 HOUR
