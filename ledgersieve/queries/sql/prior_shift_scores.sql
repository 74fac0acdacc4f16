SELECT split, event_id, score AS p_cal, {parts/shifted_odds} / (1 + {parts/shifted_odds}) AS p_adjusted
FROM (SELECT *, avg(y_true) FILTER (split = 'valid') OVER () AS pi_train, 5e-3 AS pi_deploy
      FROM {parts/scores} WHERE score_col = 'p_cal')
