-- One row per prediction and score column.
FROM {parts/predictions} UNPIVOT (score FOR score_col IN (p_uncal, p_cal, s_raw))
