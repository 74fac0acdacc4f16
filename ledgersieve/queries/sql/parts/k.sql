greatest(1, round_even(k_frac::DOUBLE * n, 0))::BIGINT
