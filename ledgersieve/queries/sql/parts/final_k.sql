greatest(1, round_even(0.015::DOUBLE * n, 0))::BIGINT
