SELECT score FROM {parts/ranked} WHERE score_col = 's_raw' AND split = 'valid' AND rank = {parts/final_k}
