struct_pack(
  hour_of_day := step % 24, day_index := round_even(step / 24, 0)::INT,
  amount_log := CASE WHEN amount > -1 THEN ln(amount + 1) END,
  is_cash_in := if(event_type = 'CASH_IN', 1, 0), is_cash_out := if(event_type = 'CASH_OUT', 1, 0),
  is_payment := if(event_type = 'PAYMENT', 1, 0), is_transfer := if(event_type = 'TRANSFER', 1, 0),
  is_debit := if(event_type = 'DEBIT', 1, 0),
  orig_amt_over_oldbal := amount / nullif(oldbalance_orig + 1, 0),
  dest_amt_over_oldbal := amount / nullif(oldbalance_dest + 1, 0),
  orig_oldbal_is_zero := if(oldbalance_orig <= 0, 1, 0), dest_oldbal_is_zero := if(oldbalance_dest <= 0, 1, 0))
