-- The exact quotient of share and whole, rounded half to even and at least 1.
greatest(1, share // whole + (2 * (share % whole) + share // whole % 2 > whole)::INT)::BIGINT
