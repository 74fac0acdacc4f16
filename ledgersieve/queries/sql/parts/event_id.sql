-- DuckDB prints money from 0.0001 up to 10^15 as its shortest plain decimal.
md5(concat_ws('|', step, type, amount, name_orig, name_dest,
              oldbalance_org, newbalance_org, oldbalance_dest, newbalance_dest))
