-- An aggregate over rows with a boolean flag and a label y_true.
struct_pack(tp := count(*) FILTER (flag AND y_true = 1), fp := count(*) FILTER (flag AND y_true = 0),
            fn := count(*) FILTER (NOT flag AND y_true = 1), tn := count(*) FILTER (NOT flag AND y_true = 0))
