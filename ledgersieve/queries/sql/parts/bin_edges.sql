-- The 19 inner twentieths of the list "sorted".
[sorted[at_20 // 20 + 1] + (sorted[(at_20 + 19) // 20 + 1] - sorted[at_20 // 20 + 1]) * (at_20 % 20 / 20)
 FOR at_20 IN [edge * (len(sorted) - 1) FOR edge IN range(1, 20)]]
