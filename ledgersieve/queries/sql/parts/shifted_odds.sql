-- The odds of the clipped score, moved from the fraud rate pi_train to pi_deploy.
least(greatest(score, 1e-12), 1 - 1e-12) / (1 - least(greatest(score, 1e-12), 1 - 1e-12))
  * ((pi_deploy / (1 - pi_deploy)) / (pi_train / (1 - pi_train)))
