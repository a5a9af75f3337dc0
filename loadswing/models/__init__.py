"""Models trained on historical fleet data. Fitting is distributed; only parameters are collected."""
