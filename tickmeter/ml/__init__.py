"""Model fits with Spark ML and their reports as DataFrames.

Fits aggregate on the executors and solve small systems on the driver (the
normal equations of the regression, tree split statistics, k-means centre
sums); only model-sized results ever reach the driver.
"""
