"""Named queries over a directory of input tables.

Every public function in this package's modules takes `(spark, data_dir)` and returns a DataFrame.
Queries use the default settings and write any outputs to the application's scratch directory. To
persist outputs or override settings, run the jobs in `hazemill.plans` with a `Workspace`.
"""
