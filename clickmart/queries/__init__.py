"""Entry points for every job and report: `query(spark, data_dir) -> DataFrame`.

`data_dir` holds the tables of `clickmart.sources.inputs` and is never modified. Queries write to
a new scratch folder; to keep the output, call the job in `clickmart.plans` with a target instead.
`sql/` holds reference SQL for most queries, which the tests compare the results against.
"""
