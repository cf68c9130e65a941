SELECT * FROM {{lake_cycle_job}}
