"""The reports and jobs of the retail model, each a function over DataFrames plus a job
function ``*_job(spark, tables_dir)`` that reads the tables from a folder and runs it."""
