"""Jobs: each reads the tables of one environment folder and returns a DataFrame.

Every job is a function ``job(spark, folder, **parameters)``; the SQL
constants beside some of them state the same result for an independent
engine and serve as the jobs' own tests.
"""
