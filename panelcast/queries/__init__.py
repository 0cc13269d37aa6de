"""Predefined queries over a folder of standard tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a full job write its output to a session-scoped scratch folder. Call the job in
`panelcast.plans` to keep that output. Queries expressible in SQL have an equivalent in `sql/<query>.sql`.
"""
