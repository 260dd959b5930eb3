"""Account-level sales planning on Spark.

From monthly sales and field-activity extracts the package segments accounts
into peer groups, learns seasonality, sizes each account line's unrealised
sales, spreads it over a twelve-month forecast, allocates scarce field actions
per territory and audits or compares recommendation runs.
"""
