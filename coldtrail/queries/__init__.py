"""Entry points for all queries and jobs. Each takes a Spark session and the folder containing the input tables.

Jobs also take ``out``, the output folder, which defaults to a new scratch folder. The CLI exposes exactly
these functions, with their keyword arguments as options.
"""
