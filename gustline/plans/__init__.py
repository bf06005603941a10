"""Complete jobs.  Each takes ``(spark, tables_folder)`` and returns a DataFrame.

``tables_folder`` holds the base tables as ``<name>.parquet`` datasets:
sensor_readings, reading_lines, turbine_status, power_readings, model_runs and
model_promotions.
"""
