"""Built-in jobs. Each takes a SparkSession, an input location and settings, and returns a DataFrame.

Jobs that save tables write to `settings.output_dir`, or to a new scratch directory if it is unset. Default dates,
stages and source names match the example dataset in `clickloom.presets` and can be overridden by keyword.
"""
