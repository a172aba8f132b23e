"""The model builders and the reports, as functions from DataFrames to a DataFrame."""
