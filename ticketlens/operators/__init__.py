"""Operators: functions from DataFrames to a DataFrame, one per report or pipeline step."""
