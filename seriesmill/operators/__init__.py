"""Table operators: functions from DataFrames to DataFrames, free of I/O."""
