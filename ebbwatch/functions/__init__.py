"""Column expressions that use only built-in functions and work on batch and streaming DataFrames."""
