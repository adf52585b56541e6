"""The maintenance jobs, each a function from wiki tables to a DataFrame."""
