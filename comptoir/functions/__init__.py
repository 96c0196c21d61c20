"""Column expressions shared by the models: money, dates, state names and SQL quoting."""
