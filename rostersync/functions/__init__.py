"""Column expressions shared by the operators: dates, JSON payload access and JSON text."""
