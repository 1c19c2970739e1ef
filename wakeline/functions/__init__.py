"""Column expressions shared by batch plans and streaming services."""
