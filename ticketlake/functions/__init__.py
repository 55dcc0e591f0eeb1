"""Column expressions shared by the ticket operators."""
