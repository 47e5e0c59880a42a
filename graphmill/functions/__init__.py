"""Column expressions shared by readers and sinks."""
