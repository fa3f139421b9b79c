"""Sources: named tables, transcript lines, hook events and tracer state."""
