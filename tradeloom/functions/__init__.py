"""Column expressions for labels, numbers, dates, markup, addresses and JSON. All run inside the JVM."""
