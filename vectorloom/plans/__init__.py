"""Job definitions. Each job takes a store, composes operators, and returns or writes the result."""
