"""Storage for intermediate results and for state that persists between runs."""
