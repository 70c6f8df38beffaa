"""Schema-agnostic DataFrame operators. Keys, labels and statistics are always passed as parameters."""
