"""Schema-agnostic DataFrame operators: column names are always passed as parameters."""
