"""Generic DataFrame operators, parameterized by keys and columns."""
