"""Table-in, table-out operators that compose with ``DataFrame.transform``."""
