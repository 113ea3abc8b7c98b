"""Generic DataFrame operators, independent of any particular site or table."""
