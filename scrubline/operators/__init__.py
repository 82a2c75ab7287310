"""Generic DataFrame operators with no business logic. Each keeps partitions balanced under key skew."""
