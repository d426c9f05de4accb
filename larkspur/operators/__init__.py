"""Generic DataFrame operators; they know column names only through parameters."""
