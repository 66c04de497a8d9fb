"""Column expressions shared by the operators.  All are built-in Spark SQL
expressions except ``text.nfc``, a vectorised pandas UDF for Unicode
normalisation, which Spark SQL lacks."""
