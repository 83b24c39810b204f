"""Column expressions shared by the jobs. All are built-in Spark expressions
except the string similarity, which runs as an Arrow-batched pandas UDF."""
