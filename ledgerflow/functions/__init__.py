"""Column expressions shared by the operators: text normalisation, strict
parsing and centroid distances.  All are built from Spark's built-in
functions, so they run inside whole-stage code generation."""
