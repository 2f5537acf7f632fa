"""Column expressions. All are built from Spark SQL functions and run in the JVM."""
