"""Column expressions shared by the jobs. All of them run natively in the JVM, without Python UDFs."""
