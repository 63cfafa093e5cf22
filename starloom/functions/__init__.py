"""Column expressions shared by the warehouses. All of them run in the JVM."""
