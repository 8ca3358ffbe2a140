"""Column expressions shared by the models and analyses. All of them run inside the JVM."""
