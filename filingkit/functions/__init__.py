"""Column expressions shared by the jobs (JVM-side unless noted)."""
