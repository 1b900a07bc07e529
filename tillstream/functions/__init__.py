"""Column expressions for money, time, JSON payloads and validation rules; all run in the JVM."""
