"""Column expressions. Every function here takes and returns ``Column``s and
runs inside the JVM (whole-stage code generation), never in Python."""
