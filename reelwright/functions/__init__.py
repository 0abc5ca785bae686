"""Column expressions. Every function here takes and returns ``Column`` objects
built from native Spark functions, so they stay inside whole-stage codegen."""
