"""Table operators that work on any DataFrame, whatever its schema."""
