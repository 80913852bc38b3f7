"""Reading the raw tables and writing tables back."""
