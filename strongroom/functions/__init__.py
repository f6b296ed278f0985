"""Column expressions for hash keys, exact monetary arithmetic and UTC timestamps."""
