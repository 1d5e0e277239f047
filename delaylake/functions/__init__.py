"""Column-expression helpers shared by the operators (JSON fields, time text, feeds)."""
