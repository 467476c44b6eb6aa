"""Column expressions: business rules, date parts, type mapping and text conversion."""
