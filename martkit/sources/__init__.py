"""Reading raw tables and lookups; writing tables, views, CSV and JDBC copies."""
