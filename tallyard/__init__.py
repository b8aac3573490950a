"""A PySpark procurement warehouse that builds supplier and spend analytics from CSV extracts."""
