"""Column expressions for money, calendar months and lending terms."""
