"""Column expressions for dates, money, text and CSV lines, and small numeric helpers."""
