"""Research tables and checks built on the register. Unless stated otherwise they use each company's current hit."""
