"""Column expressions: titles, wikitext patterns and JSON schedules."""
