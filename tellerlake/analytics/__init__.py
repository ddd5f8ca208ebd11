"""Business reports on the star schema. Totals mix currencies unless grouped by currency."""
