"""DataFrame operators: cleaning, payload parsing, geography, the star schema, analytics,
data quality, reports and weather."""
