"""DataFrame operators: cleaning, reshaping, joins, aggregation and sketches."""
