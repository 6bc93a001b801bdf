"""DataFrame operators of the marketplace: each takes DataFrames (and
parameters) and returns a DataFrame; none collects table data to the driver."""
