"""Column expressions for number and date parsing, measures and geospatial calculations."""
