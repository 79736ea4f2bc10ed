"""Domain logic for house sales: schema, cleaning rules, derived fields and price models."""
