"""The weather jobs, each a DataFrame plan over the landing zone or warehouse."""
