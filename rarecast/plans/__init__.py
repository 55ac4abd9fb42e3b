"""Named jobs of the road-crash recipe, each a function of (spark, tables folder)."""
