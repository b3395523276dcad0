"""Definitions and transformations for the star schema: seven dimensions, the category bridge and the fact table."""
