"""Models fitted to warehouse data: adjusted ratings, category families, amenity effects, segments and recommendations."""
