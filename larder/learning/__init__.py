"""Classification, regression, clustering and fixed-effects models for recipe data."""
