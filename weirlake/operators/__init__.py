"""Generic DataFrame transformations with no client- or sales-specific business logic."""
