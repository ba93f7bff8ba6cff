"""Writers for processed tables, exports and keyed records."""
