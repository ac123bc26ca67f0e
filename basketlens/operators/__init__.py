"""DataFrame-to-DataFrame operators: preparation and the report families."""
