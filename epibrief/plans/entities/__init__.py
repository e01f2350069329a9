"""Entity reference data: display order, populations and aliases."""
