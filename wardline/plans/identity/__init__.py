"""Hospital entity resolution: fuzzy name matching, clustering and linking renumbered keys."""
