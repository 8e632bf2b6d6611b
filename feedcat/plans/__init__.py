"""Jobs: the catalogue stages, and the reports and merges built on them."""
