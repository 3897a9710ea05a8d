"""Jobs and queries over a folder of landed tables, built from the operators."""
