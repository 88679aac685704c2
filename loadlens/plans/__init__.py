"""Jobs: read a folder of landed tables, compose operators, write or return the result."""
