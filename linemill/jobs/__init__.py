"""Jobs that take input and output paths, run by a scheduler or from the command line."""
