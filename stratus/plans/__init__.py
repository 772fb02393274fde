"""Jobs: compositions of operators over a folder of input tables, one function per query."""
